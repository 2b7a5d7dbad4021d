"""Readers and writers for the sale topic and the stored tables."""
