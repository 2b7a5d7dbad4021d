"""DataFrame -> DataFrame operators over messages, bronze and clean sales."""
