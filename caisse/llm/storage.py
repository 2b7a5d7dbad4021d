"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

from caisse.session import stored

__all__ = ["stored"]
