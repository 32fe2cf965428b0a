"""Intermediate tables written to shared storage."""

from railyard.session import stored

__all__ = ["stored"]
