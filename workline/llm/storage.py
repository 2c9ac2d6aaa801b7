"""Intermediate tables in the session's shared scratch folder."""

from workline.session import stored

__all__ = ["stored"]
