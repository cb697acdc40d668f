"""The thirteen reporting marts, derived from the current rows of the raw tables."""

from farelake.marts.lineage import MART_NAMES, Marts

__all__ = ["MART_NAMES", "Marts"]
