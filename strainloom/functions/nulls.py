"""Null-handling helpers for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strainloom.functions import ColumnOrName


def null_as_false(condition: ColumnOrName) -> Column:
    """Convert a condition to a non-nullable boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def classify_change(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Classify a pending change to a stored value as `added`, `cleared` or `replaced`."""
    return (
        F.when(F.isnull(old), "added")
        .when(F.isnull(new), "cleared")
        .otherwise("replaced")
    )
