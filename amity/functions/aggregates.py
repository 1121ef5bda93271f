"""Aggregate expressions."""

from pyspark.sql import Column, functions as F


def truncated_mean(col) -> Column:
    """Integer sum divided by count, truncated towards zero; null for an empty group."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c).cast("long"), F.count(c)).cast("long")
