"""Array helpers."""

from pyspark.sql import Column, functions as F


def retain_common(left, right) -> Column:
    """Elements of ``left`` that occur in ``right``, keeping left order and repeats.

    Use ``F.array_intersect`` instead when repeats should collapse; this form
    is linear in the right list per element, so keep it for short lists.
    """
    lc = F.col(left) if isinstance(left, str) else left
    rc = F.col(right) if isinstance(right, str) else right
    return F.filter(lc, lambda x: F.array_contains(rc, x))
