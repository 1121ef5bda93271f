"""Column helpers shared by the operators of this package."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

BLANKS = " \t\n\x0b\x0c\r"
OTHERS = "others"
BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where ``body`` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column], start: Column) -> Column:
    """For each of ``values`` the combination of ``start`` and all values before it.

    Spark copies an array for each element added to it, so only short ones
    grow: the values are combined in blocks, and the blocks with each other.
    """
    def grow(block: Column, first: Column) -> Column:
        grown = F.aggregate(block, F.array(first), lambda seen, v: F.concat(seen, F.array(combine(F.element_at(seen, -1), v))))
        return F.slice(grown, F.lit(1), F.size(block))

    def by_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, start, lambda total, v: combine(total, v)))
        return F.flatten(F.zip_with(blocks, grow(totals, start), grow))

    last = F.greatest(F.floor((F.size(values) - 1) / BLOCK).cast("int"), F.lit(0))
    return let(values, lambda v: let(F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(v, k * BLOCK + 1, F.lit(BLOCK))), by_blocks))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def set_aside(df: DataFrame, *used: str) -> DataFrame:
    """Keep the ``used`` columns and fold all others into one struct column.

    An operator can then add columns of its own without clashing with names
    that the caller's table happens to have.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return df.select(*used, F.struct(*others or [F.lit(None).cast("int").alias("none")]).alias(OTHERS))


def restore(df: DataFrame, like: DataFrame, *added: str) -> DataFrame:
    """The columns of ``like`` in their order, then the ``added`` ones.

    No column of the caller's is replaced: an added one whose name is taken
    gets underscores at its end.
    """
    aside, taken = df.schema[OTHERS].dataType.names, {c.lower() for c in like.columns}
    columns = [F.col(f"{OTHERS}.`{c}`" if c in aside else f"`{c}`").alias(c) for c in like.columns]
    for name in added:
        free = name
        while free.lower() in taken:
            free += "_"
        taken.add(free.lower())
        columns.append(F.col(name).alias(free))
    return df.select(*columns)
