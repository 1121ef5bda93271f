"""Plain-text readers and writers for delimited files and keyed result lines."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from amity.functions.dates import parse_birth_date
from amity.functions.text import drop_trailing_cr, parse_long, parse_number, split_fields
from amity.sources.landing import adjacency_tokens


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, friends`` from ``user<TAB>id,id,...`` files; malformed lines are skipped."""
    fields = split_fields(drop_trailing_cr("value"), "\t")
    raw = spark.read.text(path).select(fields.alias("_f"))
    user = parse_long(F.get("_f", 0))
    friends = F.when(F.size("_f") == 2, adjacency_tokens(F.get("_f", 1))).otherwise(F.array().cast("array<bigint>"))
    return raw.where((F.size("_f") <= 2) & user.isNotNull()).select(user.alias("user_id"), friends.alias("friends"))


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Member profiles from ten-field comma lines (a file or a folder of files)."""
    raw = spark.read.text(path).select(split_fields(drop_trailing_cr("value"), ",").alias("_f"))
    user = parse_long(F.get("_f", 0))
    return raw.where((F.size("_f") == 10) & user.isNotNull()).select(
        user.alias("user_id"), F.get("_f", 1).alias("first_name"), F.get("_f", 3).alias("street"),
        F.get("_f", 4).alias("city"), F.get("_f", 5).alias("state"), F.get("_f", 6).alias("zip"),
        F.get("_f", 9).alias("birth_text"), parse_birth_date(F.get("_f", 9)).alias("birth_date"))


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ":") -> DataFrame:
    """Typed load of separator-delimited lines without quoting.

    Fields are taken by position: text fields exactly as written, numeric
    fields with surrounding spaces removed and strictly parsed (null when not
    a number).  Missing fields are null and extra fields are dropped, so a
    separator inside a text field shifts the fields after it.  Empty lines
    give no row.
    """
    fields = StructType.fromDDL(schema).fields
    body = drop_trailing_cr("value")
    raw = spark.read.text(path).where(body != "").select(F.split(body, re.escape(sep)).alias("_f"))
    cols = []
    for i, field in enumerate(fields):
        text = F.get("_f", i)
        kind = field.dataType.simpleString()
        cols.append((text if kind == "string" else parse_number(text, kind)).alias(field.name))
    return raw.select(*cols)


def keyed_lines(df: DataFrame, key: str | Column, value: str | Column) -> DataFrame:
    """``line``: ``key<TAB>value`` text per row."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return df.select(F.concat_ws("\t", k.cast("string"), F.coalesce(v.cast("string"), F.lit(""))).alias("line"))


def write_keyed_text(df: DataFrame, key, value, path: str, single_file: bool = False,
                     mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines as text part files to ``path``.

    ``single_file`` is for small ordered results such as a top-k report.
    ``mode`` is Spark's save mode; by default an existing ``path`` is an error.
    """
    lines = keyed_lines(df, key, value)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode(mode).text(path)


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column ``line`` DataFrame as text to ``path``."""
    lines.select("line").write.mode(mode).text(path)


def read_keyed_text(spark: SparkSession, path: str, key_type: str = "bigint",
                    value_type: str = "string") -> DataFrame:
    """Read ``key<TAB>value`` lines back as typed ``key, value``; other lines are skipped."""
    f = split_fields(drop_trailing_cr("value"), "\t")
    raw = spark.read.text(path).where(F.contains("value", F.lit("\t"))).select(f.alias("_f"))
    return (raw.where(F.size("_f").isin(1, 2))
               .select(F.trim(F.get("_f", 0)).try_cast(key_type).alias("key"),
                       F.coalesce(F.get("_f", 1), F.lit("")).try_cast(value_type).alias("value")))


def render_results(df: DataFrame, template: str, *cols) -> DataFrame:
    """``line``: each row formatted with a ``printf``-style template."""
    return df.select(F.format_string(template, *[F.col(c) if isinstance(c, str) else c for c in cols]).alias("line"))
