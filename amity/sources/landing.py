"""Parsers for raw text lines as they land, one per source layout.

Every parser takes a DataFrame with ``line_id`` and ``line`` columns and
returns typed columns plus, where the layout has a validity rule, a
``reject_reason`` that is null for valid lines.  All parsing is column
expressions, so it runs inside whole-stage code generation.

Layouts (no header, no quoting):

* adjacency -- ``user<TAB>friend,friend,...``
* profiles  -- ten comma fields ``id,first,last,street,city,state,zip,country,phone,M/D/YYYY``
* movies    -- ``id:title:genres``
* ratings   -- ``user:movie:stars:unix_seconds``
* viewers   -- ``id:gender:age:occupation:zip``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from amity.functions.dates import parse_birth_date
from amity.functions.text import (
    INTEGER_TEXT, drop_trailing_cr, is_integer_text, parse_double, parse_int, parse_long, split_fields,
)

SOURCES = ["adjacency", "profiles", "movies", "ratings", "viewers"]


def adjacency_tokens(field) -> F.Column:
    """Friend ids of a comma list: tokens trimmed, empty and non-integer tokens skipped, order kept."""
    tokens = F.transform(F.split(F.coalesce(field, F.lit("")), ","), lambda t: F.trim(t))
    ints = F.filter(tokens, lambda t: t.rlike(INTEGER_TEXT))
    return F.filter(F.transform(ints, lambda t: t.try_cast("long")), lambda x: x.isNotNull())


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """``line_id, user_id, friends, reject_reason`` for adjacency lines.

    Valid lines have one or two tab fields (trailing empty fields ignored)
    and a first field that is a 64-bit decimal integer.
    """
    fields = split_fields(drop_trailing_cr("line"), "\t")
    parsed = lines.select("*", fields.alias("_f"))
    user = parse_long(F.get("_f", 0))
    n = F.size("_f")
    reason = (F.when(n > 2, F.lit("too many fields"))
               .when(user.isNull(), F.lit("bad user id")))
    friends = F.when(n == 2, adjacency_tokens(F.get("_f", 1))).otherwise(F.array().cast("array<bigint>"))
    return parsed.select("*", user.alias("user_id"), friends.alias("friends"),
                         reason.alias("reject_reason")).drop("_f")


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Typed profile columns plus ``birth_text`` and ``reject_reason``.

    Valid lines have exactly ten comma fields after trailing empty fields are
    dropped, and an integer first field.  Text fields are kept exactly as
    written; ``birth_date`` is null unless field 9 is a real M/D/YYYY date.
    """
    fields = split_fields(drop_trailing_cr("line"), ",")
    parsed = lines.select("*", fields.alias("_f"))
    user = parse_long(F.get("_f", 0))
    reason = (F.when(F.size("_f") != 10, F.lit("not ten fields"))
               .when(user.isNull(), F.lit("bad user id")))
    return parsed.select(
        "*", user.alias("user_id"), F.get("_f", 1).alias("first_name"), F.get("_f", 3).alias("street"),
        F.get("_f", 4).alias("city"), F.get("_f", 5).alias("state"), F.get("_f", 6).alias("zip"),
        F.get("_f", 9).alias("birth_text"), parse_birth_date(F.get("_f", 9)).alias("birth_date"),
        reason.alias("reject_reason")).drop("_f")


def _colon_fields(lines: DataFrame) -> DataFrame:
    body = drop_trailing_cr("line")
    return lines.where(body != "").select("*", F.split(body, ":").alias("_f"))


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """``movie_id, title, genres`` per non-empty line; a colon in a title shifts the genres."""
    p = _colon_fields(lines)
    return p.select("*", parse_long(F.get("_f", 0)).alias("movie_id"), F.get("_f", 1).alias("title"),
                    F.get("_f", 2).alias("genres")).drop("_f")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating, rated_at`` per non-empty line; bad numbers become null."""
    p = _colon_fields(lines)
    return p.select("*", parse_long(F.get("_f", 0)).alias("user_id"), parse_long(F.get("_f", 1)).alias("movie_id"),
                    parse_double(F.get("_f", 2)).alias("rating"), F.get("_f", 3).alias("rated_at")).drop("_f")


def parse_viewer_lines(lines: DataFrame) -> DataFrame:
    """``user_id, gender, age, occupation, zip`` per non-empty line; zip keeps leading zeros."""
    p = _colon_fields(lines)
    return p.select("*", parse_long(F.get("_f", 0)).alias("user_id"), F.get("_f", 1).alias("gender"),
                    parse_int(F.get("_f", 2)).alias("age"), F.get("_f", 3).alias("occupation"),
                    F.get("_f", 4).alias("zip")).drop("_f")


def colon_line_reason(line="line") -> F.Column:
    """Why a colon-separated line is rejected: empty, or a non-integer first field."""
    body = drop_trailing_cr(line)
    first = F.get(F.split(body, ":"), 0)
    return (F.when(body == "", F.lit("empty line"))
             .when(~is_integer_text(first), F.lit("bad id")))


def validate_lines(landing: DataFrame) -> DataFrame:
    """Landing rows with ``reject_reason`` by the rules of each row's source."""
    adj_fields = split_fields(drop_trailing_cr("line"), "\t")
    prof_fields = split_fields(drop_trailing_cr("line"), ",")
    adj_reason = (F.when(F.size(adj_fields) > 2, F.lit("too many fields"))
                   .when(parse_long(F.get(adj_fields, 0)).isNull(), F.lit("bad user id")))
    prof_reason = (F.when(F.size(prof_fields) != 10, F.lit("not ten fields"))
                    .when(parse_long(F.get(prof_fields, 0)).isNull(), F.lit("bad user id")))
    reason = (F.when(F.col("source") == "adjacency", adj_reason)
               .when(F.col("source") == "profiles", prof_reason)
               .when(F.col("source").isin("movies", "ratings", "viewers"), colon_line_reason())
               .otherwise(F.lit("unknown source")))
    return landing.withColumn("reject_reason", reason)
