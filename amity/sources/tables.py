"""Typed access to the stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a tables
folder.  Selecting the documented columns up front lets the scan prune every
other column, and filters written downstream are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The columns each stored table provides, in order.
TABLE_COLUMNS: dict[str, list[str]] = {
    "friend_lists": ["user_id", "friends"],
    "members": ["user_id", "first_name", "street", "city", "state", "zip", "birth_text"],
    "pair_requests": ["request_id", "user_a", "user_b", "requested_at"],
    "movies": ["movie_id", "title", "genres"],
    "viewers": ["user_id", "gender", "age", "occupation", "zip"],
    "ratings": ["user_id", "movie_id", "rating", "rated_at", "ingested_at"],
    "taste_ratings": ["user_id", "movie_id", "rating", "rated_at", "ingested_at"],
    "landing_lines": ["line_id", "source", "loaded_at", "line"],
    "occupations": ["occupation", "title"],
}

# Schema of the ratings table, needed where it is read as a stream.
RATINGS_SCHEMA = ("user_id bigint, movie_id bigint, rating double, rated_at string, "
                  "ingested_at timestamp")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its documented columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*TABLE_COLUMNS[name]) if name in TABLE_COLUMNS else df
