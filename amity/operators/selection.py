"""Row selection and the small joins the graph and ratings queries are built from."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window, functions as F

from amity.functions.patterns import full_match
from amity.functions.text import split_fields


def filter_field_count(df: DataFrame, col: str, sep: str, n: int) -> DataFrame:
    """Keep rows whose text in ``col`` has exactly ``n`` fields (trailing empty fields ignored)."""
    return df.where(F.size(split_fields(col, sep)) == n)


def select_users(df: DataFrame, users, col: str = "user_id") -> DataFrame:
    """Keep rows whose ``col`` is among ``users``: a list of ids or a DataFrame with ``col``.

    A list becomes an ``IN`` predicate that Spark pushes towards the scan; a
    DataFrame becomes a semi-join, so a large sample is never collected.
    """
    if users is None:
        return df
    if isinstance(users, DataFrame):
        return df.join(users.select(col).distinct(), col, "left_semi").select(*df.columns)
    return df.where(F.col(col).isin(list(users)))


def filter_demographic(viewers: DataFrame, gender: str, ages: tuple[int, int],
                       zip_pattern: str | None = None) -> DataFrame:
    """Viewers of exactly ``gender`` aged within ``ages`` (inclusive), optionally zip-matched."""
    lo, hi = ages
    cond = (F.col("gender") == gender) & F.col("age").between(lo, hi)
    if zip_pattern is not None:
        cond = cond & full_match("zip", zip_pattern)
    return viewers.where(cond)


def to_edges(adj: DataFrame, reverse: bool = False) -> DataFrame:
    """One row per (user, friend) of an adjacency table, or per (friend, user) when ``reverse``."""
    e = adj.select("user_id", F.explode("friends").alias("friend_id"))
    if reverse:
        e = e.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    return e


def enrich_friends(edges: DataFrame, profiles: DataFrame, cols: Iterable[str], broadcast: bool = False) -> DataFrame:
    """Attach profile columns of each friend; friends without a profile drop out.

    Spark picks the join strategy from sizes; ``broadcast`` forces the
    profile side to be broadcast, for callers who know it is bounded.
    """
    side = profiles.select(F.col("user_id").alias("friend_id"), *cols).dropDuplicates(["friend_id"])
    return edges.join(F.broadcast(side) if broadcast else side, "friend_id")


def exclude_friends(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop (user_id, candidate_id) rows that are already links (user_id, friend_id).

    Both meet in one window per pair, so inputs that are dealt alike by user
    are not shuffled again, as they would be for a join.
    """
    links = edges.where(F.col("friend_id").isNotNull()).select("user_id", F.col("friend_id").alias("candidate_id"), F.lit(True).alias("_linked"))
    marked = pairs.withColumn("_linked", F.lit(False)).unionByName(links, allowMissingColumns=True)
    known = F.max("_linked").over(Window.partitionBy("user_id", "candidate_id"))
    return marked.withColumn("_known", known).where(~F.col("_known")).select(*pairs.columns)


def ratings_of(ratings: DataFrame, selected_movies: DataFrame) -> DataFrame:
    """Ratings rows of the selected movies (a semi-join; the selection's columns are not kept)."""
    return ratings.join(selected_movies.select("movie_id"), "movie_id", "left_semi").select(*ratings.columns)


def mutual_counts(pairs: DataFrame) -> DataFrame:
    """``user_id, candidate_id, mutual_count``: number of two-hop paths per pair."""
    return pairs.groupBy("user_id", "candidate_id").agg(F.count(F.lit(1)).alias("mutual_count"))
