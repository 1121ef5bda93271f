"""Removal of lines that several documents share, such as menus and licence notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from amity.llm.columns import BLANKS, ascii_lower, let, restore, set_aside

LAST_ID = 2**63 - 1
PARTS = 16


def line_key(line: Column) -> Column:
    """A line as compared: without blanks at either end, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def _keyed_lines(docs: DataFrame, min_chars: int, *more: Column) -> DataFrame:
    """One row per line long enough to compare: document, text hash, position, a 128-bit key hash and what else is asked for."""
    lines = docs.select("doc", "text_hash", "text", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    keyed = lines.select("doc", "text_hash", "position", line_key(F.col("line")).alias("key"), *more)
    hashes = {"hash_a": F.xxhash64("key"), "hash_b": F.xxhash64(F.lit(1), "key")}
    return keyed.where(F.char_length("key") >= min_chars).withColumns(hashes).drop("key")


def _not_of_copies(dropped: DataFrame, share: float, alike: float = 0.75) -> DataFrame:
    """Without the lines that a document has from an earlier one that it is a copy of."""
    sources = dropped.groupBy("doc", "text_hash", "keeper").agg(
        F.collect_set("position").alias("positions"), F.sum("line_chars").alias("common"),
        F.first("chars").alias("chars"), F.first("keeper_chars").alias("keeper_chars"))
    copied = ((F.col("common") >= share * F.col("chars")) & (F.col("chars") >= alike * F.col("keeper_chars"))
              & (F.col("keeper_chars") >= alike * F.col("chars")))
    return sources.where(~copied).select("doc", "text_hash", F.explode("positions").alias("position"))


def dedup_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2, copy_share: float | None = None) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the first of these documents.

    Lines are compared by ``line_key``; keys under ``min_chars`` characters
    are always kept.  The document with the smallest ``doc_id`` keeps all its
    copies of a line.  Returns the rows of ``docs`` with the remaining lines as
    ``text``, plus ``n_lines`` (before dropping) and ``n_dropped``.

    Only hashes and positions are shuffled to find the lines; each text moves
    once, to meet the positions it loses.  A line that a large share of all
    documents hold is counted by partial aggregates, and its copies are marked
    in ``PARTS`` parts, which adaptive execution can split further.

    With ``copy_share``, copies of whole documents are left for a later step to
    find: where one earlier document of about the same length supplies at least
    this share of a text, the lines from there stay.  What both share with
    other documents still goes from both, so they remain alike.

    A null text counts as one empty line.  Rows with the same ``doc_id`` are
    one document for the count; a null ``doc_id`` stands after all others.
    """
    rows = set_aside(docs, "doc_id", "text").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), "others",
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    sizes = [F.char_length("text").alias("chars"), F.char_length("line").alias("line_chars")] if copy_share else []
    lines = _keyed_lines(rows, min_chars, *sizes)
    keeper = [F.min("doc").alias("keeper"), *([F.min_by("chars", "doc").alias("keeper_chars")] if copy_share else [])]
    if min_docs > 2:
        shared = (lines.drop("text_hash", "position", "line_chars").distinct().groupBy("hash_a", "hash_b")
                  .agg(*keeper, F.count_distinct("doc").alias("docs")).where(F.col("docs") >= min_docs))
    else:
        shared = (lines.groupBy("hash_a", "hash_b").agg(*keeper, F.max("doc").alias("last"))
                  .where(F.col("keeper") < F.col("last")))
    parts = shared.drop("docs", "last").select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    dropped = (lines.withColumn("part", F.pmod(F.xxhash64("doc"), F.lit(PARTS)).cast("int")).join(parts, ["hash_a", "hash_b", "part"])
               .where(F.col("doc") != F.col("keeper")))
    dropped = (_not_of_copies(dropped, copy_share) if copy_share else dropped).groupBy("doc", "text_hash").agg(F.collect_set("position").alias("dropped"))
    marked = rows.join(dropped, ["doc", "text_hash"], "left")
    kept = let(F.split("text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped")), lambda i: F.get(lines, i)), "\n"))
    result = marked.select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"), "others",
        (F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
    return restore(result, docs, "n_lines", "n_dropped")
