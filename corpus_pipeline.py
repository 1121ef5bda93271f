"""Prepares documents for training a language model, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns all documents that
it keeps, with the same columns; the last returns their packed tokens.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from amity.llm.columns import restore, set_aside
from amity.llm.decontamination import cut_spans, find_phrases
from amity.llm.line_dedup import dedup_lines
from amity.llm.ngram_join import group_similar
from amity.llm.packing import pack_documents
from amity.llm.queries import word_tokenizer
from amity.llm.toxicity import fit_toxicity, toxicity_score
from amity.sources.storage import run_folder, write_round
from amity.sources.tables import read_table


def _with_new_texts(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` with the texts that ``change`` returns and the lengths that belong to them; all other columns stay."""
    changed = restore(change(set_aside(docs, "doc_id", "text")), docs)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents scored 0.7 or more by a model learned from the labels."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity_score(model)("text") < 0.7)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops lines that an earlier document has too; documents stay, if only with an empty text.

    Copies of a whole document, exact or not, keep the lines that they have
    from it.  Without them they would be fragments that resemble nothing, and
    the search for near duplicates could not tell.
    """
    return _with_new_texts(docs, lambda texts: dedup_lines(texts, copy_share=0.2))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document, by id, of each group that shares four fifths of its five-word shingles.

    Rows without an id are kept.  Rows that repeat an id are judged each by
    its own text.
    """
    rows = set_aside(docs, "doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    rows = write_round(rows)  # written, so a row keeps its number
    named = rows.where("doc_id is not null")
    groups = group_similar(named.select(F.col("row").alias("doc_id"), "text"), width=5, threshold=0.8)
    members = named.select("row", "doc_id").join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    return restore(named.join(first, "row", "left_semi").unionByName(rows.where("doc_id is null")), docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of ten or more words that the benchmark has too out of the texts."""
    cut = F.when(F.size("hits") > 0, cut_spans(F.col("text"), F.col("hits"))).otherwise(F.col("text"))
    return _with_new_texts(docs, lambda texts: find_phrases(texts, read_table(spark, tables_dir, "benchmark")).withColumn("text", cut))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the texts into sequences of 2048 tokens, one row per piece."""
    return pack_documents(docs, word_tokenizer(), size=2048)


STAGES = [("toxicity", drop_toxic), ("line dedup", drop_shared_lines), ("near duplicates", drop_near_duplicates),
          ("benchmark decontamination", cut_benchmarks), ("packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the stored documents; each result is written and read by the next."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{run_folder(spark, 'corpus_pipeline', tables_dir)}/{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
