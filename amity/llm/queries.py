"""One function of ``(spark, tables_dir)`` per operator, over the whole stored tables.

Each returns compact digests of what its operator puts out, so results can be
compared without moving texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from amity.llm.decontamination import find_phrases
from amity.llm.embedding_dedup import link_vectors
from amity.llm.html_text import extract_text
from amity.llm.line_dedup import dedup_lines
from amity.llm.ngram_join import group_similar
from amity.llm.packing import pack_documents
from amity.llm.secrets import FORMS, find_secrets, spell_spans
from amity.llm.sharding import shuffle_into_shards
from amity.llm.token_alignment import align_tokenizers
from amity.llm.toxicity import fit_toxicity, toxicity_score
from amity.llm.warc import read_archives, write_archives
from amity.llm.whitening import whiten
from amity.sources.storage import run_folder
from amity.sources.tables import read_table


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    known = F.filter("spans", lambda s: s["kind"] < len(FORMS))
    counts = [F.size(F.array_remove(F.transform("spans", lambda s: s["kind"] == F.lit(i)), False)).cast("long").alias(f"n_{kind}")
              for i, (kind, *_) in enumerate(FORMS)]
    return found.select("doc_id", *counts, F.sha2(spell_spans(known), 256).alias("base_sha256"),
                        spell_spans(F.col("spans")).alias("spans"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document after lines held by several documents were dropped from all but the first."""
    kept = dedup_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot in a uniform shuffle into 16 shards with equal row counts."""
    placed = shuffle_into_shards(read_table(spark, tables_dir, "documents").select("doc_id", "text"), shards=16)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    found = find_phrases(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    listed = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def word_tokenizer() -> str:
    """The tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens in training sequences of 2048 tokens, one row per piece."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), word_tokenizer(), size=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives, and what the archives say about it when read back."""
    folder = f"{run_folder(spark, 'archived_pages', tables_dir)}/{uuid.uuid4().hex}"
    archives = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(archives).where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among the stored vectors with equal labels, and the one to keep of each group."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.93)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return group_similar(read_table(spark, tables_dir, "documents"), width=3, threshold=0.9)


def _third(doc_id: str) -> Column:
    """0, 1 or 2 by the id alone; 1 marks documents held out from learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3, F.lit(0))


def scored_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity by a model that never saw the held-out third."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    seen = _third("doc_id") != 1
    model = fit_toxicity(docs.where(seen), read_table(spark, tables_dir, "labels").where(seen))
    scored = docs.select("doc_id", (~seen).alias("held_out"), toxicity_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how common their pairs are in all documents."""
    byte_level, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokenizers(read_table(spark, tables_dir, "documents"), byte_level, pieces)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every stored page, without what surrounds it."""
    texts = extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four widest whitened components of every stored vector."""
    return whiten(read_table(spark, tables_dir, "embeddings"), components=4)
