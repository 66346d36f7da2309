"""Corpus jobs over a folder of tables: ``documents``, ``embeddings``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.llm import decontamination, host_rules, language, mixing, near_copies, quality, repeats, resharding, similarity, token_counts, warc
from learnlake.llm import whitening
from learnlake.llm.sampling import remainder
from learnlake.session import scratch_path

SHARDS = 24
OLD_SHARDS = 16


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out by document."""
    documents = _table(spark, root, "documents")
    held_out = remainder("doc_id", 4) == 2
    ranking = quality.train(documents, _table(spark, root, "labels").where(~held_out))
    scored = quality.score_quality(documents, ranking, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.CUT).cast("int").alias("predicted"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a fifth of the known languages is held out by document."""
    documents = _table(spark, root, "documents")
    held_out = remainder("doc_id", 5) == 0
    model = language.train(documents, documents.where(~held_out).select("doc_id", "lang"))
    found = language.identify(documents, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def mixed_languages(spark: SparkSession, root: str) -> DataFrame:
    """How often each document goes into a mix in which rare languages weigh more than their share."""
    documents = _table(spark, root, "documents")
    model = mixing.train(documents, documents.select("doc_id", "lang"))
    return mixing.mixing_rates(documents, model, keep=["doc_id"])


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similarity.similar_documents(_table(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items and words found in every document."""
    found = decontamination.benchmark_hits(_table(spark, root, "documents"), _table(spark, root, "benchmark"), keep=["doc_id"])
    n_hit = decontamination.hit_words()
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "hits", "items")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents moved from 16 shards by text to 24 of near equal bytes, as read from the new shards' files."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    old = F.pmod(F.xxhash64("text"), F.lit(OLD_SHARDS))
    placed = resharding.reshard(documents, old, OLD_SHARDS, SHARDS, scratch_path(spark, "shards"))
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rule failures of every document and of the host it came from."""
    judged = host_rules.judge(_table(spark, root, "documents"), keep=["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "source", "host_rate")


def document_tokens(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document; the model defaults to the one in the folder ``TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_table(spark, root, "documents"), model_file, keep=["doc_id"])


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages, written to web archives in the shared folder and read back."""
    path = scratch_path(spark, "warc")
    warc.archives(warc.mark_revisits(_table(spark, root, "pages"))).write.parquet(path)
    return warc.read_archives(spark.read.parquet(path), ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"])


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that stand elsewhere too."""
    found = repeats.remove_repeats(_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"), "spans")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding in its 32 strongest uncorrelated components."""
    return whitening.whiten(_table(spark, root, "embeddings"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_copies.near_copies(_table(spark, root, "documents"))
