"""From raw documents to training shards, in five stages.

``run`` applies the stages to a folder's ``documents``.  Each stage's result
is written to the shared folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.llm import decontamination, mixing, quality, resharding, similarity
from learnlake.llm.queries import OLD_SHARDS, SHARDS
from learnlake.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking doesn't reject."""
    ranking = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, ranking).where(F.col("score") >= quality.CUT).drop("score")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similarity.keep_one(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the benchmark's passages."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.remove_passages(docs, benchmark).withColumn("n_chars", F.length("text").cast("long"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents at least once, those in rare languages more often."""
    model = mixing.train(docs, docs.select("doc_id", "lang"))
    return mixing.draw(mixing.mixing_rates(docs, model, lowest=1.0))


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and place in it, as read from the shards' files."""
    return resharding.reshard(docs, F.pmod(F.xxhash64("source"), F.lit(OLD_SHARDS)), OLD_SHARDS, SHARDS, scratch_path(spark, "shards"))


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("mixing to target weights", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, "corpus", str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
