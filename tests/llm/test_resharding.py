"""Shards come out even, few bytes move, and files hold every row."""

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from learnlake.llm import resharding


def test_flow_moves_no_more_than_the_surplus():
    rng = np.random.default_rng(6)
    for _ in range(20):
        supply = rng.integers(0, 1000, int(rng.integers(1, 9)))
        capacity = np.full(int(rng.integers(1, 9)), 0)
        capacity[:] = supply.sum() // len(capacity)
        capacity[0] += supply.sum() - capacity.sum()
        flow = resharding.least_moves(supply, capacity)
        assert (flow.sum(1) == supply).all() and (flow.sum(0) == capacity).all() and (flow >= 0).all()
        both = min(len(supply), len(capacity))
        assert np.trace(flow[:both, :both]) == np.minimum(supply[:both], capacity[:both]).sum()


def test_blocks_even_out():
    rng = np.random.default_rng(7)
    blocks = pd.DataFrame({"old": rng.choice(5, 4000, p=[0.6, 0.1, 0.1, 0.1, 0.1]), "bytes": rng.pareto(2, 4000) * 1000 + 8})
    load = np.bincount(resharding.place_blocks(blocks, 24), blocks.bytes.astype(int), minlength=24)
    assert load.max() - load.min() < 0.01 * load.mean()


def by_shard(rows):
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    return rows.groupby("shard")["size"].sum()


def test_every_row_has_its_slot_and_file(spark, scratch):
    texts = [(i, "é" * (i % 50), i % 3) for i in range(900)] + [(None, None, 0), (None, "a", 0), (5, "x" * 9000, 1), (7, "same", 2), (7, "same", 2)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, slot int").withColumns({"_at": F.lit(1), "cell": F.lit("own")})
    placed = resharding.reshard(docs, F.col("slot"), 3, 6, f"{scratch}/new", file_bytes=2000)
    assert placed.columns == ["doc_id", "text", "_at", "cell", "size", "old_shard", "shard", "slot"]
    assert dict(placed.dtypes)["slot"] == "bigint"
    rows = placed.toPandas()
    by_shard(rows)
    assert sorted(zip(rows.doc_id.fillna(-1), rows.text.fillna("-"), rows.old_shard)) == sorted((-1 if k is None else k, "-" if t is None else t, o) for k, t, o in texts)
    assert (rows["size"] == [8 + len((t or "").encode()) for t in rows.text]).all()
    back = spark.read.parquet(f"{scratch}/new")  # everything moved, so the files hold it all
    assert back.count() == len(texts) and back.select("shard").distinct().count() == 6


def test_few_bytes_move_and_equal_texts_stay_together(spark, scratch):
    docs = spark.createDataFrame([(i, f"{i // 3} " * (1 + i % 3000 // 100)) for i in range(9000)], "doc_id long, text string")
    old = F.when(F.crc32("text") % 10 < 6, 0).otherwise(F.crc32("text") % 3)
    rows = resharding.reshard(docs, old, 3, 4, f"{scratch}/new").toPandas()
    load = by_shard(rows)
    assert load.max() - load.min() < 0.01 * load.mean()
    surplus = rows.groupby("old_shard")["size"].sum() - rows["size"].sum() / 4
    assert rows["size"][rows.shard != rows.old_shard].sum() < surplus.clip(lower=0).sum() + 0.02 * rows["size"].sum()
    assert (rows.groupby("text").shard.nunique() == 1).all()


def test_one_text_that_fills_many_shards_is_split(spark, scratch):
    docs = spark.createDataFrame([(i, "the same" if i % 3 else str(i)) for i in range(6000)], "doc_id long, text string")
    load = by_shard(resharding.reshard(docs, F.lit(0), 1, 5, f"{scratch}/new").toPandas())
    assert len(load) == 5 and load.max() < 1.15 * load.mean()


def test_untouched_shards_are_not_written(spark, scratch):
    docs = spark.createDataFrame([(i, "x", i % 2) for i in range(64)], "doc_id long, text string, at int")
    rows = resharding.reshard(docs, F.col("at"), 2, 2, f"{scratch}/new").toPandas()
    assert (rows.shard == rows.old_shard).all() and len(by_shard(rows)) == 2 and not os.path.exists(f"{scratch}/new")
    assert resharding.reshard(docs.limit(0), F.col("at"), 3, 6, f"{scratch}/none").count() == 0
