"""Joins all documents whose sets of five-word shingles are alike, and groups them.

Texts with equal shingle sets are one class and are compared once.  Banded
MinHash values bring together classes that may be alike (a pair at the
threshold is missed about three times in a million).  Within each such
neighbourhood pairs are pruned the Bayesian way: MinHash values are compared
a few at a time, and a pair is dropped once the posterior probability that it
reaches the threshold is below a tolerance.  The rest are compared exactly.
Large neighbourhoods are cut into blocks, and every pair of blocks is a task
of its own, so pairs never become rows.

Words are runs of letters (case-blind), digits and non-ASCII characters.

Defined cases: a text of fewer than five words has one shingle, all its
words.  A text without words (null and empty ones too) is like no other.
Documents need distinct, non-null keys; rows that share a key share a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm.components import components
from learnlake.llm.decontamination import words_of
from learnlake.llm.text_bytes import Chunk, combine, map_texts, mix, text_chunks
from learnlake.session import ensure_checkpoint_dir

SHINGLE = 5
THRESHOLD = 0.8
BANDS, BAND_WIDTH = 32, 5
# Pairs whose chance to reach the threshold falls below this are dropped.
TOLERANCE = 1e-6
STEP = 16
# Classes in a block of a large neighbourhood, and in a bundle of small ones.
BLOCK = 500

_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, BANDS * BAND_WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts, and where each text's begin."""
    starts, _, words = words_of(chunk)
    bounds = np.searchsorted(starts, chunk.offsets)
    n = np.diff(bounds)
    grams = combine(words, SHINGLE)
    whole = np.ones(len(grams), bool)
    for k in range(1, SHINGLE):  # those that would run into the next text
        at = bounds[1:-1] - k
        whole[at[(at >= 0) & (at < len(grams))]] = False
    counts = np.where(n >= SHINGLE, n - SHINGLE + 1, np.minimum(n, 1))
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(out_bounds[-1], np.uint64)
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    full = np.ones(len(out), bool)
    full[out_bounds[short]] = False
    out[full] = grams[whole]
    for i in short:
        out[out_bounds[i]] = combine(words[bounds[i] : bounds[i + 1]], int(n[i]))[0]
    return out, out_bounds


def minhashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of MinHash values for each text; texts without shingles get the largest values."""
    out = np.full((len(bounds) - 1, len(_SEEDS)), np.iinfo(np.uint32).max, np.uint32)
    some = np.flatnonzero(np.diff(bounds))
    if len(some):
        for k, seed in enumerate(_SEEDS):
            out[some, k] = np.minimum.reduceat(((hashes * seed) >> np.uint64(32)).astype(np.uint32), bounds[some])
    return out


def _sketch(chunk: Chunk) -> list:
    hashes, bounds = shingles(chunk)
    bands = np.zeros((len(chunk), BANDS), np.uint64)
    values = minhashes(hashes, bounds).astype(np.uint64)
    for band in range(BANDS):
        key = np.full(len(chunk), band, np.uint64)
        for k in range(BAND_WIDTH):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + values[:, band * BAND_WIDTH + k])
        bands[:, band] = key
    names = [hashlib.blake2b(np.unique(hashes[a:b]).tobytes(), digest_size=16).digest() if b > a else None
             for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return [names, list(bands.view(np.int64))]


@lru_cache
def _least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """After each STEP values: how many must match for the pair to stay.

    With a uniform prior on the similarity s, m matches of n leave
    P(s >= t) = P(Binomial(n + 1, t) <= m).
    """
    least = []
    for n in range(STEP, len(_SEEDS) + 1, STEP):
        chance, m = 0.0, 0
        while True:
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if chance >= tolerance:
                break
            m += 1
        least.append(m)
    return tuple(least)


def _alike(sets: list[np.ndarray], values: np.ndarray, side: np.ndarray, across: bool, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each class, the later ones that are alike, of the other side if ``across``."""
    sizes = np.array([len(s) for s in sets])
    every, number = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    mark = np.zeros(len(every), bool)
    for i in range(len(sets) - 1):
        others = np.arange(i + 1, len(sets))
        if across:
            others = others[side[others] != side[i]]
        small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[small >= threshold * large]
        matches = np.zeros(len(others), np.int64)
        for step, least in enumerate(_least_matches(threshold, TOLERANCE)):
            part = slice(step * STEP, (step + 1) * STEP)
            matches += (values[others, part] == values[i, part]).sum(1)
            others, matches = others[matches >= least], matches[matches >= least]
        if not len(others):
            continue
        mine = number[bounds[i] : bounds[i + 1]]
        mark[mine] = True
        shared = np.array([np.count_nonzero(mark[number[bounds[j] : bounds[j + 1]]]) for j in others])
        mark[mine] = False
        # shared / union >= threshold, in whole numbers of shingles up to rounding
        others = others[shared >= threshold * (sizes[i] + sizes[others] - shared) - 1e-9]
        if len(others):
            yield i, others


def _compare(task: tuple, rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of the classes in one task: to how many documents, and one edge that keeps the group together."""
    found = []
    _, first, second = task
    across = first != second
    rows = rows.sort_values(["hood", "rep"])
    if rows.duplicated(["hood", "rep"]).any():  # a row of the corpus that is repeated stands for its class once
        rows = rows.sort_values(["hood", "rep", "text"]).drop_duplicates(["hood", "rep"])
    rows = rows.reset_index(drop=True)
    for _, group in rows.groupby("hood", sort=False):
        reps, copies, side = group.rep.to_numpy(), group.copies.to_numpy(), group.block.to_numpy()
        sets, values = [], []
        batch = pa.RecordBatch.from_arrays([pa.array(group.text, pa.string())], ["text"])
        for chunk in text_chunks([batch]):
            hashes, bounds = shingles(chunk)
            values.append(minhashes(hashes, bounds))
            sets += [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        links, root = np.zeros(len(reps), np.int64), np.arange(len(reps))
        for i, others in _alike(sets, np.concatenate(values), side, across, threshold):
            links[i] += copies[others].sum()
            links[others] += copies[i]
            joined = np.unique(root[np.append(others, i)])
            root[np.isin(root, joined)] = joined[0]
        some = links > 0
        found.append(pd.DataFrame({"rep": reps[some], "links": links[some], "root": reps[root[some]]}))
    return pd.concat(found)


def similar_documents(documents: DataFrame, key: str = "doc_id", threshold: float = THRESHOLD) -> DataFrame:
    """One row a document: its key, ``text_id``, ``class_id`` and ``n_links``.

    ``text_id`` is the smallest key with the same shingles.  ``class_id`` is
    the smallest key in the group that links connect.  ``n_links`` counts the
    other documents that are at least ``threshold`` alike, copies included.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    texts = documents.select(F.col(key).alias("doc"), "text")
    sketches = map_texts(texts, "set binary, bands array<long>", _sketch, keep=["doc"]).checkpoint()
    classes = (sketches.where("set is not null").groupBy("set")
               .agg(F.min("doc").alias("rep"), F.count("*").alias("copies"), F.min("bands").alias("bands")))
    banded = classes.select("rep", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1").select("band", "hub")
    near = banded.join(hubs, "band").where("rep <> hub").select(F.col("rep").alias("a"), F.col("hub").alias("b"))
    hoods = components(near)

    blocks = hoods.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    bundles = max(1, hoods.count() // BLOCK)
    placed = (hoods.join(blocks, "root")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select(F.col("node").alias("doc"), F.col("root").alias("hood"), "block",
                      F.when(F.col("blocks") == 1, F.struct(F.pmod(F.xxhash64("root"), F.lit(bundles)).alias("at"), F.lit(-1).cast("long").alias("i"), F.lit(-1).cast("long").alias("j")))
                      .otherwise(F.struct(F.col("root").alias("at"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))).alias("task")))
    copies = classes.select(F.col("rep").alias("doc"), "copies")
    compared = (placed.join(copies, "doc").join(texts, "doc")
                .select("task.*", "hood", "block", F.col("doc").alias("rep"), "copies", "text")
                .groupBy("at", "i", "j").applyInPandas(lambda task, rows: _compare(task, rows, threshold), "rep long, links long, root long")
                .checkpoint())
    links = compared.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = components(compared.select(F.col("rep").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "rep")

    known = classes.select("set", "rep", "copies").join(links, "rep", "left").join(groups, "rep", "left")
    return (sketches.select("doc", "set").join(known, "set", "left")
            .select(F.col("doc").alias(key), F.coalesce("rep", "doc").alias("text_id"),
                    F.coalesce("root", "rep", "doc").alias("class_id"),
                    (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links")))


def keep_one(documents: DataFrame, key: str = "doc_id", threshold: float = THRESHOLD) -> DataFrame:
    """The documents without all but the one with the smallest key of each group of alike ones."""
    found = similar_documents(documents.where(F.col(key).isNotNull()), key, threshold)
    extra = found.where(F.col("class_id") != F.col(key)).select(key)
    return documents.join(extra, key, "left_anti")
