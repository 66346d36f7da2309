"""Groups near copies: documents that share at least 85 % of their three-word shingles.

1. Texts with equal shingle sets form one class, which goes on as one.
2. Classes that share a band of MinHash values are candidates.  Each is first
   compared with the smallest class of the band only, so a large group of
   copies costs one comparison a member and band.
3. Bands whose classes aren't all connected by then are looked at whole:
   classes are compared in blocks, but never two that are already connected.

A comparison reads the MinHash signatures a batch at a time and stops as soon
as the posterior probability that the pair is similar enough falls below
``MISS``.  What survives is confirmed on the full shingle sets.

Words are what stands between blanks, tabs and line breaks; A-Z count as a-z.

Defined cases: a text of fewer than three words has one shingle, all its words.
One without words (null and empty ones too) has none and is like no other.
Rows that share a key are judged by their own texts.  Rows without a key join
groups but never name one.  Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm.components import components
from learnlake.llm.text_bytes import LOWER, SPACE, Chunk, StretchHash, combine, map_texts, mix, runs
from learnlake.session import ensure_checkpoint_dir

SHINGLE = 3
PERCENT = 85
# A pair at the threshold shares no band with a chance of about 7 in a billion.
BANDS, BAND_WIDTH = 32, 5
# Signature values compared at a time, and the chance at which a pair is given up.
BATCH = 16
MISS = 1e-6
# Shingles in a block of classes that are compared with each other.
BLOCK_SHINGLES = 500_000

_VALUES = BANDS * BAND_WIDTH
_SEEDS = np.random.default_rng(13).integers(1, 1 << 63, _VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(chunk: Chunk) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles."""
    plain = LOWER[chunk.data]
    starts, ends = runs(~SPACE[plain], chunk.offsets)
    words = StretchHash(plain)(starts, ends)
    bounds = np.searchsorted(starts, chunk.offsets)
    return [np.unique(combine(words[a:b], min(SHINGLE, b - a))) if b > a else np.empty(0, np.uint64)
            for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of MinHash values for each set; empty sets get the largest values."""
    out = np.full((len(sets), _VALUES), np.iinfo(np.uint32).max, np.uint32)
    sizes = np.array([len(s) for s in sets], np.int64)
    some = np.flatnonzero(sizes)
    if len(some):
        hashes = np.concatenate(sets)
        starts = (np.cumsum(sizes) - sizes)[some]
        for k, seed in enumerate(_SEEDS):
            out[some, k] = np.minimum.reduceat(((hashes * seed) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def _sketch(chunk: Chunk) -> list:
    sets = shingle_sets(chunk)
    values = signatures(sets).astype(np.uint64).reshape(len(sets), BANDS, BAND_WIDTH)
    bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
    for k in range(BAND_WIDTH):
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
    names = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
    return [[len(s) for s in sets], names, list(bands.view(np.int64))]


def _pack(chunk: Chunk) -> list:
    """Shingle sets, and signatures of 16 bits a value."""
    sets = shingle_sets(chunk)
    return [[s.tobytes() for s in sets], [row.tobytes() for row in signatures(sets).astype(np.uint16)]]


@lru_cache
def least_matches(percent: int, miss: float) -> tuple[int, ...]:
    """After each batch of values: how many must match so far for the pair to stay.

    With all similarities equally likely at first, m matches among n values
    leave P(similarity >= t) = P(Binomial(n + 1, t) <= m).
    """
    t, least = percent / 100, []
    for n in range(BATCH, _VALUES + 1, BATCH):
        chances = np.cumsum([comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n + 1)])
        least.append(int(np.searchsorted(chances, miss)))
    return tuple(least)


def likely(a: np.ndarray, b: np.ndarray, percent: int, left: np.ndarray | None = None) -> np.ndarray:
    """Numbers of the rows of ``a`` and ``b`` (signatures) that may be similar enough; ``a`` may be one row for all.

    ``left`` limits the rows looked at.
    """
    left = np.arange(len(b)) if left is None else left
    matches = np.zeros(len(left), np.int64)
    for step, least in enumerate(least_matches(percent, MISS)):
        part = slice(step * BATCH, (step + 1) * BATCH)
        matches += np.count_nonzero((a[part] if a.ndim == 1 else a[left, part]) == b[left, part], axis=1)
        left, matches = left[matches >= least], matches[matches >= least]
    return left


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets share enough."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _signature_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, _VALUES)


def _confirm(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose sets are similar."""
    for batch in batches:
        pairs = dict(zip(batch.schema.names, batch.columns, strict=True))
        good = [i for i in likely(_signature_rows(pairs["signature_a"]), _signature_rows(pairs["signature_b"]), percent)
                if similar(*[np.frombuffer(pairs[side][i].as_py(), np.uint64) for side in ("set_a", "set_b")], percent)]
        yield batch.select(["a", "b"]).take(pa.array(good, pa.int64()))


def _connect(rows: pa.Table, percent: int) -> pa.Table:
    """Links between the groups of the classes in one task; classes of one group aren't compared."""
    found = []
    rows = rows.combine_chunks().sort_by([("hood", "ascending"), ("rep", "ascending")])
    hoods = rows["hood"].to_numpy()
    bounds = np.flatnonzero(np.concatenate([[True], hoods[1:] != hoods[:-1], [True]]))
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        part = rows.slice(first, last - first)
        sets = [np.frombuffer(s, np.uint64) for s in part["set"].to_pylist()]
        values = _signature_rows(part["signature"])
        side = part["block"].to_numpy()
        group = part["label"].to_numpy().copy()
        across = len(np.unique(side)) > 1
        for i in range(len(sets) - 1):
            others = i + 1 + np.flatnonzero((group[i + 1 :] != group[i]) & (side[i + 1 :] != side[i] if across else True))
            for j in likely(values[i], values, percent, others):
                if group[i] != group[j] and similar(sets[i], sets[j], percent):
                    found.append((group[i], group[j]))
                    group[group == max(group[i], group[j])] = min(group[i], group[j])
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _blocks(hoods: DataFrame, members: DataFrame) -> DataFrame:
    """The members (with ``rep`` and ``n``) of each neighbourhood, dealt to tasks that compare blocks of bounded size."""
    placed = hoods.withColumnsRenamed({"node": "rep", "root": "hood"}).join(members, "rep")
    sizes = placed.groupBy("hood").agg(F.sum("n").alias("shingles"))
    bundles = 1 + (sizes.agg(F.sum("shingles")).first()[0] or 0) // BLOCK_SHINGLES
    none = F.lit(-1).cast("long")
    bundle = F.struct(F.pmod(F.xxhash64("hood"), F.lit(bundles)).alias("at"), none.alias("i"), none.alias("j"))
    pair = F.struct(F.col("hood").alias("at"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return (placed.join(sizes.select("hood", F.ceil(F.col("shingles") / BLOCK_SHINGLES).alias("blocks")), "hood")
            .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("task", F.when(F.col("blocks") == 1, bundle).otherwise(pair)))


def near_copies(documents: DataFrame, key: str = "doc_id", percent: int = PERCENT) -> DataFrame:
    """One row a document: its key, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key that links of similar documents
    reach.  The document with that key is kept, the others are copies of it.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(key).alias("doc"), "text")
    sketches = map_texts(texts, "n long, name binary, bands array<long>", _sketch, keep=["doc"]).checkpoint()
    classes = (sketches.where("name is not null and doc is not null").groupBy("name")
               .agg(F.min("doc").alias("rep"), F.first("n").alias("n"), F.first("bands").alias("bands")).checkpoint())
    banded = classes.select("rep", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("rep").alias("hub"), F.count("*").alias("members")).where("members > 1")
    pair = [F.col("rep").alias("a"), F.col("hub").alias("b")]
    candidates = banded.join(hubs, "band").where("rep <> hub").select(*pair).distinct().checkpoint()

    wanted = candidates.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    packed = map_texts(texts.join(wanted, "doc"), "set binary, signature binary", _pack, keep=["doc"]).checkpoint()
    side = lambda name: packed.select(F.col("doc").alias(name), F.col("set").alias(f"set_{name}"), F.col("signature").alias(f"signature_{name}"))
    links = (candidates.join(side("a"), "a").join(side("b"), "b")
             .mapInArrow(lambda batches: _confirm(batches, percent), "a long, b long").checkpoint())
    groups = components(links)

    labels = classes.join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(
        "rep", "n", "bands", F.coalesce("root", "rep").alias("label")).checkpoint()
    labelled = labels.select("rep", "label", F.explode("bands").alias("band"))
    # with two members only, the one pair there is was compared
    apart = (labelled.groupBy("band").agg(F.min("rep").alias("hub"), F.count("*").alias("members"), F.min("label").alias("low"), F.max("label").alias("high"))
             .where("members > 2 and low < high"))
    hoods = components(labelled.join(apart.select("band", "hub"), "band").where("rep <> hub").select(*pair))
    more = (_blocks(hoods, labels.drop("bands")).join(packed.withColumnRenamed("doc", "rep"), "rep")
            .select("task.*", "hood", "block", "rep", "label", "set", "signature")
            .groupBy("at", "i", "j").applyInArrow(lambda rows: _connect(rows, percent), "a long, b long").checkpoint())
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    known = classes.select("name", "rep").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    component = F.coalesce("root", "rep", "doc")
    return (sketches.select("doc", "n", "name").join(known, "name", "left")
            .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.col("doc").eqNullSafe(component).alias("kept")))
