"""Spreads documents over a new number of shards while moving few bytes.

Documents are held in blocks: a block is the part of an old shard whose texts
share a hash cell, so there are at most old shards x ``CELLS`` of them,
whatever the size of the corpus.  From the sizes of the old shards and the
capacities of the new ones a minimum-cost flow says how many bytes go from
where to where (staying is free, moving costs a unit a byte).  Whole blocks
carry it out, the largest first, and a few small ones even out the rest.  Then
the files of all shards that gained or lost rows are written anew.

Equal texts of one old shard stay together, unless their block would fill more
than half a shard: such a block goes in ``PARTS`` pieces.

Defined cases: a null text has no bytes and still takes its 8 bytes of
overhead.  Null keys are placed like any other.  Repeated rows have slots of
their own.  An empty table gives an empty result.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlake.llm.text_bytes import free_name

CELLS = 1024
PARTS = 8
OVERHEAD = 8
FILE_BYTES = 128 << 20


def least_moves(supply: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Bytes from each old to each new shard, by successive cheapest paths.

    Both sides sum to the same.  Shard ``i`` stays in place as new shard ``i``.
    """
    n, m = len(supply), len(capacity)
    flow = np.zeros((n, m), np.int64)
    left, room = supply.astype(np.int64).copy(), capacity.astype(np.int64).copy()
    cost = 1 - np.eye(n, m, dtype=np.int64)
    while left.sum() > 0:
        # nodes: old shards 0..n-1, new shards n..n+m-1; a flow can be taken back at its cost
        far = np.full(n + m, np.iinfo(np.int64).max // 2)
        came = np.full(n + m, -1)
        far[:n][left > 0] = 0
        for _ in range(n + m):
            forward = (far[:n, None] + cost).min(0)
            by = (far[:n, None] + cost).argmin(0)
            better = forward < far[n:]
            far[n:][better], came[n:][better] = forward[better], by[better]
            back = np.where(flow > 0, far[None, n:] - cost, np.iinfo(np.int64).max // 2)
            closer = back.min(1) < far[:n]
            far[:n][closer], came[:n][closer] = back.min(1)[closer], n + back.argmin(1)[closer]
            if not better.any() and not closer.any():
                break
        end = n + int(np.where(room > 0, far[n:], np.iinfo(np.int64).max).argmin())
        path = [end]
        while came[path[-1]] >= 0:
            path.append(int(came[path[-1]]))
        path.reverse()
        steps = list(zip(path[:-1], path[1:], strict=True))
        amount = min([left[path[0]], room[end - n], *[flow[b, a - n] for a, b in steps if a >= n]])
        for a, b in steps:
            if a < n:
                flow[a, b - n] += amount
            else:
                flow[b, a - n] -= amount
        left[path[0]] -= amount
        room[end - n] -= amount
    return flow


def place_blocks(blocks: pd.DataFrame, shards: int) -> np.ndarray:
    """The new shard of each block (columns old, bytes), near equal in bytes."""
    sizes = blocks.bytes.to_numpy(np.int64)
    old = blocks.old.to_numpy()
    total = int(sizes.sum())
    capacity = np.full(shards, total // shards)
    capacity[: total % shards] += 1
    supply = np.bincount(old, sizes, minlength=int(old.max()) + 1 if len(old) else 0).astype(np.int64)
    flow = least_moves(supply, capacity)
    target = np.empty(len(sizes), int)
    for shard in np.unique(old):
        rows = np.flatnonzero(old == shard)
        rows = rows[np.argsort(-sizes[rows], kind="stable")]
        owed = [(-int(amount), int(to)) for to, amount in enumerate(flow[shard]) if amount]
        heapq.heapify(owed)
        for row in rows:  # to where the most is still owed
            amount, to = owed[0]
            target[row] = to
            heapq.heapreplace(owed, (amount + int(sizes[row]), to))
    load = np.bincount(target, sizes, minlength=shards).astype(np.int64)
    for _ in range(50 * shards):
        most, least = int(load.argmax()), int(load.argmin())
        gap = load[most] - load[least]
        rows = np.flatnonzero((target == most) & (sizes < gap))
        if not len(rows):
            break
        row = rows[np.abs(sizes[rows] - gap / 2).argmin()]
        target[row] = least
        load[most] -= sizes[row]
        load[least] += sizes[row]
    return target


def plan_shards(documents: DataFrame, old: Column, old_shards: int, shards: int, key: str = "doc_id") -> pd.DataFrame:
    """The new shard of every piece of a block, and how many of the shard's rows and bytes come before it.

    At most ``old_shards`` x ``CELLS`` x ``PARTS`` rows of whole numbers.
    """
    pieces = documents.select(*_place_of(old, key), _size().alias("size")).groupBy("old", "cell", "part").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")).toPandas()
    pieces = pieces.sort_values(["old", "cell", "part"]).reset_index(drop=True)
    if int(pieces.old.max() if len(pieces) else 0) >= old_shards:
        raise ValueError(f"present shard numbers must be below {old_shards}")
    whole = pieces.groupby(["old", "cell"]).bytes.transform("sum") <= pieces.bytes.sum() / shards / 2
    unit = pieces.groupby(["old", "cell", pieces.part.where(~whole, -1)]).ngroup()
    units = pieces.groupby(unit).agg({"old": "first", "bytes": "sum"})
    pieces["shard"] = place_blocks(units, shards)[unit]
    pieces["before"] = pieces.groupby("shard").rows.cumsum() - pieces.rows
    pieces["bytes_before"] = pieces.groupby("shard").bytes.cumsum() - pieces.bytes
    return pieces


def _size() -> Column:
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD).cast("long")


def _place_of(old: Column, key: str) -> list[Column]:
    return [old.cast("int").alias("old"), F.pmod(F.xxhash64("text"), F.lit(CELLS)).cast("int").alias("cell"),
            F.pmod(F.xxhash64(F.col(key), F.col("text")), F.lit(PARTS)).cast("int").alias("part")]


def place(documents: DataFrame, plan: pd.DataFrame, old: Column, key: str = "doc_id", file_bytes: int = FILE_BYTES) -> DataFrame:
    """All rows with ``size``, ``old_shard``, ``shard`` and ``slot`` (0, 1, ... in each shard), dealt out by file."""
    added = {"size", "old_shard", "shard", "slot"}
    kept = [c for c in documents.columns if c.lower() not in added]
    at, to = free_name("_at", kept), free_name("_to", kept)
    rows = plan[["old", "cell", "part", "shard"]].assign(file=plan.bytes_before // file_bytes, before=plan.before).astype("int64")
    moves = documents.sparkSession.createDataFrame(rows, "old int, cell int, part int, shard int, file int, before long").select(
        F.struct("old", "cell", "part").alias(at), F.struct("shard", "file", "before").alias(to))
    sized = documents.select(*kept, _size().alias("size"), F.struct(*_place_of(old, key)).alias(at))
    # one exchange, by shard and file, serves both the numbering and the writing
    dealt = sized.join(F.broadcast(moves), at).repartition(F.col(to)["shard"], F.col(to)["file"])
    within = Window.partitionBy(F.col(to)["shard"], F.col(to)["file"], at).orderBy(F.col(key), F.xxhash64("text"))
    return dealt.select(*kept, "size", F.col(at)["old"].alias("old_shard"), F.col(to)["shard"].alias("shard"),
                        (F.col(to)["before"] + F.row_number().over(within) - 1).alias("slot"))


def reshard(documents: DataFrame, old: Column, old_shards: int, shards: int, path: str, key: str = "doc_id",
            file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the affected shards anew, as ``path/shard=N``, and return all rows with ``size``, ``old_shard``, ``shard`` and ``slot``.

    ``old`` is the number of a row's present shard, below ``old_shards``.
    Rows of rewritten shards are read back from their files; a shard that
    neither gains nor loses a row isn't written.
    """
    plan = plan_shards(documents, old, old_shards, shards, key)
    placed = place(documents, plan, old, key, file_bytes)
    moved = plan[plan.shard != plan.old]
    touched = sorted({int(n) for n in [*moved.shard, *moved.old]})
    if not touched:
        return placed
    placed.where(F.col("shard").isin(touched)).write.partitionBy("shard").parquet(path)
    written = documents.sparkSession.read.schema(placed.schema).parquet(path).select(placed.columns)
    untouched = [n for n in range(shards) if n not in touched]
    return written.unionByName(placed.where(F.col("shard").isin(untouched))) if untouched else written
