"""Connected components of large graphs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.session import ensure_checkpoint_dir

# Edges that a task resolves at a time.
CHUNK_EDGES = 1 << 18


def _resolve(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some edges, and the smallest node that each can reach over them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[x] != root[y]).any():
        np.minimum.at(root, np.maximum(root[x], root[y]), np.minimum(root[x], root[y]))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _resolve_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's nodes (a) with the smallest node in reach (b)."""

    def resolved(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(chunk)
        found = _resolve(edges["a"].to_numpy(), edges["b"].to_numpy())
        return pa.RecordBatch.from_arrays([pa.array(x, edges.schema.field("a").type) for x in found], ["a", "b"])

    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        if chunk and sum(map(len, chunk)) + len(batch) > CHUNK_EDGES:
            yield resolved(chunk)
            chunk = []
        chunk.append(batch)
    if chunk:
        yield resolved(chunk)


def _point(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger_only:
        both = both.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    # dealt out anew, so that both sides of the join are plain exchanges and Spark can split a hub with many edges
    joined = both.join(least.hint("rebalance"), "u")
    if larger_only:
        moved = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is the smallest node it can reach.

    Tasks first resolve chunks of edges on their own, which leaves at most one
    edge for each node of a chunk.  If there are several chunks, they are
    joined by alternately linking larger and smaller neighbours to the smallest
    one.  The edges become stars after a few rounds, about the logarithm of
    the longest path, and never grow in number.  Each round is checkpointed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    state = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    count = links.count()
    resolved = links.coalesce(1 + count // CHUNK_EDGES).mapInArrow(_resolve_chunks, links.schema).checkpoint()
    if count <= CHUNK_EDGES:
        return resolved.toDF("node", "root")
    now = resolved.where("a <> b")
    seen = state(now)
    while True:
        now = _point(_point(now, True), False).checkpoint()
        last, seen = seen, state(now)
        if seen == last:
            break
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
