"""Removes every passage of ``LENGTH`` bytes that occurs more than once in a corpus.

The texts are parsed the prefix-free way: a rolling hash of a few bytes
triggers the start of a phrase, so equal passages are cut into equal phrases
wherever they stand.  A passage is then known by its way into its first phrase
start and by what follows it, and the corpus can be put in order phrase by
phrase instead of byte by byte:

1. Each phrase start is sorted by the bytes that follow it and by its whole
   context, which is all that the passages entering through it can cover.
   Starts with a following that is unique end all passages across them.
   Contexts that occur twice settle all their passages at once.
2. What is left, mostly at the edges of copies, is compared passage by passage.

Texts travel in packed blocks; starts and passages as packed hashes, each
distinct one once a block, so a passage that many documents share costs one
entry a block.  What is taken for equal agrees in 128 bits of hashes.

Defined cases: null and empty texts have no bytes and lose none.  Shorter
texts lose nothing.  Passages never cross texts.  Repeated rows are copies of
each other and lose all that is long enough.  Bytes are cut where the passages
end, which may be inside a character, so what is kept is binary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from learnlake.llm.text_bytes import StretchHash, small_batches, text_chunks
from learnlake.session import scratch_path

LENGTH = 200
# Bytes hashed for a trigger; one place in 2^TRIGGER_BITS is one.
TRIGGER, TRIGGER_BITS = 8, 5
# Bytes after a phrase start that tell whether it is unique.
KEY = 40
BLOCK_BYTES = 2 << 20
# Text that one sorting task looks after.
BUCKET_BYTES = 24 << 20

DEAD, SETTLED, SPOKESMAN, OPEN = 0, 1, 2, 3


def _pack(data: np.ndarray) -> bytes:
    return np.int64(data.nbytes).tobytes() + pa.compress(np.ascontiguousarray(data), "zstd", asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    size = int(np.frombuffer(packed[:8], np.int64)[0])
    return np.frombuffer(pa.decompress(packed[8:], size, "zstd", asbytes=True), kind)


def _spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start up to its end, the end excluded."""
    counts = np.maximum(ends - starts, 0)
    skipped = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - skipped, counts)


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    change = np.zeros(size + 1, np.int32)
    some = ends > starts
    np.add.at(change, starts[some], 1)
    np.add.at(change, ends[some], -1)
    return np.cumsum(change[:-1]) > 0


@dataclass
class Parse:
    """The phrase starts of a block's texts, and which passages enter through each."""

    data: np.ndarray
    offsets: np.ndarray
    length: int

    def __post_init__(self):
        data, offsets, length = self.data, self.offsets, self.length
        self.hash = StretchHash(data)
        n = len(data)
        grams = self.hash.raw(np.arange(max(n - TRIGGER + 1, 0)), TRIGGER) >> np.uint64(64 - TRIGGER_BITS)
        at = np.flatnonzero(grams == 0)
        text = np.searchsorted(offsets, at, "right") - 1
        whole = at + KEY <= offsets[text + 1]
        self.at, text = at[whole], text[whole]
        begin, self.end = offsets[text], offsets[text + 1]
        before = np.concatenate([[-1], self.at[:-1]]) if len(self.at) else self.at
        # passages that start in first..last have this phrase start as their first one
        self.first = np.maximum(np.maximum(before + 1, begin), self.at - (length - KEY))
        self.last = np.minimum(self.at, self.end - length)

    def starts(self) -> np.ndarray:
        """Two hashes a phrase start: of what follows, and of the whole context."""
        follows = self.hash(self.at, self.at + KEY)
        context = self.hash(self.first, np.minimum(self.at + self.length, self.end))
        return np.stack([follows, context], 1)

    def passages(self, at: np.ndarray) -> np.ndarray:
        """Two independent hashes of each passage that starts in ``at``."""
        ends = at + self.length
        return np.stack([self.hash(at, ends), StretchHash(self.data, second=True)(at, ends)], 1)

    def unsettled(self, state: np.ndarray) -> np.ndarray:
        """Starts of the passages to compare one by one."""
        dead = np.append(np.where(state == DEAD, self.at, np.iinfo(np.int64).max // 2), np.iinfo(np.int64).max // 2)
        ahead = np.minimum.accumulate(dead[::-1])[::-1][1:]
        last = np.minimum(self.last, ahead + KEY - self.length - 1)
        # a unique start in another text doesn't matter: passages end before it
        some = (state == SPOKESMAN) | (state == OPEN)
        entered = _covered(self.first, self.at + 1, len(self.data))
        room = _covered(self.offsets[:-1], self.offsets[1:] - self.length + 1, len(self.data))
        return np.concatenate([_spread(self.first[some], last[some] + 1), np.flatnonzero(room & ~entered)])

    def removed(self, state: np.ndarray, repeated: np.ndarray) -> np.ndarray:
        """Which bytes repeated passages cover, from the settled starts and the single ``repeated`` passages."""
        settled = ((state == SETTLED) | (state == SPOKESMAN)) & (self.last >= self.first)
        starts = np.concatenate([self.first[settled], repeated])
        ends = np.concatenate([self.last[settled], repeated]) + self.length
        return _covered(starts, ends, len(self.data))


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in order, how often each occurs (2: twice or more), and each row's number."""
    rows = hashes if hashes.ndim == 2 else hashes[:, None]
    order = np.lexsort(rows.T[::-1])
    ordered = rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(1)
    number = np.empty(len(rows), np.int64)
    number[order] = np.cumsum(new) - 1
    return ordered[new], np.minimum(np.bincount(number, minlength=int(new.sum())), 2).astype(np.uint8), number


def _judge_starts(rows: np.ndarray, often: np.ndarray) -> np.ndarray:
    """The state of each phrase start among all that share a bucket."""
    order = np.lexsort((rows[:, 1], rows[:, 0]))
    ordered, often = rows[order], often[order].astype(np.int64)
    new_key, new = np.ones(len(rows), bool), np.ones(len(rows), bool)
    new_key[1:] = ordered[1:, 0] != ordered[:-1, 0]
    new[1:] = new_key[1:] | (ordered[1:, 1] != ordered[:-1, 1])
    key, context = np.cumsum(new_key) - 1, np.cumsum(new) - 1
    same_key = np.bincount(key, often)[key]
    same_context = np.bincount(context, often)[context]
    mixed = np.bincount(key, new)[key] > 1
    # of equal contexts in a mixed company, one compares its passages for all
    state = np.where(same_key < 2, DEAD, np.where(same_context < 2, OPEN, np.where(mixed & new, SPOKESMAN, SETTLED)))
    out = np.empty(len(rows), np.uint8)
    out[order] = state
    return out


def _judge_passages(rows: np.ndarray, often: np.ndarray) -> np.ndarray:
    """Whether each passage occurs twice among all that share a bucket."""
    number = _distinct(rows)[2]
    return (np.bincount(number, often)[number] > 1).astype(np.uint8)


def _ask(block: int, hashes: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """The block's distinct hashes, by the bucket that judges them."""
    rows, often, _ = _distinct(hashes)
    bucket = (rows[:, 0] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    used, first = np.unique(bucket[order], return_index=True)
    if len(used):
        parts = np.split(order, first[1:])
        yield pa.RecordBatch.from_pydict({"bucket": used, "block": np.full(len(used), block), "hashes": [rows[p].tobytes() for p in parts],
                                          "often": [often[p].tobytes() for p in parts]})


def _answers(hashes: np.ndarray, buckets: int, replies: list[dict]) -> np.ndarray:
    """What was found for each of the hashes that ``_ask`` sent."""
    rows, _, number = _distinct(hashes)
    bucket = (rows[:, 0] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found = np.zeros(len(rows), np.uint8)
    if replies:
        found[order] = np.concatenate([_unpack(r["found"], np.uint8) for r in sorted(replies, key=lambda r: r["bucket"])])
    return found[number]


def _judged(asked: DataFrame, judge, width: int, path: str) -> DataFrame:
    """Replies to each block, written to ``path``."""

    def run(group: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(h.as_py(), np.uint64) for h in group["hashes"]]).reshape(-1, width)
        often = [np.frombuffer(o.as_py(), np.uint8) for o in group["often"]]
        found = np.split(judge(rows, np.concatenate(often)), np.cumsum([len(o) for o in often])[:-1])
        return pa.table({"block": group["block"], "bucket": group["bucket"], "found": [_pack(f) for f in found]})

    replies = asked.groupBy("bucket").applyInArrow(run, "block long, bucket long, found binary")
    replies.groupBy("block").agg(F.collect_list(F.struct("bucket", "found")).alias("replies")).write.parquet(path)
    return asked.sparkSession.read.parquet(path)


def remove_repeats(documents: DataFrame, key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """For each row: its key, ``n_bytes``, the removed ``spans`` (begin, end) and the ``kept`` bytes."""
    spark = documents.sparkSession
    small_batches(spark)
    folder = scratch_path(spark, "repeats")
    key_type = documents.schema[key].dataType

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for chunk in text_chunks(batches, max_bytes=BLOCK_BYTES, max_rows=1 << 16):
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([len(chunk.data)]), pa.array([chunk.rows.column(0).to_pylist()], pa.list_(to_arrow_type(key_type))),
                 pa.array([_pack(chunk.offsets)]), pa.array([_pack(chunk.data)])], ["block", "bytes", "keys", "offsets", "data"])
            number += 1

    keyed = documents.select(F.col(key), "text")
    keyed.mapInArrow(pack, f"block long, bytes long, keys array<{key_type.simpleString()}>, offsets binary, data binary").write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    buckets = 1 + (blocks.agg(F.sum("bytes")).first()[0] or 0) // BUCKET_BYTES
    # a text has more passages than phrase starts
    passage_buckets = 2 * buckets

    def parses(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Parse]]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}
                yield row, Parse(_unpack(row["data"], np.uint8), _unpack(row["offsets"], np.int64), length)

    def ask_starts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, parse in parses(batches):
            yield from _ask(row["block"], parse.starts(), buckets)

    def ask_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, parse in parses(batches):
            at = parse.unsettled(_answers(parse.starts(), buckets, row["starts"]))
            yield from _ask(row["block"], parse.passages(at), passage_buckets)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, parse in parses(batches):
            state = _answers(parse.starts(), buckets, row["starts"])
            at = parse.unsettled(state)
            again = _answers(parse.passages(at), passage_buckets, row["passages"]) > 0
            gone = parse.removed(state, at[again])
            spans, kept, bounds = [], [], parse.offsets
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                edge = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
                spans.append([{"begin": int(x), "end": int(y)} for x, y in edge.reshape(-1, 2)])
                kept.append(parse.data[a:b][~gone[a:b]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["keys"], to_arrow_type(key_type)), pa.array(np.diff(bounds)),
                 pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                [key, "n_bytes", "spans", "kept"])

    question = "bucket long, block long, hashes binary, often binary"
    text = blocks.select("block", "offsets", "data")
    starts = _judged(text.mapInArrow(ask_starts, question), _judge_starts, 2, f"{folder}/starts").withColumnRenamed("replies", "starts")
    met = F.coalesce("starts", F.array().cast("array<struct<bucket:long,found:binary>>")).alias("starts")
    asked = text.join(starts, "block", "left").select("block", "offsets", "data", met).mapInArrow(ask_passages, question)
    passages = _judged(asked, _judge_passages, 2, f"{folder}/passages").withColumnRenamed("replies", "passages")
    return (blocks.join(starts, "block", "left").join(passages, "block", "left")
            .select("block", "keys", "offsets", "data", met, F.coalesce("passages", F.array().cast("array<struct<bucket:long,found:binary>>")).alias("passages"))
            .mapInArrow(cut, f"`{key}` {key_type.simpleString()}, n_bytes long, spans array<struct<begin:long,end:long>>, kept binary"))
