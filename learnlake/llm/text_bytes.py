"""Texts as flat UTF-8 byte arrays, for vectorized work inside Spark tasks.

Tasks receive Arrow batches.  ``text_chunks`` cuts them into chunks of bounded
size, so the memory of a task does not depend on how long or how many the
texts are (one text longer than the limit is a chunk of its own).  All
offsets are int64 positions in the chunk's byte array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 4096
BATCH_ROWS = 1000

# An odd multiplier has an inverse modulo 2^64, which lets a hash of any
# stretch be read off two prefix sums.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES, _MORE_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Chunk:
    """Some rows of a batch and the bytes of their texts (null texts are empty)."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[Chunk]:
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        if texts.null_count:
            texts = pc.fill_null(texts, "")
        width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, bounds, data = texts.buffers()
        if len(texts) == 0:
            continue
        offsets = np.frombuffer(bounds, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        flat = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), first + max_rows, len(texts))
            begin, end = offsets[first], offsets[last]
            yield Chunk(batch.slice(first, last - first), flat[begin:end], offsets[first : last + 1] - begin)
            first = last


def byte_class(members: bytes | Iterable[int]) -> np.ndarray:
    """A table that says for each byte whether it belongs to the class."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


# White space as most corpus tools split on it: blank, tab, line and page breaks.
SPACE = byte_class([0x20, *range(0x09, 0x0E)])
# Digits, ASCII letters and every byte of a non-ASCII character.
WORD = byte_class([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
# Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values that stay within one text."""
    n = len(member)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    begins = member.copy()
    begins[1:] &= ~member[:-1] | edge[1:-1]
    ends = member.copy()
    ends[:-1] &= ~member[1:] | edge[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def per_text(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the sorted positions fall into each text."""
    return np.diff(np.searchsorted(positions, offsets))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between neighbouring offsets (0 for an empty stretch)."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


_powers_up_to_now: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the multiplier and of its inverse, at least ``size`` of each; a worker keeps them."""
    if len(_powers_up_to_now[0]) < size:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            powers = np.full(-(-size // (1 << 18)) << 18, base, np.uint64)
            powers[0] = 1
            _powers_up_to_now[k] = np.cumprod(powers, dtype=np.uint64)
    return _powers_up_to_now


class StretchHash:
    """64-bit hashes of arbitrary stretches of a byte array, from prefix sums modulo 2^64.

    ``second`` gives hashes that are independent of the usual ones; both together have 128 bits.
    """

    def __init__(self, data: np.ndarray, second: bool = False):
        up, self._down = _powers(len(data) + 1)
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        codes = _MORE_BYTE_CODES if second else _BYTE_CODES
        np.cumsum(codes[data] * up[: len(data)], dtype=np.uint64, out=self._prefix[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._prefix[ends] - self._prefix[starts]) * self._down[starts])

    def raw(self, starts: np.ndarray, width: int) -> np.ndarray:
        """A faster hash of ``width`` bytes from each start; only its high bits are well mixed."""
        return (self._prefix[starts + width] - self._prefix[starts]) * self._down[starts]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a one-to-one map of uint64)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def combine(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` neighbouring values; shorter by ``width - 1`` than the input."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + values[k : k + n]
    return mix(out)


def small_batches(spark: SparkSession) -> None:
    """Spark hands rows to Python tasks in batches of a number, not a size; texts may be long, so keep it low."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def free_name(name: str, taken: Iterable[str]) -> str:
    """The name, lengthened until no column has it."""
    taken = {column.lower() for column in taken}
    while name.lower() in taken:
        name += "_"
    return name


def map_texts(documents: DataFrame, added: str, compute: Callable[[Chunk], list], keep: list[str] | None = None,
              chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The ``keep`` columns (all by default) of every row, with the columns ``added`` (DDL) that ``compute`` returns.

    A column of the input that has the name of an added one is replaced.
    """
    small_batches(documents.sparkSession)
    new = StructType.fromDDL(added)
    taken = {name.lower() for name in new.names}
    kept = [name for name in (documents.columns if keep is None else keep) if name.lower() not in taken]
    types = pa.schema([pa.field(f.name, to_arrow_type(f.dataType)) for f in new])
    text = free_name("_text", kept)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, text, chunk_bytes):
            values = [pa.array(v, t.type) if not isinstance(v, pa.Array) else v.cast(t.type)
                      for v, t in zip(compute(chunk), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*chunk.rows.columns[1:], *values], [*kept, *new.names])

    schema = StructType([*[documents.schema[name] for name in kept], *new.fields])
    source = documents.select(F.col("text").alias(text), *[F.col(f"`{name}`") for name in kept])
    return source.mapInArrow(run, schema)
