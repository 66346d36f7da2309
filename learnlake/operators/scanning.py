"""Scanner cool-down: after an accepted scan, a scanner ignores every scan
until the cool-down has passed; ignored scans do not extend it.

Which scans survive depends on the accepted ones before them.  Scans are
range-sorted by scanner and time over all tasks, so a scanner that never
rests is spread like any other.  Every scan points to the next one that would
be accepted after it.  Following these pointers, each sorted partition first
tells what it makes of any time at which its first scanner may become free;
the few steps of that function are composed from partition to partition.
Then each partition marks its accepted scans, knowing how it begins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.session import ensure_checkpoint_dir

COOLDOWN_SECONDS = 1.5


def scanner_requests(requests: DataFrame) -> DataFrame:
    """Every scan a scanner sent, whatever its badge or body: (seq, device_id, received_at)."""
    return requests.where((F.col("action") == "mark_attendance") & F.col("device_id").isNotNull()).select(
        "seq", "device_id", "received_at"
    )


def _pointers(t: np.ndarray, cooldown_us: int) -> list[np.ndarray]:
    """For scans at sorted times: the one accepted 1, 2, 4, ... steps after each (the number of scans: none)."""
    jumps = [np.append(np.searchsorted(t, t + cooldown_us), len(t))]
    while (jumps[-1] < len(t)).any():
        jumps.append(jumps[-1][jumps[-1]])
    return jumps


def free_after(t: np.ndarray, cooldown_us: int) -> tuple[list[int], list[int]]:
    """When the scanner is free again after these scans, by the time from which it is free before them.

    Free from ``starts[i]`` or earlier (but later than the start before), it
    is free again at ``ends[i]``; free later than all starts, nothing changes.
    """
    jumps = _pointers(t, cooldown_us)
    first = np.arange(min(int(jumps[0][0]) + 1, len(t)))  # the last scan before ended its cool-down by then
    last = first
    for jump in reversed(jumps):
        last = np.where(jump[last] < len(t), jump[last], last)
    ends = t[last] + cooldown_us
    steps = np.append(np.flatnonzero(np.diff(ends)), len(ends) - 1)
    return t[first[steps]].tolist(), ends[steps].tolist()


def accepted_scans(t: np.ndarray, cooldown_us: int, free: int | None) -> np.ndarray:
    """Which scans at sorted times are accepted by a scanner that is free from ``free`` on (None: always was)."""
    start = 0 if free is None else int(np.searchsorted(t, free))
    chosen = np.array([start])
    for jump in reversed(_pointers(t, cooldown_us)):
        chosen = np.append(chosen, jump[chosen])
    mark = np.zeros(len(t) + 1, bool)
    mark[chosen] = True
    return mark[:-1]


def _runs(batches: Iterable[pa.RecordBatch]) -> tuple[pa.Table, list[tuple[str, int, int]]] | None:
    """A sorted partition, and where the scans of each of its scanners begin and end."""
    found = [batch for batch in batches if len(batch)]
    if not found:
        return None
    rows = pa.Table.from_batches(found).combine_chunks()
    codes = rows["device_id"].combine_chunks().dictionary_encode()
    device = codes.indices.to_numpy()
    edges = np.flatnonzero(np.concatenate([[True], device[1:] != device[:-1], [True]])).tolist()
    return rows, [(codes.dictionary[int(device[a])].as_py(), a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def scan_cooldown(scans: DataFrame, cooldown_seconds: float = COOLDOWN_SECONDS) -> DataFrame:
    """(seq, device_id, accepted) for scans with (seq, device_id, received_at)."""
    ensure_checkpoint_dir(scans.sparkSession)
    cooldown_us = int(round(cooldown_seconds * 1_000_000))
    timed = scans.where(F.col("device_id").isNotNull()).select("seq", "device_id", F.unix_micros("received_at").alias("t_us"))
    # written once, so both passes see the same partitions
    ordered = timed.orderBy("device_id", "t_us", "seq").withColumn("part", F.spark_partition_id()).checkpoint()

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = _runs(batches)
        if part is not None:
            rows, runs = part
            t = rows["t_us"].to_numpy()
            starts, ends = free_after(t[: runs[0][2]], cooldown_us)
            own = free_after(t[runs[-1][1] :], cooldown_us)[1][0]
            yield pa.RecordBatch.from_pylist([{"part": rows["part"][0].as_py(), "first": runs[0][0], "last": runs[-1][0], "starts": starts, "ends": ends, "own": own}],
                                             pa.schema([("part", pa.int32()), ("first", pa.string()), ("last", pa.string()), ("starts", pa.list_(pa.int64())),
                                                        ("ends", pa.list_(pa.int64())), ("own", pa.int64())]))

    # one row a sorted partition
    summary = ordered.mapInArrow(summarize, "part int, first string, last string, starts array<long>, ends array<long>, own long").collect()
    begins: dict[int, int | None] = {}
    device, free = None, None
    for row in sorted(summary, key=lambda r: r["part"]):
        begins[row["part"]] = free if row["first"] == device else None
        if row["first"] != row["last"] or row["first"] != device:
            free = row["own"]
        else:
            step = int(np.searchsorted(row["starts"], free))
            free = row["ends"][step] if step < len(row["ends"]) else free
        device = row["last"]

    def decide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = _runs(batches)
        if part is not None:
            rows, runs = part
            t, free = rows["t_us"].to_numpy(), begins[rows["part"][0].as_py()]
            accepted = [accepted_scans(t[a:b], cooldown_us, None if a else free) for _, a, b in runs]
            yield from rows.select(["seq", "device_id"]).append_column("accepted", pa.array(np.concatenate(accepted))).to_batches()

    return ordered.mapInArrow(decide, "seq long, device_id string, accepted boolean")
