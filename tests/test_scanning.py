"""Accepted scans equal a plain loop, however the scans fall into tasks."""

import numpy as np
from pyspark.sql import functions as F

from learnlake.operators import scanning


def plain(times, cooldown, free=None):
    out = []
    for t in times:
        out.append(free is None or t >= free)
        if out[-1]:
            free = t + cooldown
    return out, free


def test_pointers_equal_a_loop():
    rng = np.random.default_rng(3)
    for _ in range(300):
        t = np.sort(rng.integers(0, 60, int(rng.integers(1, 40)))) + 100
        cooldown = int(rng.integers(1, 15))
        starts, ends = scanning.free_after(t, cooldown)
        for free in [None, *range(90, int(t[0]) + cooldown + 1)]:
            want, last = plain(t, cooldown, free)
            assert scanning.accepted_scans(t, cooldown, free).tolist() == want
            step = 0 if free is None else int(np.searchsorted(starts, free))
            assert (ends[step] if step < len(ends) else free) == last


def test_a_scanner_that_never_rests_is_spread_over_tasks(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "busy", i) for i in range(6000)]  # every second, cool-down 2.5 s
    rows += [(10_000 + i, f"d{i % 7}", int(t)) for i, t in enumerate(rng.integers(0, 900, 2000))]
    order = rng.permutation(len(rows))
    scans = spark.createDataFrame([rows[i] for i in order], "seq long, device_id string, t long").select("seq", "device_id", F.timestamp_seconds("t").alias("received_at"))
    small = "spark.sql.adaptive.coalescePartitions.enabled"  # else so few scans end up in one task
    spark.conf.set(small, "false")
    try:
        result = scanning.scan_cooldown(scans, 2.5)
    finally:
        spark.conf.unset(small)
    by_device = {}
    for seq, device, t in sorted(rows, key=lambda r: (r[2], r[0])):
        by_device.setdefault(device, []).append((seq, t))
    want = {}
    for scans_of in by_device.values():
        want |= dict(zip([s for s, _ in scans_of], plain([t for _, t in scans_of], 2.5)[0]))
    got = result.withColumn("task", F.spark_partition_id()).collect()
    assert {r.seq: r.accepted for r in got} == want
    assert len({r.task for r in got if r.device_id == "busy"}) > 3
