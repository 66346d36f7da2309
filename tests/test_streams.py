"""Streams read a folder in several micro-batches, restart from their
checkpoint, and end equal to the batch operators."""

import os

from pyspark.sql import functions as F
from learnlake.sources.tables import Catalog


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files, one folder write per part, in key order."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns[:1]), F.lit(parts)))
    for p in range(parts):
        keyed.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_scan_cooldown_stream_equals_batch_for_ordered_arrival(spark, sf_dir, scratch):
    from learnlake.operators import scanning
    from learnlake.streaming.cooldown import scan_cooldown_stream

    c = Catalog(spark, sf_dir)
    src = os.path.join(scratch, "requests")
    reqs = c.api_requests
    cuts = reqs.agg(F.percentile_approx(F.unix_micros("received_at"), [0.33, 0.66])).first()[0]
    t = F.unix_micros("received_at")
    parts = [reqs.where(t < cuts[0]), reqs.where((t >= cuts[0]) & (t < cuts[1])), reqs.where(t >= cuts[1])]
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    # a day-long cool-down, so that decisions depend on earlier micro-batches
    cooldown = 86_400.0
    parts[0].coalesce(1).write.mode("append").parquet(src)
    scan_cooldown_stream(spark, src, state, ckpt, cooldown)
    for p in parts[1:]:
        p.coalesce(1).write.mode("append").parquet(src)
    final = scan_cooldown_stream(spark, src, state, ckpt, cooldown, max_files_per_trigger=1)
    expect = scanning.scan_cooldown(scanning.scanner_requests(reqs), cooldown)
    assert sorted(final.collect()) == sorted(expect.collect())
