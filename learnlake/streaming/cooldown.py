"""The scanner cool-down as a stream.

Each scanner's state is the time until which it ignores scans.  Within a
micro-batch a scanner's scans are taken in (received_at, seq) order and
decided against that state with ``applyInPandasWithState``; the state moves
on with every accepted scan.  When scans arrive in time order the result
equals the batch :func:`learnlake.operators.scanning.scan_cooldown`.  A scan
that arrives after later scans of its scanner were decided is judged against
the current state: the stream cannot revise decisions already emitted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from learnlake.operators.scanning import COOLDOWN_SECONDS, scanner_requests
from learnlake.streaming.jobs import _run, stream_table
from learnlake.streaming.store import BatchStore

DECISION_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("device_id", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
])
STATE_SCHEMA = T.StructType([T.StructField("until_us", T.LongType())])


def scan_cooldown_stream(spark: SparkSession, source: str, state_root: str, checkpoint: str,
                         cooldown_seconds: float = COOLDOWN_SECONDS, file_glob: str | None = None,
                         trigger: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Decide every scan as it arrives; returns all decisions made so far."""
    cooldown_us = int(round(cooldown_seconds * 1_000_000))
    store = BatchStore(spark, state_root)

    # defined here so that it travels to the Python workers by value
    def decide(key, batches, state):
        until = state.get[0] if state.exists else None
        # a busy scanner's scans come in several Arrow batches, which are in no order between them
        for pdf in [pd.concat(list(batches))]:
            pdf = pdf.sort_values(["t_us", "seq"], kind="mergesort")
            t = pdf["t_us"].to_numpy()
            accepted = np.zeros(len(t), dtype=bool)
            for i in range(len(t)):
                if until is None or t[i] >= until:
                    accepted[i] = True
                    until = int(t[i]) + cooldown_us
            yield pd.DataFrame({"seq": pdf["seq"].to_numpy(), "device_id": pdf["device_id"].to_numpy(),
                                "accepted": accepted})
        if until is not None:
            state.update((until,))

    scans = scanner_requests(stream_table(spark, source, "api_requests", file_glob, max_files_per_trigger)).select(
        "seq", "device_id", F.unix_micros("received_at").alias("t_us")
    )
    decided = scans.groupBy("device_id").applyInPandasWithState(
        decide, DECISION_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not store.committed("decisions", batch_id):
            store.write("decisions", batch_id, batch)

    _run(decided, handle, checkpoint, trigger)
    return store.read_all("decisions", DECISION_SCHEMA)
