"""Traces the records of one topic back to earlier records of another with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.messages import dedup_records
from tidepool.operators.ordered import max_before

# How far back a payment's event may lie: one hour.
TRACE_WITHIN_MS = 3_600_000
# Each key is put in order by minutes, so that one busy key is spread over many tasks.
_MINUTE_TICKS = 2 * 60_000_000


def trace_back(effects: DataFrame, causes: DataFrame, within_ms: int = TRACE_WITHIN_MS) -> DataFrame:
    """Every record of `effects` with the last record of `causes` that has its key and is at most
    `within_ms` older, both ends included.

    Columns: partition, offset, timestamp and key of the effect; `event_partition`, `event_offset`
    and `gap_ms` of its cause, null where there is none. Equal timestamps go to the greater
    partition, then the greater offset. Copies of a record count once, and a null key matches nothing.
    """
    effects = dedup_records(effects).select("partition", "offset", "timestamp", "key")
    # Two ticks a microsecond: causes take the first, so an effect also sees those of its own time.
    tick = F.unix_micros("timestamp") * 2
    found = F.struct("timestamp", "partition", "offset")
    keyed = F.col("key").isNotNull()
    both = effects.where(keyed).select("*", (tick + 1).alias("tick"), F.lit(None).alias("found")).unionByName(
        causes.where(keyed).select("key", tick.alias("tick"), found.alias("found")), allowMissingColumns=True
    )
    traced = max_before(both, ["key"], "tick", "found", "cause", width=_MINUTE_TICKS).where(F.col("offset").isNotNull())
    gap = F.unix_micros("timestamp") - F.unix_micros("cause.timestamp")
    near = gap <= F.lit(within_ms * 1000)
    matched = traced.select(
        "partition", "offset", "timestamp", "key",
        F.when(near, F.col("cause.partition")).alias("event_partition"),
        F.when(near, F.col("cause.offset")).alias("event_offset"),
        F.when(near, F.floor(gap / 1000)).alias("gap_ms"),
    )
    return matched.unionByName(effects.where(~keyed), allowMissingColumns=True)
