"""Sessions of activity per message key, split by silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.audit import RECORD_ID

# Silence that ends a session: 30 minutes.
SESSION_GAP_MS = 30 * 60_000


def key_sessions(records: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """(key, session_start, session_end, messages) of every session of every non-null key.

    A session starts at a key's first record and at each record more than `gap_ms` after the
    one before it in timestamp order. Copies of a record count once.

    Two records of a key within the same slot of `gap_ms` can't be in different sessions. So the
    records are first counted per (key, slot), which combines those of a hot key where they are
    read, and only slots are put in order: at most 48 rows a day for each key at 30 minutes.
    """
    gap = F.lit(gap_ms * 1000).cast("bigint")
    at = F.unix_micros("timestamp")
    slots = (
        records.where(F.col("key").isNotNull())
        .select(*RECORD_ID, "key", "timestamp").distinct()
        .groupBy("key", (at - F.pmod(at, gap)).alias("slot"))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("n"))
    )
    in_order = Window.partitionBy("key").orderBy("slot")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    numbered = slots.withColumn("opens", F.when(silence <= gap, 0).otherwise(1)).withColumn(
        "session", F.sum("opens").over(in_order)
    )
    return numbered.groupBy("key", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("messages")
    ).drop("session")
