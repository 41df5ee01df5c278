"""Audits of the topic log: copies, offset gaps, late records, key and partition skew, and
record validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions import blank_of_spaces, is_valid_utf8
from tidepool.operators.messages import dedup_records, value_bytes
from tidepool.operators.ordered import absent_runs, max_before

RECORD_ID = ("topic", "partition", "offset")
# A producer-time record is late when it is more than this far behind its partition.
LATE_AFTER_MS = 30_000


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Records present in two or more rows, with their number of copies."""
    return (
        records.groupBy(*RECORD_ID)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Runs of missing offsets inside each partition's retained range."""
    offsets = records.select(*RECORD_ID).distinct()
    gaps = absent_runs(offsets, ["topic", "partition"], "offset")
    return gaps.withColumn("missing", F.col("gap_until") - F.col("gap_from"))


def with_prior_max_ts(records: DataFrame) -> DataFrame:
    """Adds `prev_max_ts`: the latest timestamp at lower offsets of the same partition."""
    return max_before(records, ["topic", "partition"], "offset", "timestamp", "prev_max_ts")


def lateness_ms() -> Column:
    return F.unix_millis(F.col("prev_max_ts")) - F.unix_millis(F.col("timestamp"))


def is_late(after_ms: int = LATE_AFTER_MS) -> Column:
    """Producer-time record more than `after_ms` behind what its partition already delivered."""
    return F.coalesce(
        (F.col("timestamp_type") == F.lit(0)) & (lateness_ms() > F.lit(after_ms)), F.lit(False)
    )


def late_records(records: DataFrame, after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Distinct late records with how far (ms) they lag behind their partition."""
    flagged = with_prior_max_ts(dedup_records(records))
    return flagged.where(is_late(after_ms)).select(
        *RECORD_ID, "timestamp", lateness_ms().alias("lateness_ms")
    )


def quarantine_reason(key: str = "key", value: str = "value") -> Column:
    """First matching reason a record cannot be processed, or null."""
    k, v = F.col(key), F.col(value)
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(k.isNotNull() & ~is_valid_utf8(k), F.lit("invalid_key"))
        .when(~is_valid_utf8(v), F.lit("invalid_value"))
        .when(blank_of_spaces(v.cast("string")), F.lit("blank_value"))
    )


def split_quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct quarantined records with reason, all other records unchanged)."""
    tagged = records.withColumn("reason", quarantine_reason())
    quarantined = dedup_records(tagged.where(F.col("reason").isNotNull())).select(
        *RECORD_ID, "reason", "key", "value"
    )
    passed = tagged.where(F.col("reason").isNull()).drop("reason")
    return quarantined, passed


def hot_keys(records: DataFrame, n: int = 10) -> DataFrame:
    """Per topic, the `n` keys (null keys as one group) with the most records.

    Counts per (topic, key, partition) first, so the hot key is combined map-side; topic totals
    come from a separate aggregate with one row per topic.
    """
    per_part = records.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_part.groupBy("topic", "key").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("partitions")
    )
    totals = per_part.groupBy("topic").agg(F.sum("n").alias("_topic_total"))
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key").asc_nulls_first())
    ranked = (
        per_key.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(n))
        .join(totals, "topic")
    )
    return ranked.select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "key",
        "records",
        (F.col("records") / F.col("_topic_total")).alias("share"),
        "partitions",
    )


def partition_skew(records: DataFrame) -> DataFrame:
    """Per topic partition: distinct records, value bytes, distinct keys and the ratio of its
    records to the topic's mean partition."""
    per_part = (
        dedup_records(records.select(*RECORD_ID, "key", value_bytes().alias("value_bytes")))
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("value_bytes").alias("bytes"),
            F.count_distinct("key").alias("keys"),
        )
    )
    w = Window.partitionBy("topic")
    return per_part.withColumn("skew", F.col("records") / F.avg("records").over(w))


def batch_message_stats(records: DataFrame) -> DataFrame:
    """Per (batch_ms, topic): messages, distinct keys, value bytes, tombstones and late records.
    Copies count twice; a copy of a late record is late too. Only the lengths of the values are
    shuffled."""
    flagged = with_prior_max_ts(
        records.select(
            *RECORD_ID, "batch_ms", "timestamp", "timestamp_type", "key",
            value_bytes().alias("value_bytes"), F.col("value").isNull().alias("tombstone"),
        )
    )
    return flagged.groupBy("batch_ms", "topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("key").alias("keys"),
        F.sum("value_bytes").alias("value_bytes"),
        F.count_if("tombstone").cast("bigint").alias("tombstones"),
        F.count_if(is_late()).cast("bigint").alias("late"),
    )
