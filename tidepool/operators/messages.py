"""Topic messages: decoding, batch assignment, slicing and offset ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions import batch_end_ms, decode_utf8

# Default batch interval of the topic word count: 10 s batches named by their end.
TOPIC_BATCH_MS = 10_000


def message_key_value(records: DataFrame) -> DataFrame:
    """Decode key and value bytes to text (invalid UTF-8 becomes U+FFFD, null stays null).

    Other columns pass through unchanged, so the decoded frame keeps the record identity
    (topic, partition, offset) and can still be batched by its timestamp.
    """
    return records.withColumns(
        {"key": decode_utf8(F.col("key")), "value": decode_utf8(F.col("value"))}
    )


def micro_batch_assign(
    df: DataFrame,
    ts_col: str = "timestamp",
    interval_ms: int = TOPIC_BATCH_MS,
    out_col: str = "batch_ms",
) -> DataFrame:
    """Label every row with the end of the fixed, non-overlapping batch holding its timestamp.

    A column already named `out_col` is kept, so frames batched upstream (for example by
    arrival in a live stream) are not relabelled.
    """
    if out_col in df.columns:
        return df
    return df.withColumn(out_col, batch_end_ms(F.col(ts_col), interval_ms))


def batched_messages(records: DataFrame, interval_ms: int = TOPIC_BATCH_MS) -> DataFrame:
    """Decoded messages with their batch label: the input of every per-batch job."""
    return micro_batch_assign(message_key_value(records), interval_ms=interval_ms)


def batch_slice(messages: DataFrame, lo_ms: int, hi_ms: int, interval_ms: int = TOPIC_BATCH_MS) -> DataFrame:
    """Messages of the batches with lo <= batch_ms <= hi (both ends inclusive).

    The same range of record times is stated as well, since that filter reaches the scan.
    """
    if "timestamp" in messages.columns:
        at = F.col("timestamp")
        messages = messages.where(
            (at >= F.timestamp_millis(F.lit(lo_ms - interval_ms))) & (at < F.timestamp_millis(F.lit(hi_ms)))
        )
    return messages.where(F.col("batch_ms").between(F.lit(lo_ms), F.lit(hi_ms)))


def batch_offset_ranges(messages: DataFrame) -> DataFrame:
    """Offsets each batch consumed per topic partition, `until_offset` exclusive.

    Only partitions with rows in a batch are reported; repeated deliveries change nothing
    because min and max ignore copies. A plain partial/final hash aggregate.
    """
    return messages.groupBy("batch_ms", "topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + F.lit(1)).alias("until_offset"),
    )


def topic_filter(records: DataFrame, topics: list[str]) -> DataFrame:
    """Records of the subscribed topics only; names match exactly. Pushed down to the scan."""
    return records.where(F.col("topic").isin(list(topics)))


def dedup_records(records: DataFrame, keys: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """One row per record identity: copies of a redelivered record are identical, so any copy
    stands for all. Hash-partitions on the identity; copies are partially merged map-side."""
    return records.dropDuplicates(list(keys))


def value_bytes(c: Column | str = "value") -> Column:
    """Length in bytes of a binary value; null counts 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.octet_length(col), F.lit(0)).cast("bigint")
