"""Bounded-memory estimates over the topic log: distinct words per batch, heavy-hitter words,
value-size quantiles and distinct keys per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import epoch_ms, truncate_ms
from tidepool.operators import messages as msg
from tidepool.operators import sketches as sk
from tidepool.operators import words as wd
from tidepool.sources import read_table

# Heavy hitters: words whose estimate reaches this share of all tokens are reported. It lies
# between the share that must be reported (0.002) and the share that must not be (0.001) with
# room for the summary's undercount of at most 0.00025.
HEAVY_HITTER_SHARE = 0.0015


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def approx_distinct_words_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct words of every 10 s batch with tokens (about 12 KB of sketch a batch)."""
    words = wd.words_of(msg.batched_messages(_records(spark, root)), "value", ("batch_ms",))
    return words.groupBy("batch_ms").agg(sk.approx_distinct("word").alias("distinct_words"))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter words of the whole log with estimated counts, one pass, bounded memory."""
    words = wd.words_of(msg.message_key_value(_records(spark, root)), "value", ())
    return sk.heavy_hitters(words, HEAVY_HITTER_SHARE)


def approx_value_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile value size in bytes per topic."""
    sized = _records(spark, root).where(F.col("value").isNotNull()).select(
        "topic", F.octet_length("value").cast("bigint").alias("size")
    )
    return sk.approx_quantiles(sized, ["topic"], F.col("size"), [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_distinct_keys_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct non-null keys per topic and UTC hour."""
    hour = F.timestamp_millis(truncate_ms(epoch_ms(F.col("timestamp")), 3_600_000))
    return (
        _records(spark, root)
        .groupBy("topic", hour.alias("hour"))
        .agg(sk.approx_distinct("key").alias("distinct_keys"))
    )
