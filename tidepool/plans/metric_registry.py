"""Jobs over metric registrations (`counter_registrations`): registration, range reads,
retention, latest values and hourly roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import messages as msg
from tidepool.operators import metrics as mt
from tidepool.operators import recovery as rec
from tidepool.plans.sqltext import COUNTS, MESSAGES
from tidepool.session import new_run_dir
from tidepool.sources import read_table

# Range read: metric name and the half-open batch range 10:00 to 11:00 UTC on 2026-03-02.
RANGE_NAME = "save_error_acc"
RANGE_LO_MS = 1772445600000
RANGE_HI_MS = 1772449200000

_REGISTERED = (
    "SELECT batch_ms, coalesce(name, 'default') AS name, arg_min(value, seq) AS value, min(seq) AS seq "
    "FROM counter_registrations GROUP BY ALL"
)


def registered(spark: SparkSession, root: str) -> DataFrame:
    return mt.metric_register(read_table(spark, root, "counter_registrations"))


def metric_register(spark: SparkSession, root: str) -> DataFrame:
    """The first registration of every (batch_ms, name), as written to the metrics table;
    unnamed metrics are 'default'."""
    metrics, path = registered(spark, root), new_run_dir(spark, "metrics")
    write_metrics(metrics, path)
    return spark.read.schema(metrics.schema).parquet(path).select(*metrics.columns)


METRIC_REGISTER_SQL = _REGISTERED


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Store registered metrics partitioned by hour of batch time, so reads by batch time prune
    folders and reads by name push down to the Parquet row groups."""
    from tidepool.functions import hour_of_batch_ms

    (
        metrics.withColumn("hour_ms", hour_of_batch_ms(F.col("batch_ms")))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("hour_ms")
        .parquet(path)
    )


def metric_range(spark: SparkSession, root: str) -> DataFrame:
    """save_error_acc over [10:00, 11:00) UTC."""
    return mt.metric_range(registered(spark, root), RANGE_NAME, RANGE_LO_MS, RANGE_HI_MS)


METRIC_RANGE_SQL = (
    f"SELECT batch_ms, name, value FROM ({_REGISTERED}) WHERE name = '{RANGE_NAME}' "
    f"AND batch_ms >= {RANGE_LO_MS} AND batch_ms < {RANGE_HI_MS}"
)


def metric_retention(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the 100 newest batch times."""
    return mt.metric_retention(registered(spark, root), mt.RETAINED_BATCHES)


METRIC_RETENTION_SQL = (
    f"WITH m AS ({_REGISTERED}) SELECT batch_ms, name, value FROM m WHERE batch_ms IN ("
    f"SELECT DISTINCT batch_ms FROM m ORDER BY batch_ms DESC LIMIT {mt.RETAINED_BATCHES})"
)


def metric_latest_per_name(spark: SparkSession, root: str) -> DataFrame:
    """Each metric's value at its most recent batch time."""
    return mt.metric_latest_per_name(registered(spark, root))


METRIC_LATEST_PER_NAME_SQL = (
    f"SELECT max(batch_ms) AS batch_ms, name, arg_max(value, batch_ms) AS value FROM ({_REGISTERED}) GROUP BY name"
)


def metric_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per hour and metric: total, maximum and number of batch times."""
    return mt.metric_hourly_rollup(registered(spark, root))


METRIC_HOURLY_ROLLUP_SQL = (
    "SELECT (floor((batch_ms - 1) / 3600000)::BIGINT) * 3600000 AS hour_ms, name, CAST(sum(value) AS BIGINT) AS total, "
    f"max(value) AS max_value, count(*) AS batches FROM ({_REGISTERED}) GROUP BY ALL"
)


def metric_pool_arrival_order(spark: SparkSession, root: str) -> DataFrame:
    """What a pool of 100 batch times holds after all registrations, taken in arrival order."""
    return mt.arrival_order_pool(read_table(spark, root, "counter_registrations"))


def error_counter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each batch's registered error counter beside the errors counted again from the topic."""
    messages = msg.batched_messages(read_table(spark, root, "topic_records"))
    recounts = rec.batch_word_uses(messages).select(
        "batch_ms", (F.col("uses") >= rec.ERROR_MIN_COUNT).cast("bigint").alias("recounted")
    )
    return mt.counter_audit(registered(spark, root), recounts, RANGE_NAME)


ERROR_COUNTER_AUDIT_SQL = (
    f"WITH messages AS ({MESSAGES}), counts AS ({COUNTS}), "
    "r AS (SELECT batch_ms, coalesce(n, 0) AS recounted FROM (SELECT DISTINCT batch_ms FROM messages) LEFT JOIN "
    "(SELECT batch_ms, count(*) AS n FROM counts WHERE word = 'error' AND cnt >= 3 GROUP BY batch_ms) USING (batch_ms)), "
    f"m AS (SELECT batch_ms, value AS registered FROM ({_REGISTERED}) WHERE name = '{RANGE_NAME}') "
    "SELECT batch_ms, registered, recounted, CASE WHEN registered IS NULL THEN 'no_counter' WHEN recounted IS NULL "
    "THEN 'no_records' WHEN registered = recounted THEN 'match' ELSE 'mismatch' END AS status FROM m FULL JOIN r USING (batch_ms)"
)
