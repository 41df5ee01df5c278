"""Per-batch metrics kept as a table (batch_ms, name, value) instead of an in-memory pool.

A registration's name is its name, or 'default' when null (so a null name and a literal
'default' are one metric); names are otherwise exact. For each (batch_ms, name) the first
registration (smallest seq) wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions import hour_of_batch_ms

DEFAULT_NAME = "default"
# Batch times kept by retention.
RETAINED_BATCHES = 100


def metric_register(registrations: DataFrame) -> DataFrame:
    """(batch_ms, name, value, seq) of the winning registration per metric; a fixed-width hash
    aggregate (min_by over longs)."""
    named = registrations.withColumn("name", F.coalesce(F.col("name"), F.lit(DEFAULT_NAME)))
    return named.groupBy("batch_ms", "name").agg(
        F.min_by("value", "seq").alias("value"), F.min("seq").alias("seq")
    )


def metric_lookup(metrics: DataFrame, keys: DataFrame) -> DataFrame:
    """Each (batch_ms, name) key with the metric's value (null if absent) and whether it exists.
    Names match exactly."""
    found = metrics.select("batch_ms", "name", "value", F.lit(True).alias("_found"))
    return keys.select("batch_ms", "name").join(found, ["batch_ms", "name"], "left").select(
        "batch_ms", "name", "value", F.coalesce(F.col("_found"), F.lit(False)).alias("found")
    )


def metric_range(metrics: DataFrame, name: str, lo_ms: int, hi_ms: int) -> DataFrame:
    """One metric over the half-open batch range [lo, hi)."""
    return metrics.where(
        (F.col("name") == F.lit(name)) & (F.col("batch_ms") >= F.lit(lo_ms)) & (F.col("batch_ms") < F.lit(hi_ms))
    ).select("batch_ms", "name", "value")


def metric_retention(metrics: DataFrame, n: int = RETAINED_BATCHES) -> DataFrame:
    """Metrics of the `n` newest batch times only, whatever their arrival order.

    The kept batch times come from a top-`n` (TakeOrderedAndProject: each task keeps `n`
    candidates), so the semi-join's right side has at most `n` rows and is broadcast.
    """
    kept = metrics.select("batch_ms").distinct().orderBy(F.col("batch_ms").desc()).limit(n)
    return metrics.join(F.broadcast(kept), "batch_ms", "left_semi").select("batch_ms", "name", "value")


def arrival_order_pool(registrations: DataFrame, capacity: int = RETAINED_BATCHES) -> DataFrame:
    """What a pool of `capacity` batch times holds after taking all registrations in `seq` order.

    The pool ignores a metric it holds. When it is full and the batch time is new, it first drops
    its earliest batch time with all metrics, so a late, old batch time can displace a newer one.

    The registrations are not replayed. The `capacity` - 1 newest batch times of the whole log are
    never the earliest of a full pool, so they stay once they have come. When the last of them has
    come, one slot is left for all older batch times, and each that registers takes it over. The
    slot's final holder and the moment it moved in follow from three aggregates of one row each.
    """
    rows = registrations.withColumn("name", F.coalesce("name", F.lit(DEFAULT_NAME)))
    newest = (
        rows.groupBy("batch_ms").agg(F.min("seq").alias("arrived")).orderBy(F.desc("batch_ms")).limit(capacity - 1)
        .agg(F.min("batch_ms").alias("oldest"), F.max("arrived").alias("settled")).first()
    )
    stays = F.lit(False) if newest.oldest is None else F.col("batch_ms") >= newest.oldest
    contested = F.lit(True) if newest.settled is None else F.col("seq") > newest.settled
    older = rows.where(~stays)
    slot = older.agg(
        F.max_by("batch_ms", "seq").alias("last"),
        F.max(F.when(contested, F.col("seq"))).alias("last_seq"),
        F.max(F.when(~contested, F.col("batch_ms"))).alias("settled_holder"),
    ).first()
    holder = slot.settled_holder if slot.last_seq is None else slot.last
    left = older.where(contested & (F.col("batch_ms") != holder)).agg(F.max("seq").alias("seq")).first().seq
    if left is not None:
        moved_in = F.col("seq") > left
    else:
        moved_in = F.lit(True) if holder == slot.settled_holder else contested
    held = rows.where(stays | ((F.col("batch_ms") == holder) & moved_in))
    return held.groupBy("batch_ms", "name").agg(F.min_by("value", "seq").alias("value"))


def metric_latest_per_name(metrics: DataFrame) -> DataFrame:
    """Each name's value at its most recent batch time."""
    latest = F.max(F.struct("batch_ms", "value")).alias("_l")
    return metrics.groupBy("name").agg(latest).select(
        F.col("_l.batch_ms").alias("batch_ms"), "name", F.col("_l.value").alias("value")
    )


def metric_hourly_rollup(metrics: DataFrame) -> DataFrame:
    """Per (hour, name): total, maximum and number of batch times; a batch ending on the hour
    belongs to the hour it closes."""
    return metrics.groupBy(hour_of_batch_ms(F.col("batch_ms")).alias("hour_ms"), "name").agg(
        F.sum("value").alias("total"),
        F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("batches"),
    )


def counter_audit(metrics: DataFrame, recounts: DataFrame, name: str) -> DataFrame:
    """Registered values of the metric `name` beside a recount (batch_ms, recounted), with a status.

    Batches found on one side only stay, as 'no_counter' or 'no_records'; the others are a
    'match' or a 'mismatch'.
    """
    registered = metrics.where(F.col("name") == name).select("batch_ms", F.col("value").alias("registered"))
    status = (
        F.when(F.col("registered").isNull(), "no_counter")
        .when(F.col("recounted").isNull(), "no_records")
        .when(F.col("registered") == F.col("recounted"), "match")
        .otherwise("mismatch")
    )
    return registered.join(recounts, "batch_ms", "full").select(
        "batch_ms", "registered", "recounted", status.alias("status")
    )
