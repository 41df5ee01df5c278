"""Order-dependent calculations within a key (a topic partition, a consumer's partition) that
stay parallel when one key holds a large share of all rows.

A plain window partitioned by the key would sort a hot key's rows in one task. Here the
ordering column is cut into fixed-width buckets: windows run per (key, bucket), whose size is
bounded by the bucket width for distinct integer positions such as offsets, and a small table of
one summary row per (key, bucket) carries values across bucket edges. Results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets per bucket: bounds one window group at 65,536 distinct positions.
OFFSET_BUCKET = 1 << 16


def bucket_of(c: Column | str, width: int) -> Column:
    """floor(c / width), also for negative values; the division is of an exact multiple of
    `width`, so the result is exact for |c| < 2^53."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(col - F.pmod(col, F.lit(width).cast("bigint")), F.lit(width)).cast("bigint")


def _bucket(order_col: str, width: int) -> Column:
    return bucket_of(order_col, width)


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    width: int = OFFSET_BUCKET,
) -> DataFrame:
    """Adds `out_col` = max(value_col) over rows of the same key with a strictly smaller
    `order_col` (null when there are none). Rows sharing an order value do not see each other."""
    keys = list(keys)
    b = "_bucket"
    rows = df.withColumn(b, _bucket(order_col, width))
    within = Window.partitionBy(*keys, b).orderBy(F.col(order_col)).rangeBetween(
        Window.unboundedPreceding, -1
    )
    rows = rows.withColumn("_within", F.max(value_col).over(within))
    summary = rows.groupBy(*keys, b).agg(F.max(value_col).alias("_bucket_max"))
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, b, F.max("_bucket_max").over(earlier).alias("_carry"))
    return (
        rows.join(carry, [*keys, b])
        .withColumn(out_col, F.greatest("_within", "_carry"))
        .drop(b, "_within", "_carry")
    )


def absent_runs(
    positions: DataFrame,
    keys: Sequence[str],
    pos_col: str,
    width: int = OFFSET_BUCKET,
) -> DataFrame:
    """Maximal runs of absent integer positions strictly between each key's smallest and largest
    present position: (keys..., gap_from, gap_until) with gap_until the next present position.

    Positions must be distinct per key. Gaps inside a bucket come from `lead` within the
    bucket; gaps across bucket edges from `lead` over the per-bucket (min, max) summary.
    """
    keys = list(keys)
    b = "_bucket"
    rows = positions.select(*keys, pos_col).withColumn(b, _bucket(pos_col, width))
    w = Window.partitionBy(*keys, b).orderBy(pos_col)
    inner = (
        rows.withColumn("_next", F.lead(pos_col).over(w))
        .where(F.col("_next") > F.col(pos_col) + F.lit(1))
        .select(*keys, (F.col(pos_col) + F.lit(1)).alias("gap_from"), F.col("_next").alias("gap_until"))
    )
    summary = rows.groupBy(*keys, b).agg(F.min(pos_col).alias("_lo"), F.max(pos_col).alias("_hi"))
    ws = Window.partitionBy(*keys).orderBy(b)
    edges = (
        summary.withColumn("_next_lo", F.lead("_lo").over(ws))
        .where(F.col("_next_lo") > F.col("_hi") + F.lit(1))
        .select(*keys, (F.col("_hi") + F.lit(1)).alias("gap_from"), F.col("_next_lo").alias("gap_until"))
    )
    return inner.unionByName(edges)


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    out_col: str,
    bucket: Column,
) -> DataFrame:
    """Adds `out_col` = `value_col` of the preceding row of the same key in `order_cols` order
    (null for the first). `bucket` must be non-decreasing in that order (for example the hour
    of a timestamp ordering column); it bounds each window to one key's bucket."""
    keys = list(keys)
    order = [F.col(c) for c in order_cols]
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    w = Window.partitionBy(*keys, b).orderBy(*order)
    rows = rows.withColumn("_prev", F.lag(value_col).over(w))
    last = F.max_by(F.col(value_col), F.struct(*order)).alias("_last")
    summary = rows.groupBy(*keys, b).agg(last)
    ws = Window.partitionBy(*keys).orderBy(b)
    carry = summary.select(*keys, b, F.lag("_last").over(ws).alias("_carry"))
    return (
        rows.join(carry, [*keys, b])
        .withColumn(out_col, F.coalesce("_prev", "_carry"))
        .drop(b, "_prev", "_carry")
    )
