"""Bounded-memory estimates: distinct counts, heavy hitters and quantiles.

Distinct counts use Spark's HyperLogLog++ aggregate and quantiles its Greenwald-Khanna based
`percentile_approx`; both are partial aggregates merged across tasks. Heavy hitters use
its frequent-items summary, which tracks a fixed number of words per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (16,384 registers, about 12 KB a group).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Words the heavy-hitter summary of a task tracks.
HEAVY_HITTER_COUNTERS = 20_000


def approx_distinct(c: Column | str, rsd: float = DISTINCT_RSD) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(
    df: DataFrame, group_cols: Sequence[str], value: Column, qs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per group, sizes at the given quantiles; each returned value occurs in the data."""
    pct = F.percentile_approx(value, list(qs), QUANTILE_ACCURACY)
    return df.groupBy(*group_cols).agg(pct.alias("_q")).select(
        *group_cols, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def heavy_hitters(words: DataFrame, report_share: float, tracked: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """(word, est_cnt) for words whose estimate reaches `report_share` of all tokens.

    One pass: the built-in frequent-items summary of at most `tracked` words per task and the
    number of tokens come from the same aggregation.
    """
    most = min(int(2 / report_share) + 1, tracked)
    found = words.agg(
        F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"), F.count("*").alias("total")
    )
    return found.select("total", F.explode("top").alias("entry")).where(
        F.col("entry.count") >= F.col("total") * F.lit(report_share)
    ).select(F.col("entry.item").alias("word"), F.col("entry.count").cast("bigint").alias("est_cnt"))
