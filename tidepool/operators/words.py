"""Tokenizing and counting words, per batch or over a whole log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions import tokens


def tokenize_words(
    df: DataFrame,
    text_col: str = "value",
    keep: Sequence[str] = ("topic", "partition", "offset"),
) -> DataFrame:
    """One row per token with its 1-based position `pos`; rows without tokens vanish."""
    return df.select(
        *keep,
        F.posexplode(tokens(F.col(text_col))).alias("pos", "word"),
    ).withColumn("pos", (F.col("pos") + F.lit(1)).cast("int"))


def words_of(df: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
    """(keys..., word) for every token; the cheapest shape to count from."""
    return df.select(*keys, F.explode(tokens(F.col(text_col))).alias("word"))


def word_counts(df: DataFrame, text_col: str = "value", keys: Sequence[str] = ("batch_ms",)) -> DataFrame:
    """Count every word within each group of `keys`; nothing carries across groups.

    Plans as explode, partial hash aggregate, exchange on (keys, word), final aggregate: the
    map side combines repeats of a hot word before anything is shuffled.
    """
    return (
        words_of(df, text_col, keys)
        .groupBy(*keys, "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def batch_word_count(messages: DataFrame, text_col: str = "value") -> DataFrame:
    """Per-batch word counts (batch_ms, word, cnt)."""
    return word_counts(messages, text_col, ("batch_ms",))


def word_counts_with_groups(
    df: DataFrame, text_col: str = "value", keys: Sequence[str] = ("batch_ms",)
) -> DataFrame:
    """Word counts plus a marker row (word = null, cnt = 0) for every group holding a row
    without tokens, so one aggregation yields both the counts and every group that has rows.
    Groups whose rows all have tokens are visible through their word rows."""
    return (
        df.select(*keys, F.explode_outer(tokens(F.col(text_col))).alias("word"))
        .groupBy(*keys, "word")
        .agg(F.count("word").alias("cnt"))
    )


def top_words(counts: DataFrame, group_cols: Sequence[str], n: int, rank_col: str = "rank") -> DataFrame:
    """The `n` rows of each group with the greatest cnt, ties by word in code-point order.

    `row_number() <= n` plans as a WindowGroupLimit: each map task keeps at most `n` rows per
    group before the exchange, so even a group with millions of words ships `n` rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col("cnt").desc(), F.col("word").asc())
    return (
        counts.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= F.lit(n))
        .select(*group_cols, F.col(rank_col).cast("int").alias(rank_col), "word", "cnt")
    )


def batch_preview(counts: DataFrame, n: int = 10) -> DataFrame:
    """Up to `n` word-count rows of every batch, most frequent first (ties by word)."""
    return top_words(counts, ["batch_ms"], n)
