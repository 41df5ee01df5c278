"""Failure gate of the word-count job: error counts, guarded saves and whole-batch replay.

A count row fails when a caller-supplied predicate over (batch_ms, word, cnt) is true; a null
predicate counts as not failed. One failing count row sends every original message of its
batch to the dead letters, including copies, null values and messages whose own words were
fine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions import tokens
from tidepool.operators.ordered import max_before
from tidepool.operators.words import batch_word_count

# Default failure rule of the word-count job: a batch with 3 or more 'error' tokens fails.
ERROR_WORD = "error"
ERROR_MIN_COUNT = 3


def error_word_predicate(word: str = ERROR_WORD, min_count: int = ERROR_MIN_COUNT) -> Column:
    """word = <word> AND cnt >= <min_count>."""
    return (F.col("word") == F.lit(word)) & (F.col("cnt") >= F.lit(min_count))


def is_failed(failed: Column) -> Column:
    return F.coalesce(failed, F.lit(False))


def batch_error_count(messages: DataFrame, failed: Column | None = None) -> DataFrame:
    """(batch_ms, errors): failing count rows per batch, 0 for a batch with records but none failing.

    The failing rows come from a count whose filter on the word is applied before the shuffle,
    and join the distinct batches, so other words never leave their task.
    """
    errors = rejected_rows(batch_word_count(messages), failed).groupBy("batch_ms").agg(F.count("*").alias("errors"))
    return messages.select("batch_ms").distinct().join(errors, "batch_ms", "left").select(
        "batch_ms", F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors")
    )


def rejected_rows(counts: DataFrame, failed: Column | None = None) -> DataFrame:
    """Failing count rows. With a predicate on `word`, Catalyst pushes that conjunct below the
    aggregation, so only the candidate word's tokens are shuffled."""
    failed = error_word_predicate() if failed is None else failed
    # A filter drops null predicate results, which is "not failed"; left unwrapped, the
    # predicate's conjuncts stay visible to the optimizer.
    return counts.where(failed)


def saved_rows(counts: DataFrame, failed: Column | None = None) -> DataFrame:
    failed = error_word_predicate() if failed is None else failed
    return counts.where(~is_failed(failed))


def failed_batches(messages: DataFrame, failed: Column | None = None) -> DataFrame:
    """Distinct batch_ms with at least one failing count row."""
    return rejected_rows(batch_word_count(messages), failed).select("batch_ms").distinct()


def failed_batch_replay(messages: DataFrame, failed_batch_ids: DataFrame) -> DataFrame:
    """Every original message of the failed batches, duplicates included.

    A left-semi join on batch_ms. The failed-batch side has at most one row per batch; adaptive
    execution turns the join into a broadcast when its measured size is under the broadcast
    threshold and otherwise keeps a sort-merge join, splitting a skewed batch on the message side.
    """
    return messages.join(failed_batch_ids, on="batch_ms", how="left_semi")


def failed_batch_sample(replayed: DataFrame) -> DataFrame:
    """First message of each failed batch by (topic, partition, offset).

    min over a struct ordered by the record identity; copies are identical, so ties do not
    matter. Partial aggregation keeps one candidate per batch per task before the shuffle.
    """
    first = F.min(F.struct("topic", "partition", "offset", "key", "value")).alias("m")
    return replayed.groupBy("batch_ms").agg(first).select("batch_ms", "m.*")


def dead_letters(replayed: DataFrame, topic: str | Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Outgoing dead-letter messages: the error topic (a constant or an expression over the
    key), key and value unchanged, nulls kept; `keep` names extra columns to carry along."""
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    return replayed.select(
        topic_col.cast("string").alias("topic"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        *keep,
    )


def batch_word_uses(messages: DataFrame, word: str = ERROR_WORD) -> DataFrame:
    """(batch_ms, messages, uses): how many messages each batch has and how often they use `word`.

    One row per batch and task is shuffled: the tokens are counted inside each message, and only
    in those that hold the word's characters at all.
    """
    uses = F.size(F.filter(tokens("value"), lambda token: token == word))
    uses = F.when(F.contains("value", F.lit(word)), uses).otherwise(0)
    return messages.groupBy("batch_ms").agg(F.count("*").alias("messages"), F.sum(uses).alias("uses"))


def failure_incidents(
    messages: DataFrame, word: str = ERROR_WORD, min_count: int = ERROR_MIN_COUNT, span_ms: int = 86_400_000
) -> DataFrame:
    """Runs of failed batches with no sound batch between them.

    Returns (first_batch_ms, last_batch_ms, batches, messages) per run. Times without records
    don't end a run. The failed batches of a run share the last sound batch before them, which is
    looked up within spans of `span_ms` and, over their edges, from one row per span.
    """
    failed = F.col("uses") >= min_count
    batches = batch_word_uses(messages, word).withColumn("sound_ms", F.when(~failed, F.col("batch_ms")))
    return (
        max_before(batches, [], "batch_ms", "sound_ms", "since", span_ms)
        .where("sound_ms is null").groupBy("since").agg(
            F.min("batch_ms").alias("first_batch_ms"), F.max("batch_ms").alias("last_batch_ms"),
            F.count("*").alias("batches"), F.sum("messages").alias("messages"),
        ).drop("since")
    )
