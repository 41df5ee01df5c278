"""Batch jobs over the retained topic log (`topic_records`): decoding, batching, per-batch word
counts, the failure gate and dead-letter replay.

Batches are 10 s intervals of the record timestamp named by their end, the table form of the
streaming job's micro-batches. The failure rule is `word = 'error' AND cnt >= 3`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import format_epoch_ms
from tidepool.operators import messages as msg
from tidepool.operators import recovery as rec
from tidepool.operators import words as wd
from tidepool.plans.sqltext import COUNTS, FAILED, MESSAGES, utf8_text, words
from tidepool.session import new_run_dir
from tidepool.sources import read_table

# Topics read by the subscription query.
SUBSCRIBED_TOPICS = ["app-events", "payment-audit"]
# Range of batch_ms selected by the slice query: 10:00 to 11:00 UTC on 2026-03-02, both ends inclusive.
SLICE_LO_MS = 1772445600000
SLICE_HI_MS = 1772449200000
# Topic the dead letters are published to.
ERROR_TOPIC = "sstest_error"


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return msg.batched_messages(_records(spark, root))


def topic_source(spark: SparkSession, root: str, topics: list[str] | None = None) -> DataFrame:
    """Every record of the subscribed topics, exactly as stored (copies included)."""
    return msg.topic_filter(_records(spark, root), topics or SUBSCRIBED_TOPICS)


TOPIC_SOURCE_SQL = (
    "SELECT * FROM topic_records WHERE topic IN ('app-events', 'payment-audit')"
)


def message_key_value(spark: SparkSession, root: str) -> DataFrame:
    """Each record as a decoded (key, value) text pair with its identity."""
    return msg.message_key_value(_records(spark, root)).select(
        "topic", "partition", "offset", "key", "value"
    )


MESSAGE_KEY_VALUE_SQL = (
    f"SELECT topic, \"partition\", \"offset\", {utf8_text('key')} AS key, "
    f"{utf8_text('value')} AS value FROM topic_records"
)


def micro_batch_assign(spark: SparkSession, root: str) -> DataFrame:
    """Each record's 10 s batch, named by the batch end; late records keep their own batch."""
    return msg.micro_batch_assign(_records(spark, root)).select(
        "topic", "partition", "offset", "batch_ms"
    )


MICRO_BATCH_ASSIGN_SQL = (
    "SELECT topic, \"partition\", \"offset\", "
    "(floor(epoch_ms(\"timestamp\") / 10000)::BIGINT + 1) * 10000 AS batch_ms FROM topic_records"
)


def tokenize_words(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of each decoded value, with its 1-based position."""
    return wd.tokenize_words(msg.message_key_value(_records(spark, root)))


TOKENIZE_WORDS_SQL = (
    "SELECT topic, \"partition\", \"offset\", CAST(pos AS INTEGER) AS pos, w[pos] AS word FROM ("
    f"SELECT topic, \"partition\", \"offset\", {words(utf8_text('value'))} AS w FROM topic_records) "
    ", LATERAL (SELECT unnest(range(1, len(w) + 1)) AS pos)"
)


def batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts within each 10 s batch; copies count twice; nothing carries over."""
    return wd.batch_word_count(_messages(spark, root))


BATCH_WORD_COUNT_SQL = f"WITH messages AS ({MESSAGES}) {COUNTS}"


def batch_error_count(spark: SparkSession, root: str) -> DataFrame:
    """Failing count rows per batch with records, 0 where none fail."""
    return rec.batch_error_count(_messages(spark, root))


BATCH_ERROR_COUNT_SQL = (
    f"WITH messages AS ({MESSAGES}), counts AS ({COUNTS}) "
    "SELECT b.batch_ms, count(c.word) AS errors FROM (SELECT DISTINCT batch_ms FROM messages) b "
    "LEFT JOIN counts c ON c.batch_ms = b.batch_ms AND c.word = 'error' AND c.cnt >= 3 "
    "GROUP BY b.batch_ms"
)


def batch_offset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Offsets consumed per batch and topic partition, upper end exclusive."""
    return msg.batch_offset_ranges(msg.micro_batch_assign(_records(spark, root)))


BATCH_OFFSET_RANGES_SQL = (
    f"WITH messages AS ({MESSAGES}) SELECT batch_ms, topic, \"partition\", min(\"offset\") AS from_offset, "
    "max(\"offset\") + 1 AS until_offset FROM messages GROUP BY batch_ms, topic, \"partition\""
)


def batch_preview(spark: SparkSession, root: str) -> DataFrame:
    """The 10 most frequent words of every batch, ties by word."""
    return wd.batch_preview(wd.batch_word_count(_messages(spark, root)), 10)


BATCH_PREVIEW_SQL = (
    f"WITH messages AS ({MESSAGES}), counts AS ({COUNTS}) "
    "SELECT batch_ms, CAST(rank AS INTEGER) AS rank, word, cnt FROM ("
    "SELECT *, row_number() OVER (PARTITION BY batch_ms ORDER BY cnt DESC, word) AS rank FROM counts) "
    "WHERE rank <= 10"
)


def batch_slice(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages of the batches between two batch times, both ends inclusive."""
    return msg.batch_slice(_messages(spark, root), SLICE_LO_MS, SLICE_HI_MS).select(
        "topic", "partition", "offset", "key", "value", "batch_ms"
    )


BATCH_SLICE_SQL = (
    f"WITH messages AS ({MESSAGES}) SELECT topic, \"partition\", \"offset\", key, value, batch_ms "
    f"FROM messages WHERE batch_ms BETWEEN {SLICE_LO_MS} AND {SLICE_HI_MS}"
)


def _replayed(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages of the failed batches. The semi-join runs on raw records, so only the
    replayed records' keys and values are decoded."""
    records = _records(spark, root)
    failed = rec.failed_batches(msg.batched_messages(records))
    return msg.message_key_value(rec.failed_batch_replay(msg.micro_batch_assign(records), failed))


def failed_batch_replay(spark: SparkSession, root: str) -> DataFrame:
    """Every original message of each batch with a failing count row, copies included."""
    return _replayed(spark, root).select("topic", "partition", "offset", "key", "value", "batch_ms")


FAILED_BATCH_REPLAY_SQL = (
    f"WITH messages AS ({MESSAGES}), counts AS ({COUNTS}), failed AS ({FAILED}) "
    "SELECT topic, \"partition\", \"offset\", key, value, batch_ms FROM messages "
    "WHERE batch_ms IN (SELECT batch_ms FROM failed)"
)


def failed_batch_sample(spark: SparkSession, root: str) -> DataFrame:
    """The first message (by topic, partition, offset) of each failed batch."""
    return rec.failed_batch_sample(_replayed(spark, root))


FAILED_BATCH_SAMPLE_SQL = (
    f"WITH messages AS ({MESSAGES}), counts AS ({COUNTS}), failed AS ({FAILED}) "
    "SELECT batch_ms, topic, \"partition\", \"offset\", key, value FROM ("
    "SELECT *, row_number() OVER (PARTITION BY batch_ms ORDER BY topic, \"partition\", \"offset\") AS rn "
    "FROM messages WHERE batch_ms IN (SELECT batch_ms FROM failed)) WHERE rn = 1"
)


def guarded_save(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Save every non-failing count row into its batch's folder, replacing that batch's earlier
    output, and return the rejected rows. The saved table is written under `out_dir` (a fresh
    folder in the work root by default)."""
    from tidepool.sources.sinks import write_batch_partitions

    messages = _messages(spark, root)
    counts = wd.batch_word_count(messages)
    out_dir = out_dir or new_run_dir(spark, "guarded-save")
    write_batch_partitions(
        rec.saved_rows(counts), f"{out_dir}/saved", "batch_ms", marker_col="word", batches=messages.select("batch_ms")
    )
    return rec.rejected_rows(counts)


GUARDED_SAVE_SQL = (
    f"WITH messages AS ({MESSAGES}), counts AS ({COUNTS}) "
    "SELECT * FROM counts WHERE word = 'error' AND cnt >= 3"
)


def dead_letter_sink(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish every message of the failed batches to the error topic, one folder per batch, and
    return what was written, read back."""
    from tidepool.sources.sinks import read_batch_partitions, write_batch_partitions

    out_dir = out_dir or new_run_dir(spark, "dead-letters")
    replayed = _replayed(spark, root)
    outgoing = rec.dead_letters(replayed, ERROR_TOPIC, keep=("batch_ms",))
    write_batch_partitions(outgoing, out_dir, "batch_ms")
    return read_batch_partitions(spark, out_dir, schema=outgoing.schema).select("topic", "key", "value")


DEAD_LETTER_SINK_SQL = (
    f"WITH messages AS ({MESSAGES}), counts AS ({COUNTS}), failed AS ({FAILED}) "
    "SELECT 'sstest_error' AS topic, key, value FROM messages "
    "WHERE batch_ms IN (SELECT batch_ms FROM failed)"
)


def batch_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per batch: formatted time, error count, replayed flag and offset ranges."""
    messages = _messages(spark, root)
    errors = rec.batch_error_count(messages)
    ranges = (
        messages.groupBy("batch_ms")
        .agg(F.count_distinct("topic", "partition").alias("n_ranges"))
    )
    return errors.join(ranges, "batch_ms").select(
        "batch_ms",
        format_epoch_ms(F.col("batch_ms")).alias("batch_time"),
        "errors",
        (F.col("errors") > 0).alias("replayed"),
        "n_ranges",
    )


BATCH_AUDIT_LOG_SQL = (
    f"WITH messages AS ({MESSAGES}), counts AS ({COUNTS}), "
    "e AS (SELECT batch_ms, count(*) AS errors FROM counts WHERE word = 'error' AND cnt >= 3 GROUP BY batch_ms), "
    "r AS (SELECT batch_ms, count(DISTINCT (topic, \"partition\")) AS n_ranges FROM messages GROUP BY batch_ms) "
    "SELECT r.batch_ms, strftime(make_timestamp(r.batch_ms * 1000), '%Y-%m-%d %H:%M:%S') AS batch_time, "
    "coalesce(e.errors, 0) AS errors, coalesce(e.errors, 0) > 0 AS replayed, r.n_ranges "
    "FROM r LEFT JOIN e USING (batch_ms)"
)
