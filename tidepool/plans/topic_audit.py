"""Batch jobs that audit and summarise the retained topic log: totals, top words, key and
partition skew, throughput, copies, gaps, late records, quarantine, reconciliation and the
dead-letter traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import hour_of_batch_ms
from tidepool.operators import audit
from tidepool.operators import messages as msg
from tidepool.operators import recovery as rec
from tidepool.operators import sessions
from tidepool.operators import traces
from tidepool.operators import words as wd
from tidepool.plans.sqltext import COUNTS, FAILED, MESSAGES, utf8_text, words
from tidepool.session import new_run_dir
from tidepool.sources import read_table
from tidepool.sources.sinks import stored_apart


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return msg.batched_messages(_records(spark, root))


_TOPIC_WORDS = (
    f"SELECT topic, unnest({words(utf8_text('value'))}) AS word FROM topic_records"
)


def word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every word's token count over the whole log, all batches and topics."""
    return wd.word_counts(msg.message_key_value(_records(spark, root)), "value", ())


WORD_TOTALS_SQL = f"SELECT word, count(*) AS cnt FROM ({_TOPIC_WORDS}) GROUP BY word"


def top_words_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent words of each topic, ties by word."""
    counts = wd.word_counts(msg.message_key_value(_records(spark, root)), "value", ("topic",))
    return wd.top_words(counts, ["topic"], 20)


TOP_WORDS_PER_TOPIC_SQL = (
    "SELECT topic, CAST(rank AS INTEGER) AS rank, word, cnt FROM ("
    "SELECT *, row_number() OVER (PARTITION BY topic ORDER BY cnt DESC, word) AS rank FROM ("
    f"SELECT topic, word, count(*) AS cnt FROM ({_TOPIC_WORDS}) GROUP BY topic, word)) WHERE rank <= 20"
)


def hot_key_report(spark: SparkSession, root: str) -> DataFrame:
    """The 10 keys carrying the most records of each topic, with share and partitions used."""
    return audit.hot_keys(_records(spark, root), 10)


HOT_KEY_REPORT_SQL = (
    "WITH k AS (SELECT topic, key, count(*) AS records, count(DISTINCT \"partition\") AS partitions "
    "FROM topic_records GROUP BY topic, key), t AS (SELECT topic, count(*) AS total FROM topic_records GROUP BY topic) "
    "SELECT topic, CAST(rank AS INTEGER) AS rank, key, records, records / total AS share, partitions FROM ("
    "SELECT k.*, t.total, row_number() OVER (PARTITION BY k.topic ORDER BY records DESC, key ASC NULLS FIRST) AS rank "
    "FROM k JOIN t USING (topic)) WHERE rank <= 10"
)


def partition_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: distinct records, bytes, keys and skew against the topic mean."""
    return audit.partition_skew(_records(spark, root))


PARTITION_SKEW_REPORT_SQL = (
    "WITH d AS (SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM topic_records), "
    "p AS (SELECT topic, \"partition\", count(*) AS records, sum(coalesce(octet_length(value), 0)) AS bytes, "
    "count(DISTINCT key) AS keys FROM d GROUP BY topic, \"partition\") "
    "SELECT topic, \"partition\", records, CAST(bytes AS BIGINT) AS bytes, keys, "
    "records / avg(records) OVER (PARTITION BY topic) AS skew FROM p"
)


def batch_message_stats(spark: SparkSession, root: str) -> DataFrame:
    """Throughput per 10 s batch and topic: messages, keys, bytes, tombstones, late records."""
    return audit.batch_message_stats(msg.micro_batch_assign(_records(spark, root)))


_PRIOR_MAX = (
    "SELECT r.*, (SELECT max(x.\"timestamp\") FROM topic_records x WHERE x.topic = r.topic "
    "AND x.\"partition\" = r.\"partition\" AND x.\"offset\" < r.\"offset\") AS prev_max FROM {src} r"
)

BATCH_MESSAGE_STATS_SQL = (
    "WITH f AS (" + _PRIOR_MAX.format(src="topic_records") + ") "
    "SELECT (floor(epoch_ms(\"timestamp\") / 10000)::BIGINT + 1) * 10000 AS batch_ms, topic, "
    "count(*) AS messages, count(DISTINCT key) AS keys, CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes, "
    "count(*) FILTER (WHERE value IS NULL) AS tombstones, "
    "count(*) FILTER (WHERE timestamp_type = 0 AND epoch_ms(prev_max) - epoch_ms(\"timestamp\") > 30000) AS late "
    "FROM f GROUP BY ALL"
)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered more than once and their number of copies."""
    return audit.duplicate_deliveries(_records(spark, root))


DUPLICATE_DELIVERIES_SQL = (
    "SELECT topic, \"partition\", \"offset\", count(*) AS copies FROM topic_records "
    "GROUP BY ALL HAVING count(*) >= 2"
)


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing offsets between each partition's first and last retained record."""
    return audit.offset_gaps(_records(spark, root))


OFFSET_GAPS_SQL = (
    "SELECT topic, \"partition\", \"offset\" + 1 AS gap_from, nxt AS gap_until, nxt - \"offset\" - 1 AS missing FROM ("
    "SELECT *, lead(\"offset\") OVER (PARTITION BY topic, \"partition\" ORDER BY \"offset\") AS nxt FROM ("
    "SELECT DISTINCT topic, \"partition\", \"offset\" FROM topic_records)) WHERE nxt > \"offset\" + 1"
)


def message_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Distinct records with a null, undecodable or blank body or an undecodable key, with the reason.
    All other records go to a table of their own."""
    return stored_apart(*audit.split_quarantine(_records(spark, root)), out_dir or new_run_dir(spark, "message-quarantine"))


MESSAGE_QUARANTINE_SQL = (
    "SELECT topic, \"partition\", \"offset\", reason, key, value FROM ("
    "SELECT *, CASE WHEN value IS NULL THEN 'null_value' "
    "WHEN key IS NOT NULL AND try(decode(key)) IS NULL THEN 'invalid_key' "
    "WHEN try(decode(value)) IS NULL THEN 'invalid_value' "
    "WHEN rtrim(decode(value), ' ') = '' THEN 'blank_value' END AS reason "
    "FROM (SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM topic_records)) WHERE reason IS NOT NULL"
)


def late_records(spark: SparkSession, root: str) -> DataFrame:
    """Producer-time records more than 30 s behind their partition, with the lag in ms."""
    return audit.late_records(_records(spark, root))


LATE_RECORDS_SQL = (
    "WITH f AS (" + _PRIOR_MAX.format(src="(SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM topic_records)") + ") "
    "SELECT topic, \"partition\", \"offset\", \"timestamp\", epoch_ms(prev_max) - epoch_ms(\"timestamp\") AS lateness_ms "
    "FROM f WHERE timestamp_type = 0 AND epoch_ms(prev_max) - epoch_ms(\"timestamp\") > 30000"
)


def batch_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: records, tokens, count rows, rejected and saved rows and replayed records,
    which must add up."""
    messages = _messages(spark, root)
    counts = wd.word_counts_with_groups(messages)
    failed = rec.is_failed(rec.error_word_predicate())
    per_batch = counts.groupBy("batch_ms").agg(
        F.sum("cnt").alias("tokens"),
        F.count("word").alias("count_rows"),
        F.count_if(F.col("word").isNotNull() & failed).cast("bigint").alias("rejected"),
    )
    records = messages.groupBy("batch_ms").agg(F.count(F.lit(1)).alias("records"))
    return per_batch.join(records, "batch_ms").select(
        "batch_ms",
        "records",
        "tokens",
        "count_rows",
        "rejected",
        (F.col("count_rows") - F.col("rejected")).alias("saved"),
        F.when(F.col("rejected") > 0, F.col("records")).otherwise(F.lit(0)).cast("bigint").alias("replayed"),
    )


BATCH_RECONCILIATION_SQL = (
    f"WITH messages AS ({MESSAGES}), counts AS ({COUNTS}), "
    "r AS (SELECT batch_ms, count(*) AS records FROM messages GROUP BY batch_ms), "
    "c AS (SELECT batch_ms, sum(cnt) AS tokens, count(*) AS count_rows, "
    "count(*) FILTER (WHERE word = 'error' AND cnt >= 3) AS rejected FROM counts GROUP BY batch_ms) "
    "SELECT r.batch_ms, records, CAST(coalesce(tokens, 0) AS BIGINT) AS tokens, coalesce(count_rows, 0) AS count_rows, "
    "coalesce(rejected, 0) AS rejected, coalesce(count_rows, 0) - coalesce(rejected, 0) AS saved, "
    "CASE WHEN coalesce(rejected, 0) > 0 THEN records ELSE 0 END AS replayed FROM r LEFT JOIN c USING (batch_ms)"
)


def dedup_batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch word counts counting each redelivered record once."""
    return wd.batch_word_count(msg.batched_messages(msg.dedup_records(_records(spark, root))))


DEDUP_BATCH_WORD_COUNT_SQL = (
    "WITH messages AS (" + MESSAGES.replace(
        "FROM topic_records", "FROM (SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM topic_records)"
    ) + f") {COUNTS}"
)


def dead_letter_key_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dead-letter messages per decoded key (null keys as one row) and failed batches they span."""
    messages = _messages(spark, root)
    replayed = rec.failed_batch_replay(messages, rec.failed_batches(messages))
    return replayed.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("batch_ms").alias("batches")
    )


DEAD_LETTER_KEY_SUMMARY_SQL = (
    f"WITH messages AS ({MESSAGES}), counts AS ({COUNTS}), failed AS ({FAILED}) "
    "SELECT key, count(*) AS messages, count(DISTINCT batch_ms) AS batches FROM messages "
    "WHERE batch_ms IN (SELECT batch_ms FROM failed) GROUP BY key"
)


def failed_batch_rate_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: batches with records, batches dead-lettered, and their ratio."""
    errors = rec.batch_error_count(_messages(spark, root))
    return (
        errors.groupBy(hour_of_batch_ms(F.col("batch_ms")).alias("hour_ms"))
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.count_if(F.col("errors") > 0).cast("bigint").alias("failed"),
        )
        .withColumn("rate", F.col("failed") / F.col("batches"))
    )


FAILED_BATCH_RATE_HOURLY_SQL = (
    f"WITH messages AS ({MESSAGES}), counts AS ({COUNTS}), failed AS ({FAILED}) "
    "SELECT (floor((batch_ms - 1) / 3600000)::BIGINT) * 3600000 AS hour_ms, count(*) AS batches, "
    "count(*) FILTER (WHERE batch_ms IN (SELECT batch_ms FROM failed)) AS failed, "
    "count(*) FILTER (WHERE batch_ms IN (SELECT batch_ms FROM failed)) / count(*) AS rate "
    "FROM (SELECT DISTINCT batch_ms FROM messages) GROUP BY 1"
)


def failure_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive failed batches, with the messages to replay for each."""
    return rec.failure_incidents(_messages(spark, root).select("batch_ms", "value"))


FAILURE_INCIDENTS_SQL = (
    f"WITH messages AS ({MESSAGES}), counts AS ({COUNTS}), failed AS ({FAILED}), "
    "b AS (SELECT batch_ms, count(*) AS messages, batch_ms IN (SELECT batch_ms FROM failed) AS failed FROM messages GROUP BY batch_ms), "
    "r AS (SELECT *, count(*) FILTER (WHERE NOT failed) OVER (ORDER BY batch_ms) AS run FROM b) "
    "SELECT min(batch_ms) AS first_batch_ms, max(batch_ms) AS last_batch_ms, count(*) AS batches, "
    "CAST(sum(messages) AS BIGINT) AS messages FROM r WHERE failed GROUP BY run"
)


def key_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of every message key, split by more than 30 minutes of silence."""
    return sessions.key_sessions(_records(spark, root))


KEY_SESSIONS_SQL = (
    "WITH d AS (SELECT DISTINCT topic, \"partition\", \"offset\", key, \"timestamp\" AS t FROM topic_records WHERE key IS NOT NULL), "
    "o AS (SELECT *, t - lag(t) OVER w > INTERVAL 30 MINUTE AS apart FROM d WINDOW w AS (PARTITION BY key ORDER BY t)), "
    "s AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY key ORDER BY t) AS session FROM o) "
    "SELECT key, min(t) AS session_start, max(t) AS session_end, count(*) AS messages FROM s GROUP BY key, session"
)


def payment_event_trace(spark: SparkSession, root: str) -> DataFrame:
    """Every payment-audit record with the last app-events record of its key in the hour before."""
    records = _records(spark, root)
    return traces.trace_back(records.where("topic = 'payment-audit'"), records.where("topic = 'app-events'"))


PAYMENT_EVENT_TRACE_SQL = (
    "WITH d AS (SELECT DISTINCT topic, \"partition\", \"offset\", \"timestamp\", key FROM topic_records), "
    "m AS (SELECT p.\"partition\", p.\"offset\", max((e.\"timestamp\", e.\"partition\", e.\"offset\")) AS e "
    "FROM d p JOIN d e ON e.key = p.key AND e.\"timestamp\" BETWEEN p.\"timestamp\" - INTERVAL 1 HOUR AND p.\"timestamp\" "
    "WHERE p.topic = 'payment-audit' AND e.topic = 'app-events' GROUP BY ALL) "
    "SELECT \"partition\", \"offset\", \"timestamp\", key, e[2] AS event_partition, e[3] AS event_offset, "
    "floor((epoch_us(\"timestamp\") - epoch_us(e[1])) / 1000)::BIGINT AS gap_ms "
    "FROM d LEFT JOIN m USING (\"partition\", \"offset\") WHERE topic = 'payment-audit'"
)
