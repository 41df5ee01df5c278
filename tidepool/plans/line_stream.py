"""Batch jobs over the arriving text lines (`text_lines`): the line source, per-collector and
per-second word counts, line quarantine, and publishing one clock message per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import epoch_ms, format_epoch_ms
from tidepool.operators import messages as msg
from tidepool.operators import words as wd
from tidepool.plans.sqltext import words
from tidepool.session import new_run_dir
from tidepool.sources import read_table
from tidepool.sources.sinks import publish, stored_apart

# Line batches are 1 s intervals of the arrival time, named by their end.
LINE_BATCH_MS = 1_000
# Lines longer than this many code points are quarantined.
MAX_LINE_CHARS = 10_000
# Publishing: topic and fixed prefix of every message.
PUBLISH_TOPIC = "sstest"
PUBLISH_PREFIX = "test kafka "


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def origin_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per sending collector over all lines."""
    return wd.word_counts(_lines(spark, root), "line", ("origin",))


ORIGIN_WORD_TOTALS_SQL = (
    f"SELECT origin, word, count(*) AS cnt FROM (SELECT origin, unnest({words('line')}) AS word "
    "FROM text_lines) GROUP BY origin, word"
)


def line_batches(lines: DataFrame) -> DataFrame:
    return msg.micro_batch_assign(lines, "received_at", LINE_BATCH_MS)


def line_batch_preview(spark: SparkSession, root: str) -> DataFrame:
    """The 10 most frequent words of every 1 s batch of lines."""
    counts = wd.batch_word_count(line_batches(_lines(spark, root)), "line")
    return wd.batch_preview(counts, 10)


_LINE_COUNTS = (
    "SELECT batch_ms, word, count(*) AS cnt FROM (SELECT (floor(epoch_ms(received_at) / 1000)::BIGINT + 1) * 1000 AS batch_ms, "
    f"unnest({words('line')}) AS word FROM text_lines) GROUP BY batch_ms, word"
)
LINE_BATCH_PREVIEW_SQL = (
    "SELECT batch_ms, CAST(rank AS INTEGER) AS rank, word, cnt FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY batch_ms ORDER BY cnt DESC, word) AS rank FROM ({_LINE_COUNTS})) WHERE rank <= 10"
)


def line_quarantine_reason(line: Column, max_chars: int = MAX_LINE_CHARS) -> Column:
    return (
        F.when(line.isNull(), F.lit("null_line"))
        .when(line.rlike("\\A[ \\t\\r\\n]*\\z"), F.lit("blank_line"))
        .when(F.char_length(line) > F.lit(max_chars), F.lit("long_line"))
    )


def split_line_quarantine(lines: DataFrame, max_chars: int = MAX_LINE_CHARS) -> tuple[DataFrame, DataFrame]:
    """(quarantined lines with reason and length in code points, other lines unchanged)."""
    tagged = lines.withColumn("reason", line_quarantine_reason(F.col("line"), max_chars))
    quarantined = tagged.where(F.col("reason").isNotNull()).select(
        "line_id", "origin", "received_at", "reason", F.char_length("line").cast("int").alias("n_chars")
    )
    return quarantined, tagged.where(F.col("reason").isNull()).drop("reason")


def text_line_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Lost, blank and oversized lines with the reason. All other lines go to a table of their own."""
    return stored_apart(*split_line_quarantine(_lines(spark, root)), out_dir or new_run_dir(spark, "line-quarantine"))


TEXT_LINE_QUARANTINE_SQL = (
    "SELECT line_id, origin, received_at, reason, CAST(length(line) AS INTEGER) AS n_chars FROM ("
    "SELECT *, CASE WHEN line IS NULL THEN 'null_line' WHEN regexp_full_match(line, '[ \\t\\r\\n]*') THEN 'blank_line' "
    f"WHEN length(line) > {MAX_LINE_CHARS} THEN 'long_line' END AS reason FROM text_lines) WHERE reason IS NOT NULL"
)


def clock_messages(df: DataFrame, topic: str, prefix: str, ts_col: str) -> DataFrame:
    """One unkeyed message per row: `prefix` + the row's time as 'yyyy-MM-dd HH:mm:ss' UTC."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        F.concat(F.lit(prefix), format_epoch_ms(epoch_ms(F.col(ts_col)))).alias("value"),
    )


def topic_publish(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish one clock message per line to a folder of (topic, key, value) and read it back."""
    out_dir = out_dir or new_run_dir(spark, "publish")
    publish(clock_messages(_lines(spark, root), PUBLISH_TOPIC, PUBLISH_PREFIX, "received_at"), "parquet", out_dir)
    return spark.read.parquet(out_dir).select("topic", "key", "value")


TOPIC_PUBLISH_SQL = (
    f"SELECT '{PUBLISH_TOPIC}' AS topic, CAST(NULL AS VARCHAR) AS key, '{PUBLISH_PREFIX}' || "
    "strftime(make_timestamp(epoch_ms(received_at) * 1000), '%Y-%m-%d %H:%M:%S') AS value FROM text_lines"
)
