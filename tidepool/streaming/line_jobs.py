"""Streaming jobs over lines of text: forwarding them to a topic, and counting the words of log
files by the hour of their folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators import words as wd
from tidepool.sources.sinks import write_version


def start_line_relay(
    lines: DataFrame,
    topic: str,
    checkpoint: str,
    path: str | None = None,
    options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish every line (`origin`, `line`) as a message of `topic`, keyed by its origin.

    Lines stay as they are, blank ones included. Null lines are not published, since a message
    without a value means deletion. With a `path` the messages go to one folder per trigger,
    which a replay overwrites: a restart loses none and repeats none. Without it they go to the
    brokers in `options`, which acknowledge each; there a restart can repeat the last trigger's.
    """
    messages = lines.where(F.col("line").isNotNull()).select(
        F.lit(topic).alias("topic"), F.col("origin").alias("key"), F.col("line").alias("value")
    )
    writer = messages.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    if path is None:
        return writer.format("kafka").options(**{"kafka.acks": "all", **(options or {})}).start()
    return writer.foreachBatch(lambda batch, epoch: write_version(batch, path, epoch)).start()


def start_hourly_word_count(
    lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Count the words of (`hour`, `line`) rows per hour, as they arrive.

    Each trigger counts only its own files and writes its counts to one folder, which a replay
    overwrites; `read_hourly_word_count` adds them up. So every file counts once, no state is kept
    between triggers, and files can still reach an old hour's folder.
    """
    counts = lambda batch, epoch: write_version(wd.word_counts(batch, "line", ("hour",)), out_dir, epoch)
    return (
        lines.writeStream.foreachBatch(counts).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def read_hourly_word_count(spark: SparkSession, out_dir: str) -> DataFrame:
    """(hour, word, cnt) over all files counted so far."""
    return spark.read.parquet(out_dir).groupBy("hour", "word").agg(F.sum("cnt").alias("cnt"))
