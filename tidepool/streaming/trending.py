"""Words whose use rose most clearly, ranked for every topic and minute from a topic stream.

A trigger counts its own input by minute and keeps these counts under `counts/`. Then it ranks anew
the minutes that its records reach, from the counts of all triggers, and writes them to `ranking/` as
a new version of those minutes. So a late record corrects every ranking it belongs to, and the
result is the same however the stream is cut. A replayed trigger rewrites its own folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions import decode_utf8, epoch_ms, truncate_ms
from tidepool.operators import words as wd
from tidepool.sources.sinks import read_latest, write_version

MINUTE_MS, HOUR_MS, DAY_MS = 60_000, 3_600_000, 86_400_000


def rising_words(counts: DataFrame, span: int = 10, top: int = 10) -> DataFrame:
    """(topic, minute_ms, rank, word, recent, before) from counts `n` per topic, `minute_ms` and word.

    `recent` covers the `span` minutes before the full minute `minute_ms` and `before` as many
    before those. Words with recent > before are ranked by (recent - before)² / (recent + before),
    ties by word. A count changes a word's two sums only three times: when it enters `recent`, when it
    moves on to `before` and when it leaves. So the sums run over these changes, a word and day at a
    time, and only stretches in which a word rises are spread over their minutes. Words that rise over the
    same stretch compete in all of its minutes, so no more than the `top` best of them are spread.
    """
    day_of = lambda minutes: F.floor((F.col("minute_ms") + minutes * MINUTE_MS) / DAY_MS)
    days = counts.select(
        "topic", "word", "n", "minute_ms", F.explode(F.sequence(day_of(1), day_of(2 * span))).alias("day")
    ).repartition("topic", "word", "day")
    change = lambda minutes, recent, before: F.struct(
        F.greatest(F.col("minute_ms") + minutes * MINUTE_MS, F.col("day") * DAY_MS).alias("since"),
        (F.col("n") * recent).alias("recent"), (F.col("n") * before).alias("before"),
    )
    changes = F.array(change(1, 1, 0), change(span + 1, -1, 1), change(2 * span + 1, 0, -1))
    in_order = Window.partitionBy("topic", "word", "day").orderBy("since")
    # Of changes at the same minute only the last lasts, and its sums include the others.
    rising = days.select("topic", "word", "day", F.inline(changes)).select(
        "topic", "word", "since", F.sum("recent").over(in_order).alias("recent"), F.sum("before").over(in_order).alias("before"),
        F.least(F.lead("since").over(in_order), (F.col("day") + 1) * DAY_MS).alias("until"),
    ).where("recent > before and until > since")
    rise = F.col("recent") - F.col("before")

    def best(words: DataFrame, *times: str) -> DataFrame:
        best_first = Window.partitionBy("topic", *times).orderBy((rise * rise / (F.col("recent") + F.col("before"))).desc(), "word")
        return words.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)

    minutes = F.sequence("since", F.col("until") - MINUTE_MS, F.lit(MINUTE_MS).cast("bigint"))
    spread = best(rising, "since", "until").select("topic", "word", "recent", "before", F.explode(minutes).alias("minute_ms"))
    return best(spread, "minute_ms").select("topic", "minute_ms", "rank", "word", "recent", "before")


@dataclass
class TrendingWords:
    """The job that keeps the ranking under `out_dir`; `span` and `top` as in `rising_words`."""

    out_dir: str
    span: int = 10
    top: int = 10

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        """Count one trigger's records (topic, timestamp, value) and renew the minutes they reach."""
        minute = truncate_ms(epoch_ms("timestamp"), MINUTE_MS)
        texts = batch.select("topic", minute.alias("minute_ms"), decode_utf8("value").alias("value"))
        own = wd.word_counts(texts, "value", ("topic", "minute_ms")).withColumnRenamed("cnt", "n").withColumns(
            {"hour_ms": truncate_ms("minute_ms", HOUR_MS), "epoch": F.lit(epoch_id).cast("bigint")}
        )
        path = f"{self.out_dir}/counts"
        own.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour_ms", "epoch").parquet(path)
        kept = batch.sparkSession.read.schema(own.schema).parquet(path).where(F.col("epoch") <= epoch_id)

        counted = kept.where(F.col("epoch") == epoch_id).select("minute_ms").distinct()
        reach = 2 * self.span
        around = lambda first, last: counted.select(
            F.explode(F.sequence(F.lit(first), F.lit(last))).alias("step"), "minute_ms"
        ).select((F.col("minute_ms") + F.col("step") * MINUTE_MS).alias("minute_ms")).distinct()
        renewed = around(1, reach)
        # As literals the hours prune the folders that are read.
        hours = [row[0] for row in around(1 - reach, reach - 1).select(truncate_ms("minute_ms", HOUR_MS)).distinct().collect()]
        ranking = rising_words(kept.where(F.col("hour_ms").isin(hours)), self.span, self.top)
        write_version(
            ranking.join(renewed, "minute_ms", "left_semi"), f"{self.out_dir}/ranking", epoch_id,
            batch_col="minute_ms", marker_col="word", batches=renewed,
        )

    def start(self, records: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return (
            records.select("topic", "timestamp", "value").writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """(topic, minute, rank, word, recent, before): the latest ranking of every minute."""
        latest = read_latest(spark, f"{self.out_dir}/ranking", batch_col="minute_ms", marker_col="word")
        return latest.select("topic", F.timestamp_millis("minute_ms").alias("minute"), "rank", "word", "recent", "before")
