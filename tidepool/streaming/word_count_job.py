"""Per-batch word count jobs over a stream (topic records or text lines).

Batches are fixed intervals of a record time, named by their end (`batch_ms`). A trigger of
the stream can hold parts of several batches, and a late record can reach a batch after an
earlier trigger already wrote it. So every trigger

1. keeps its decoded messages, their partial counts and offset ranges under `parts/`,
   partitioned by (hour of batch, epoch), and
2. adds up the parts of each batch it touched and writes the sums as a new version of those
   batches in every output (saved counts, error metric, offsets, preview, dead letters).
   Readers see each batch's latest version only, so it replaces the batch's earlier output.

Messages of earlier triggers are read again only for batches that fail. The trigger's epoch
gives the version (`epoch * REVISIONS`, which leaves numbers between two triggers for
repairs), and each write overwrites exactly its own version folder (or its own hour and epoch
folders), so replaying a trigger after a failure or restart rewrites the same files: no output
is lost or duplicated. Only the hours the trigger touched reach the driver, no records.

Layout under `out_dir`: parts/, saved/, metrics/, offsets/, preview/, dead_letters/; every
output holds one `version=<number>` folder per trigger.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions import hour_of_batch_ms
from tidepool.operators import messages as msg
from tidepool.operators import recovery as rec
from tidepool.operators import words as wd
from tidepool.sources.sinks import read_latest, write_version

ERROR_METRIC = "save_error_acc"
REVISIONS = 1 << 20


@dataclass
class WordCountJob:
    """Settings of one per-batch word count job.

    text_col / ts_col: the text to tokenize and the time that assigns batches.
    failed: failure predicate over (batch_ms, word, cnt); None disables the failure gate,
    the error metric and the dead letters.
    keep: columns kept of each record (and replayed as dead letters).
    preview_rows / show_preview: rows of each batch's preview, and whether to print it too.
    """

    out_dir: str
    text_col: str = "value"
    ts_col: str = "timestamp"
    interval_ms: int = msg.TOPIC_BATCH_MS
    failed: Column | None = None
    error_topic: str | Column = "sstest_error"
    dead_letter_format: str = "parquet"
    dead_letter_options: dict[str, str] = field(default_factory=dict)
    keep: tuple[str, ...] = ("topic", "partition", "offset", "key", "value")
    preview_rows: int = 10
    show_preview: bool = True

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Streaming side: decode (for topic records) and label batches; no aggregation here."""
        df = stream
        if dict(stream.dtypes).get("value") == "binary":
            df = msg.message_key_value(df)
        df = msg.micro_batch_assign(df, self.ts_col, self.interval_ms)
        cols = list(dict.fromkeys([*self.keep, self.text_col, "batch_ms"]))
        return df.select(*[c for c in cols if c in df.columns])

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        """foreachBatch body: count the trigger's input, then renew the batches it touched."""
        batch = batch.withColumn("stage_hour", hour_of_batch_ms("batch_ms"))
        if self.failed is None:
            batch = batch.persist()
        else:
            # Dead letters need the messages kept anyway, so every step reads its columns from there.
            messages = self._keep(batch, "messages", epoch_id)
            batch = messages.where(F.col("epoch") == epoch_id).drop("epoch")
        own, ranges = batch, None
        if "offset" in batch.columns:
            ranges = msg.batch_offset_ranges(batch).withColumn("stage_hour", hour_of_batch_ms("batch_ms"))
            ranges = self._keep(ranges, "offsets", epoch_id)
            # Every message is in a range, so these few rows name all batches of the trigger.
            own = ranges.where(F.col("epoch") == epoch_id)
        touched = own.select("stage_hour", "batch_ms").distinct().persist()
        parts = self._keep(wd.word_counts(batch, self.text_col, ("stage_hour", "batch_ms")), "counts", epoch_id)
        parts, merged = self._with_earlier(parts, epoch_id, touched)
        counts = (self._sums(parts) if merged else parts.select("batch_ms", "word", "cnt")).persist()
        try:
            version, batches = epoch_id * REVISIONS, touched.select("batch_ms")
            if ranges is not None:
                ranges, merged = self._with_earlier(ranges, epoch_id, touched)
                ranges = ranges.select("batch_ms", "topic", "partition", "from_offset", "until_offset")
                if merged:
                    ranges = ranges.groupBy("batch_ms", "topic", "partition").agg(
                        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset")
                    )
                write_version(ranges, self.path("offsets"), version)
            saved = counts if self.failed is None else counts.where(~rec.is_failed(self.failed))
            write_version(saved, self.path("saved"), version, marker_col="word", batches=batches)
            if self.failed is not None:
                self._dead_letter(messages, counts, parts, touched, epoch_id)
            preview = wd.batch_preview(counts, self.preview_rows)
            write_version(preview, self.path("preview"), version, marker_col="word", batches=batches)
            if self.show_preview:
                self._print_preview(batch.sparkSession, version)
        finally:
            for table in (counts, touched, batch):
                table.unpersist()

    def _print_preview(self, spark: SparkSession, version: int) -> None:
        """Print the stored previews of one trigger, fetched part by part: a trigger over many
        batches never has them all on the driver."""
        rows = spark.read.parquet(f"{self.path('preview')}/version={version}").where("word is not null")
        for row in rows.orderBy("batch_ms", "rank").toLocalIterator():
            print(row.batch_ms, row["rank"], row.word, row.cnt)

    def _keep(self, rows: DataFrame, name: str, epoch_id: int) -> DataFrame:
        """Keep the trigger's `rows` and return all that are kept, with their `epoch`."""
        path = self.path(f"parts/{name}")
        rows = rows.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("stage_hour", "epoch")
            .parquet(path)
        )
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def _with_earlier(self, kept: DataFrame, epoch_id: int, touched: DataFrame) -> tuple[DataFrame, bool]:
        """Kept rows of the `touched` batches up to this trigger, and whether earlier triggers may have
        some of them. If not, they are the trigger's own, which need no adding up."""
        rows = self._of_hours(kept, epoch_id, touched)
        if rows.where(F.col("epoch") < epoch_id).isEmpty():
            return rows, False
        return rows.join(touched, ["stage_hour", "batch_ms"], "left_semi"), True

    def _of_hours(self, kept: DataFrame, epoch_id: int, batches: DataFrame) -> DataFrame:
        """Kept rows up to this trigger in the hours of the `batches`. The hours go into the filter as
        literals, which prunes the folders that are read."""
        hours = [row.stage_hour for row in batches.select("stage_hour").distinct().collect()]
        return kept.where(F.col("stage_hour").isin(hours) & (F.col("epoch") <= F.lit(epoch_id)))

    def _dead_letter(
        self, messages: DataFrame, counts: DataFrame, parts: DataFrame, touched: DataFrame, epoch_id: int
    ) -> None:
        """Write the error metric of the touched batches and the messages of those that fail."""
        version = epoch_id * REVISIONS
        failing = self._failing(counts).persist()
        errors = (
            failing.join(touched.select("batch_ms"), "batch_ms", "right")
            .select("batch_ms", F.lit(ERROR_METRIC).alias("name"), F.coalesce("errors", F.lit(0)).alias("value"))
        )
        write_version(errors, self.path("metrics"), version)
        failed = touched.join(failing, "batch_ms", "left_semi").persist()
        messages = self._of_hours(messages, epoch_id, failed).join(failed, ["stage_hour", "batch_ms"], "left_semi")
        if self.dead_letter_format == "kafka":
            messages = self.unsent(messages, parts, epoch_id)
            opts = {"kafka.acks": "all", **self.dead_letter_options}
            letters = rec.dead_letters(messages, self.error_topic)
            letters.write.format("kafka").options(**opts).save()
        else:
            letters = rec.dead_letters(messages, self.error_topic, keep=("batch_ms",))
            write_version(
                letters, self.path("dead_letters"), version, marker_col="topic", batches=touched.select("batch_ms")
            )
        for table in (failed, failing):
            table.unpersist()

    @staticmethod
    def _sums(parts: DataFrame) -> DataFrame:
        """(batch_ms, word, cnt) over all triggers."""
        return parts.groupBy("batch_ms", "word").agg(F.sum("cnt").alias("cnt"))

    def _failing(self, counts: DataFrame) -> DataFrame:
        """(batch_ms, errors): the number of failing count rows of each batch that has any."""
        return counts.where(self.failed).groupBy("batch_ms").agg(F.count("*").alias("errors"))

    def unsent(self, messages: DataFrame, parts: DataFrame, epoch_id: int) -> DataFrame:
        """Messages of failed batches that no earlier trigger published: all of a batch that did
        not fail before, and only the trigger's own of one that did."""
        before = self._failing(self._sums(parts.where(F.col("epoch") < epoch_id))).select("batch_ms", F.lit(True).alias("sent"))
        return messages.join(before, "batch_ms", "left").where(
            F.col("sent").isNull() | (F.col("epoch") == epoch_id)
        ).drop("sent")

    def start(
        self,
        stream: DataFrame,
        checkpoint: str,
        trigger: dict | None = None,
        name: str | None = None,
    ) -> StreamingQuery:
        """Start the job; `trigger` is passed to `DataStreamWriter.trigger` (default: process
        what is available now, then stop)."""
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
        )
        if name:
            writer = writer.queryName(name)
        return writer.start()

    def saved(self, spark: SparkSession) -> DataFrame:
        """Saved (batch_ms, word, cnt) rows: each batch's latest version."""
        return read_latest(spark, self.path("saved"), marker_col="word").select("batch_ms", "word", "cnt")

    def output(self, spark: SparkSession, name: str) -> DataFrame:
        """Latest version of every batch in one of the outputs (metrics, offsets, preview,
        dead_letters)."""
        marker = {"preview": "word", "dead_letters": "topic"}.get(name)
        return read_latest(spark, self.path(name), marker_col=marker)


def topic_word_count_job(out_dir: str, failed: Column | None = None, **kwargs) -> WordCountJob:
    """The topic job: 10 s batches of record time, the 'error' failure rule, dead letters."""
    return WordCountJob(out_dir=out_dir, failed=rec.error_word_predicate() if failed is None else failed, **kwargs)


def line_word_count_job(out_dir: str, **kwargs) -> WordCountJob:
    """The line job: 1 s batches of arrival time, counts and preview only."""
    return WordCountJob(
        out_dir=out_dir,
        text_col="line",
        ts_col="received_at",
        interval_ms=1_000,
        failed=None,
        keep=("line",),
        **kwargs,
    )
