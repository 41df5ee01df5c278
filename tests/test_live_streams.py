"""Streams cut into several triggers and runs, with late records, against hand-written results."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tidepool.operators.recovery import error_word_predicate
from tidepool.plans.cell_table import compact_table
from tidepool.plans.consumer_groups import resume_and_commit
from tidepool.sources import line_stream, stream_table, topic_stream
from tidepool.sources.schemas import CONSUMER_COMMITS, TOPIC_RECORDS
from tidepool.sources.sinks import append_cells
from tidepool.streaming.word_count_job import WordCountJob, line_word_count_job

START = datetime(2026, 3, 2, 10, 0, tzinfo=timezone.utc)
TEN = int(START.timestamp() * 1000)


def add(spark, folder, *rows, topic="app-events"):
    """One more file of invented (offset, seconds after ten, text) records."""
    spark.createDataFrame(
        [(topic, 0, o, START + timedelta(seconds=s), 0, None, bytearray(t.encode())) for o, s, t in rows], TOPIC_RECORDS
    ).coalesce(1).write.mode("append").parquet(str(folder))


def finish(query):
    query.awaitTermination()
    assert query.exception() is None


def as_set(table):
    return {tuple(r) for r in table.collect()}


def test_late_records_over_many_triggers(spark, tmp_path):
    source, out = tmp_path / "in", str(tmp_path / "out")
    job = WordCountJob(out_dir=out, failed=error_word_predicate())
    triggers = [
        [(0, 1, "a b"), (1, 2, "error error")], [(2, 12, "a")], [(3, 3, "error b")], [(4, 4000, "c")], [(5, 4, "late a")],
        [(6, 13, "a  a")],
    ]
    for rows in triggers:
        add(spark, source, *rows)
        finish(job.start(topic_stream(spark, ["app-events"], "parquet", {"path": str(source)}), f"{out}/_checkpoint"))
    first, second, last = TEN + 10_000, TEN + 20_000, TEN + 4_010_000
    assert as_set(job.saved(spark)) == {
        (first, "a", 2), (first, "b", 2), (first, "late", 1), (second, "a", 3), (second, "", 1), (last, "c", 1)
    }
    letters = job.output(spark, "dead_letters").select("batch_ms", "value")
    assert as_set(letters) == {(first, "a b"), (first, "error error"), (first, "error b"), (first, "late a")}
    assert as_set(job.output(spark, "metrics").select("batch_ms", "value")) == {(first, 1), (second, 0), (last, 0)}
    ranges = job.output(spark, "offsets").select("batch_ms", "from_offset", "until_offset")
    assert as_set(ranges) == {(first, 0, 6), (second, 2, 7), (last, 4, 5)}


def test_messages_are_published_once(spark):
    job = WordCountJob(out_dir="", failed=error_word_predicate())
    parts = spark.createDataFrame(
        [(1, "error", 3, 0), (1, "x", 1, 1), (2, "error", 2, 0), (2, "error", 1, 1)],
        "batch_ms long, word string, cnt long, epoch long",
    )
    messages = spark.createDataFrame([(b, e) for b in (1, 2) for e in (0, 1)], "batch_ms long, epoch long")
    assert as_set(job.unsent(messages, parts, 1)) == {(1, 1), (2, 0), (2, 1)}


def test_text_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.log").write_bytes(b"a b\r\na\n\n")
    job = line_word_count_job(str(tmp_path / "out"))
    for _ in range(2):  # the second run finds nothing new
        stream = line_stream(spark, options={"path": str(tmp_path / "in")})
        finish(job.start(stream, str(tmp_path / "checkpoint")))
    assert as_set(job.saved(spark).select("word", "cnt")) == {("a", 2), ("b\r", 1), ("", 1)}


def test_topics_are_filtered_and_folders_stream(spark, tmp_path):
    folder = tmp_path / "topic_records.parquet"
    add(spark, folder, (0, 1, "x"))
    add(spark, folder, (0, 1, "y"), topic="other")
    for stream, want in (
        (topic_stream(spark, ["other"], "parquet", {"path": str(folder)}), 1),
        (stream_table(spark, str(tmp_path), "topic_records"), 2),
    ):
        out = str(tmp_path / f"out{want}")
        finish(stream.writeStream.option("checkpointLocation", f"{out}-c").trigger(availableNow=True).start(out))
        assert spark.read.parquet(out).count() == want


def test_a_reset_group_receives_what_arrives_later(spark, tmp_path):
    log, commits = tmp_path / "topic_records.parquet", str(tmp_path / "consumer_commits.parquet")
    spark.createDataFrame([("g", "app-events", 0, 999, START, None)], CONSUMER_COMMITS).write.parquet(commits)
    add(spark, log, (5, 1, "old"))
    assert resume_and_commit(spark, str(tmp_path), str(tmp_path / "one"), commits, "g").count() == 0
    add(spark, log, (6, 2, "new"))
    assert [bytes(r.value) for r in resume_and_commit(spark, str(tmp_path), str(tmp_path / "two"), commits, "g").collect()] == [b"new"]
    assert resume_and_commit(spark, str(tmp_path), str(tmp_path / "three"), commits, "g").count() == 0


def test_compaction_keeps_the_old_table_aside(spark, tmp_path):
    cells = spark.range(3).select(
        F.lit(b"k").alias("row_key"), F.lit("info").alias("family"), F.lit("name").alias("qualifier"),
        F.lit(b"v").alias("value"), F.col("id").alias("version"),
    )
    append_cells(cells, str(tmp_path / "cells"))
    assert {r.version for r in compact_table(spark, str(tmp_path / "cells"), 2).collect()} == {1, 2}
    (old,) = tmp_path.glob("cells-replaced-*")
    assert spark.read.parquet(str(old)).count() == 3


def test_messages_are_kept_in_files_not_in_memory(spark, tmp_path, monkeypatch):
    """The trigger's messages are written once and read from there; only their sums are cached."""
    cached, persist = [], type(spark.range(1)).persist
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: cached.append(df.columns) or persist(df, *level))
    job = WordCountJob(out_dir=str(tmp_path), failed=error_word_predicate(), show_preview=False)
    rows = [("t", 0, i, "k", "error error", 10_000) for i in range(3)]
    job.process(spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, batch_ms long"), 0)
    assert cached and not any("value" in columns for columns in cached)
    assert job.output(spark, "dead_letters").count() == 3
