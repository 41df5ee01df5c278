"""Outputs that replace a batch's earlier rows: failing batches, repairs, reruns and empty tables."""

from datetime import datetime, timedelta, timezone

from tidepool.operators.recovery import error_word_predicate
from tidepool.plans import topic_log
from tidepool.plans.line_stream import text_line_quarantine
from tidepool.plans.topic_audit import message_quarantine
from tidepool.sources import read_table
from tidepool.sources.sinks import append_cells, read_cells, read_latest, write_version
from tidepool.streaming.reprocess import reprocess_dead_letters
from tidepool.streaming.word_count_job import WordCountJob

START = datetime(2026, 3, 2, 10, 0, tzinfo=timezone.utc)
SCHEMA = "topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary"


def records(spark, *texts, first=0, seconds=0):
    """Invented records of one topic partition, all in one batch."""
    at = START + timedelta(seconds=seconds)
    return spark.createDataFrame(
        [("app-events", 0, first + i, at, 0, None, bytearray(t.encode())) for i, t in enumerate(texts)], SCHEMA
    )


def saved(spark, job):
    rows = read_latest(spark, job.path("saved"), marker_col="word").collect()
    return {r.word: r.cnt for r in rows}


def test_a_batch_that_fails_later_loses_its_saved_rows(spark, tmp_path):
    job = WordCountJob(out_dir=str(tmp_path), failed=error_word_predicate())
    job.process(job.prepare(records(spark, "error error")), 0)
    assert saved(spark, job) == {"error": 2}
    job.process(job.prepare(records(spark, "error", first=1)), 1)
    assert saved(spark, job) == {}


def test_a_repair_survives_the_next_trigger(spark, tmp_path):
    job = WordCountJob(out_dir=str(tmp_path), failed=error_word_predicate())
    job.process(job.prepare(records(spark, "error error error")), 0)
    letters = read_latest(spark, job.path("dead_letters"), marker_col="topic")
    reprocess_dead_letters(letters, job.path("saved"))
    job.process(job.prepare(records(spark, "fine", first=5, seconds=60)), 1)
    assert saved(spark, job) == {"error": 3, "fine": 1}


def test_guarded_save_again_into_the_same_folder(spark, tmp_path):
    out = str(tmp_path / "out")
    for day, texts in (("one", ["error error"]), ("two", ["error error error"])):
        records(spark, *texts).write.parquet(str(tmp_path / day / "topic_records.parquet"))
        topic_log.guarded_save(spark, str(tmp_path / day), out)
    assert spark.read.parquet(f"{out}/saved").where("word is not null").count() == 0


def test_a_log_without_failures_has_no_dead_letters(spark, tmp_path):
    records(spark, "all fine").write.parquet(str(tmp_path / "topic_records.parquet"))
    assert topic_log.dead_letter_sink(spark, str(tmp_path)).count() == 0


def test_column_families_stay_text(spark, tmp_path):
    cells = spark.createDataFrame(
        [(bytearray(b"1"), "007", "name", bytearray(b"x"), 1)],
        "row_key binary, family string, qualifier string, value binary, version long",
    )
    append_cells(cells, str(tmp_path / "cells"))
    assert read_cells(spark, str(tmp_path / "cells")).first().family == "007"


def test_quarantine_passes_the_others_on_unchanged(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    for job, table in ((message_quarantine, "topic_records"), (text_line_quarantine, "text_lines")):
        out = str(tmp_path / table)
        quarantined, rows = job(spark, root, out), read_table(spark, root, table)
        passed = spark.read.parquet(f"{out}/passed")
        assert passed.schema == rows.schema
        keys = ["topic", "partition", "offset"] if table == "topic_records" else ["line_id"]
        kept = rows.join(quarantined, keys, "left_anti").select(*rows.columns)
        assert passed.count() > 0 and passed.exceptAll(kept).isEmpty() and kept.exceptAll(passed).isEmpty()


def test_previews_are_printed_in_order(spark, tmp_path, capsys):
    job = WordCountJob(out_dir=str(tmp_path), preview_rows=1)
    first = job.prepare(records(spark, "b b a"))
    job.process(first.unionByName(job.prepare(records(spark, "c", first=1, seconds=10))), 0)
    start = int(START.timestamp()) * 1000
    assert capsys.readouterr().out.splitlines() == [f"{start + 10_000} 1 b 2", f"{start + 20_000} 1 c 1"]


def test_only_batches_of_several_triggers_are_added_up(spark, tmp_path, monkeypatch):
    job, added, sums = WordCountJob(out_dir=str(tmp_path), failed=error_word_predicate()), [], WordCountJob._sums
    monkeypatch.setattr(WordCountJob, "_sums", staticmethod(lambda parts: added.append(parts) or sums(parts)))
    for trigger, values in enumerate([(b"a a",), (None, b"b"), (b"a",)]):
        # The last two triggers share an hour, but the earlier of them counts no word in it.
        at = START + timedelta(hours=min(trigger, 1))
        rows = [("t", 0, 10 * trigger + i, at if value != b"b" else None, 0, None, value) for i, value in enumerate(values)]
        job.process(job.prepare(spark.createDataFrame(rows * 2, SCHEMA)), trigger)
    assert not added
    job.process(job.prepare(spark.createDataFrame([("t", 0, 30, at, 0, None, b"a")], SCHEMA)), 3)
    assert len(added) == 1
    first, second = (int((START + timedelta(hours=h)).timestamp() + 10) * 1000 for h in (0, 1))
    assert {tuple(r) for r in job.saved(spark).collect()} == {(first, "a", 4), (second, "a", 3)}
    ranges = job.output(spark, "offsets").select("batch_ms", "from_offset", "until_offset")
    assert {tuple(r) for r in ranges.collect()} == {(first, 0, 1), (second, 10, 31)}


def test_a_single_version_is_read_without_a_join(spark, tmp_path):
    path = str(tmp_path / "out")
    write = lambda version, *rows: write_version(spark.createDataFrame(rows, "batch_ms long, word string"), path, version)
    write(0, (1, "a"), (2, "b"))
    found = read_latest(spark, path)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {(1, "a"), (2, "b")}
    write(5, (2, "c"))
    assert {tuple(r) for r in read_latest(spark, path).collect()} == {(1, "a"), (2, "c")}
