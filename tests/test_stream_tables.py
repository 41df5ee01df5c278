"""Stream-fed tables over several triggers, in any order, with replayed triggers."""

import os
import random
from collections import Counter
from datetime import datetime, timezone

from tidepool.sources import log_folder_stream
from tidepool.sources.schemas import TEXT_LINES, TOPIC_RECORDS
from tidepool.streaming.latest_state import LatestState
from tidepool.streaming.line_jobs import read_hourly_word_count, start_hourly_word_count, start_line_relay

AT = datetime(2026, 3, 2, 10, 0, tzinfo=timezone.utc)


def finish(query):
    query.awaitTermination()
    assert query.exception() is None


def forget_last_commit(checkpoint):
    """As after a stop between a trigger's write and its commit: the trigger runs again."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))


def record(offset, key, value, partition=0):
    return ("t", partition, offset, AT, 0, key, value)


def rows_of(state, spark):
    return {(r.partition, bytes(r.key), r.offset, bytes(r.value)) for r in state.read(spark).collect()}


def test_a_deleted_key_stays_deleted(spark, tmp_path):
    state = LatestState(str(tmp_path / "table"), buckets=4)
    frame = lambda *rows: spark.createDataFrame(rows, TOPIC_RECORDS)
    assert rows_of(state, spark) == set()
    state.merge(frame(record(5, b"a", None), record(6, b"b", b""), record(7, None, b"x")), 0)
    state.merge(frame(record(3, b"a", b"older"), record(3, b"a", b"other partition", 1)), 1)
    assert rows_of(state, spark) == {(0, b"b", 6, b""), (1, b"a", 3, b"other partition")}
    state.merge(frame(record(8, b"a", b"back"), record(8, b"a", b"back")), 2)
    assert (0, b"a", 8, b"back") in rows_of(state, spark)
    state.merge(frame(), 3)
    assert len(rows_of(state, spark)) == 3


def test_only_touched_buckets_are_rewritten(spark, tmp_path):
    state = LatestState(str(tmp_path / "table"), buckets=8)
    keys = [record(i, b"k%d" % i, b"v") for i in range(50)]
    state.merge(spark.createDataFrame(keys, TOPIC_RECORDS), 0)
    for version in range(1, 5):
        state.merge(spark.createDataFrame([record(100 + version, b"k1", b"w")], TOPIC_RECORDS), version)
    versions = state._versions(spark)
    assert sorted(versions.values()) == [[0]] * 7 + [[3, 4]]
    assert len(rows_of(state, spark)) == 50


def test_shuffled_triggers_with_a_replay_give_the_same_table(spark, tmp_path):
    chance = random.Random(1)
    rows = [record(i, b"k%d" % chance.randrange(20), chance.choice([None, b"", b"v%d" % i])) for i in range(200)]
    expected = {}
    for r in rows:
        expected[r[5]] = (0, r[5], r[2], r[6])
    chance.shuffle(rows)
    source, checkpoint = tmp_path / "in", str(tmp_path / "checkpoint")
    state = LatestState(str(tmp_path / "table"), buckets=4)
    for i in range(5):
        spark.createDataFrame(rows[i * 40 : i * 40 + 40], TOPIC_RECORDS).coalesce(1).write.mode("append").parquet(str(source))
        stream = spark.readStream.schema(TOPIC_RECORDS).parquet(str(source))
        finish(state.start(stream, checkpoint))
        if i in (2, 4):
            forget_last_commit(checkpoint)
            finish(LatestState(state.path, buckets=4).start(stream, checkpoint))
    assert rows_of(state, spark) == {row for row in expected.values() if row[3] is not None}


def test_relayed_lines_are_neither_lost_nor_repeated(spark, tmp_path):
    source, checkpoint, out = tmp_path / "in", str(tmp_path / "checkpoint"), str(tmp_path / "out")
    lines = ["a\tb ", "", "  ", None, "same", "same", "end\r"]
    for _ in range(2):
        rows = [(i, AT, "collector", line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, TEXT_LINES).coalesce(1).write.mode("append").parquet(str(source))
        stream = spark.readStream.schema(TEXT_LINES).parquet(str(source))
        finish(start_line_relay(stream, "news", checkpoint, path=out))
    forget_last_commit(checkpoint)
    finish(start_line_relay(stream, "news", checkpoint, path=out))
    found = Counter(tuple(r) for r in spark.read.parquet(out).select("topic", "key", "value").collect())
    assert found == Counter(("news", "collector", line) for line in lines * 2 if line is not None)


def test_log_files_count_once_in_the_hour_of_their_folder(spark, tmp_path):
    logs, checkpoint, out = tmp_path / "logs", str(tmp_path / "checkpoint"), str(tmp_path / "out")

    def add(hour, name, text):
        folder = logs / f"hour={hour}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())

    add("2026-03-02-09", "a.log", "a b\r\na\rb\n\n   \n")
    finish(start_hourly_word_count(log_folder_stream(spark, str(logs)), out, checkpoint))
    add("2026-03-02-10", "a.log", "a  é")
    add("2026-03-02-09", "late.log", "a\tb\n")
    finish(start_hourly_word_count(log_folder_stream(spark, str(logs)), out, checkpoint))
    forget_last_commit(checkpoint)
    finish(start_hourly_word_count(log_folder_stream(spark, str(logs)), out, checkpoint))
    found = {(r.hour.hour, r.word, r.cnt) for r in read_hourly_word_count(spark, out).collect()}
    assert found == {(9, "a", 2), (9, "b", 2), (9, "", 1), (9, "a\tb", 1), (10, "a", 1), (10, "", 1), (10, "é", 1)}
