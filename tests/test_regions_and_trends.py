"""Key ranges for bulk loading, traces between topics, waiting times and rising words."""

import glob
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from tidepool.operators.consumers import _delays, processing_delay, useful_commits
from tidepool.operators.regions import export_regions
from tidepool.operators.traces import trace_back
from tidepool.sources.schemas import CELL_STORE, CONSUMER_COMMITS, TOPIC_RECORDS
from tidepool.streaming.trending import TrendingWords, rising_words

START = datetime(2026, 3, 2, 10, 0, tzinfo=timezone.utc)


def after(seconds):
    return START + timedelta(seconds=seconds)


def record(offset, seconds, key=b"k", value=b"", topic="t", partition=0):
    return (topic, partition, offset, after(seconds), 0, key, value)


@pytest.mark.parametrize("n_rows,large", [(0, 0), (3, 0), (400, 0), (400, 300)])
def test_regions_are_even_sorted_and_whole(spark, tmp_path, n_rows, large):
    chance = random.Random(5)
    keys = list({bytes(chance.choices(range(256), k=chance.randrange(4))) for _ in range(n_rows)})
    cells = {(key, "info", f"q{i}"): b"new" for key in keys for i in range(chance.randrange(1, 5))}
    if large:
        cells |= {(keys[0], "meta", f"q{i}"): b"new" for i in range(large)}
    rows = [(*cell, value, 2) for cell, value in cells.items()] + [(*cell, b"old", 1) for cell in list(cells)[::3]]
    found = sorted(export_regions(spark.createDataFrame(rows, CELL_STORE), str(tmp_path)).collect(), key=lambda r: r.region)
    assert [r.region for r in found] == list(range(1, len(found) + 1)) and len(found) <= 16
    sizes = Counter(key for key, _, _ in cells)
    for region in found:
        held = [key for key in sizes if bytes(region.first_key) <= key <= bytes(region.last_key)]
        assert (region.rows, region.cells) == (len(held), sum(sizes[key] for key in held))
        assert region.cells <= len(cells) / 16 + max(sizes.values())
        files = sorted(glob.glob(f"{tmp_path}/cells/region={region.region}/*.parquet"))
        written = [tuple(c.values()) for f in files for c in pq.ParquetFile(f).read(["row_key", "family", "qualifier"]).to_pylist()]
        assert written == sorted(cell for cell in cells if cell[0] in held)
    assert sum(r.cells for r in found) == len(cells)


def test_traces_include_both_ends_and_take_the_last(spark):
    causes = [
        record(1, 0, b"a"), record(2, 50, b"a", partition=1), record(9, 50, b"a"), record(3, 50, b"a", partition=1),
        record(4, 0, None), record(5, 0, b"b"),
    ]
    effects = [
        record(1, 50, b"a", None), record(1, 50, b"a", None), record(2, 49.999, b"a"), record(3, 3650, b"a"),
        record(4, 3650.001, b"a"), record(5, 1, None), record(6, -1, b"b"), record(7, 7, b"c"),
    ]
    frame = lambda rows: spark.createDataFrame(rows, TOPIC_RECORDS)
    found = trace_back(frame(effects), frame(causes)).select("offset", "event_partition", "event_offset", "gap_ms").collect()
    assert {tuple(r) for r in found} == {
        (1, 1, 3, 0), (2, 0, 1, 49999), (3, 1, 3, 3_600_000), (4, None, None, None),
        (5, None, None, None), (6, None, None, None), (7, None, None, None),
    }
    assert len(found) == 7


@pytest.mark.parametrize("seed", range(3))
def test_delays_equal_a_loop(spark, seed):
    chance = random.Random(seed)
    rows = [record(i, chance.randrange(40_000), partition=i % 2) for i in range(60)]
    commits = [
        (chance.choice("gh"), "t", chance.randrange(3), chance.randrange(70), after(chance.randrange(50_000)), None)
        for _ in range(25)
    ]
    last = {p: max(r[2] for r in rows if r[1] == p) for p in (0, 1)}
    expected = set()
    for group, partition in {(c[0], c[2]) for c in commits if c[2] in last and c[3] <= last[c[2]] + 1}:
        made = [c for c in commits if (c[0], c[2]) == (group, partition) and c[3] <= last[partition] + 1]
        own = [r for r in rows if r[1] == partition]
        waits = [min((c[4] for c in made if c[3] > r[2] and c[4] >= r[3]), default=None) for r in own]
        delays = sorted((at - r[3]) // timedelta(milliseconds=1) for r, at in zip(own, waits) if at)
        middle = delays[(len(delays) - 1) // 2] if delays else None
        expected.add((group, "t", partition, len(own), len(own) - len(delays), middle, max(delays, default=None)))
    found = processing_delay(spark.createDataFrame(rows + rows[:9], TOPIC_RECORDS), spark.createDataFrame(commits * 2, CONSUMER_COMMITS))
    assert {tuple(r) for r in found.collect()} == expected


def test_late_records_correct_the_ranking(spark, tmp_path):
    chance = random.Random(2)
    rows = [record(i, chance.randrange(3000), value=" ".join(chance.choices("abcdefghijklmn", k=6)).encode()) for i in range(120)]
    job = TrendingWords(str(tmp_path / "out"), top=3)
    for i in range(4):
        spark.createDataFrame(rows[i::4], TOPIC_RECORDS).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        query = job.start(spark.readStream.schema(TOPIC_RECORDS).parquet(str(tmp_path / "in")), str(tmp_path / "checkpoint"))
        query.awaitTermination()
    job.process(spark.createDataFrame([], TOPIC_RECORDS), 4)
    uses = defaultdict(lambda: [0, 0])
    for r in rows:
        for word in r[6].decode().split():
            for age in range(1, 21):
                uses[r[3].replace(second=0) + timedelta(minutes=age), word][age > 10] += 1
    ranked = defaultdict(list)
    for (minute, word), (recent, before) in uses.items():
        if recent > before:
            ranked[minute].append((-((recent - before) ** 2) / (recent + before), word, recent, before))
    expected = {(m.timestamp(), rank, *r[1:]) for m, found in ranked.items() for rank, r in enumerate(sorted(found)[:3], 1)}
    found = job.read(spark).selectExpr("double(minute)", "rank", "word", "recent", "before").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_records_meet_only_the_commits_near_them(spark):
    rows = spark.createDataFrame([("t", 0, i, i * 1000, i // 100) for i in range(4000)], "topic string, partition int, offset long, at long, bucket long")
    start = datetime(1970, 1, 1, tzinfo=timezone.utc)
    commits = [("g", "t", 0, i + 1, start + timedelta(milliseconds=i + 5), None) for i in range(4000)]
    met = useful_commits(rows, spark.createDataFrame(commits, CONSUMER_COMMITS)).groupBy("reached").count().collect()
    assert len(met) == 40 and max(r["count"] for r in met) <= 110


@pytest.mark.parametrize("seed", range(3))
def test_small_buckets_give_the_same_delays(spark, seed):
    chance = random.Random(seed)
    rows = spark.createDataFrame([record(i, chance.randrange(3000)) for i in range(-40, 90)], TOPIC_RECORDS)
    commits = [(chance.choice("gh"), "t", 0, chance.randrange(-45, 95), after(chance.randrange(4000)), None) for _ in range(60)]
    commits = spark.createDataFrame(commits, CONSUMER_COMMITS)
    total = lambda width: {
        tuple(r) for r in _delays(rows, commits, width).groupBy("group_id", "topic", "partition", "delay").agg({"n": "sum"}).collect()
    }
    assert total(8) == total(1000)


def test_rising_words_across_midnight(spark):
    """Each count is shuffled once, also where its minutes lie in two days."""
    midnight, minute = 86_400_000, 60_000
    rows = [("t", midnight - 3 * minute, "a", 2), ("t", midnight - 3 * minute, "a", 3), ("t", midnight + 4 * minute, "a", 6)]
    counts = spark.createDataFrame(rows, "topic string, minute_ms long, word string, n long")
    found = {(r.minute_ms // minute - 1440, r.recent, r.before) for r in rising_words(counts).collect()}
    assert found == {(m, 5, 0) for m in range(-2, 5)} | {(m, 11, 0) for m in range(5, 8)} | {(m, 6, 5) for m in range(8, 15)}
    assert "sequence(1, 20" not in rising_words(counts)._jdf.queryExecution().optimizedPlan().toString()


def test_words_of_the_same_stretch_are_cut_before_they_spread(spark):
    """Only the best of them take a row per minute, also among ties and without a topic."""
    rows = [(topic, 0, f"w{i:02}", 2 if i == 40 else 1) for topic in ("t", None) for i in range(50)]
    ranked = rising_words(spark.createDataFrame(rows, "topic string, minute_ms long, word string, n long"), top=3)
    best = [(1, "w40", 2), (2, "w00", 1), (3, "w01", 1)]
    expected = {(topic, minute * 60_000, *word, 0) for topic in ("t", None) for minute in range(1, 11) for word in best}
    found = [tuple(r) for r in ranked.collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert ranked._jdf.queryExecution().optimizedPlan().toString().count("WindowGroupLimit") == 2
