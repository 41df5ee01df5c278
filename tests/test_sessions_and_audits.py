"""Sessions, incidents, the bounded metric pool and audits against hand-written rows and loops."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from tidepool.operators.cells import upload_audit
from tidepool.operators.metrics import arrival_order_pool, counter_audit, metric_register
from tidepool.operators.recovery import failure_incidents
from tidepool.operators.sessions import key_sessions
from tidepool.sources.schemas import CELL_STORE, COUNTER_REGISTRATIONS, ROSTER_LINES, TOPIC_RECORDS

START = datetime(2026, 3, 2, 10, 0, tzinfo=timezone.utc)


def as_set(table):
    return {tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in table.collect()}


def record(key, offset, seconds, topic="t"):
    return (topic, 0, offset, START + timedelta(seconds=seconds), 0, key, None)


def sessions_of(spark, rows):
    found = key_sessions(spark.createDataFrame(rows, TOPIC_RECORDS)).selectExpr(
        "key", "unix_millis(session_start)", "unix_millis(session_end)", "messages"
    )
    base = int(START.timestamp() * 1000)
    return {(k, (a - base) / 1000, (b - base) / 1000, n) for k, a, b, n in as_set(found)}


def test_a_pause_of_exactly_the_gap_does_not_split(spark):
    rows = [record(b"a", 0, 0), record(b"a", 1, 1800), record(b"a", 2, 3600.001), record(b"b", 3, 5), record(None, 4, 6)]
    assert sessions_of(spark, rows) == {(b"a", 0, 1800, 2), (b"a", 3600.001, 3600.001, 1), (b"b", 5, 5, 1)}


def test_a_late_record_joins_two_sessions_and_copies_count_once(spark):
    apart = [record(b"a", 0, 60), record(b"a", 1, 3000)]
    assert len(sessions_of(spark, apart)) == 2
    late = record(b"a", 2, 1500, "other")
    assert sessions_of(spark, [*apart, late, late]) == {(b"a", 60, 3000, 3)}


@pytest.mark.parametrize("seed", range(3))
def test_sessions_equal_a_loop(spark, seed):
    chance = random.Random(seed)
    rows = [record(chance.choice([b"hot", b"hot", b"x", b"y"]), i, chance.random() * 200_000) for i in range(300)]
    expected = set()
    for key in {r[5] for r in rows}:
        times = sorted(int((r[3] - START).total_seconds() * 1e6) for r in rows if r[5] == key)
        first = last = times[0]
        n = 0
        for at in [*times, 10**15]:
            if at - last > 1_800_000_000:
                expected.add((key, first // 1000 / 1000, last // 1000 / 1000, n))
                first, n = at, 0
            last, n = at, n + 1
    assert sessions_of(spark, rows) == expected


def replay(registrations, capacity):
    """The pool as a loop: one registration after the other."""
    pool = {}
    for _, batch, name, value, _ in sorted(registrations):
        name = "default" if name is None else name
        if (batch, name) in pool:
            continue
        held = {b for b, _ in pool}
        if len(held) >= capacity and batch not in held:
            pool = {k: v for k, v in pool.items() if k[0] != min(held)}
        pool[batch, name] = value
    return {(*k, v) for k, v in pool.items()}


@pytest.mark.parametrize("seed", range(12))
def test_pool_equals_a_replay(spark, seed):
    chance = random.Random(seed)
    capacity = chance.choice([1, 2, 3, 5])
    log = [
        (i, chance.randrange(chance.choice([4, 9])), chance.choice([None, "default", "a", "b"]), chance.randrange(99), START)
        for i in range(chance.choice([1, 8, 30, 60]))
    ]
    chance.shuffle(log)
    found = arrival_order_pool(spark.createDataFrame(log, COUNTER_REGISTRATIONS), capacity)
    assert as_set(found) == replay(log, capacity)


def test_pool_of_the_whole_log(spark, sf001):
    log = spark.read.schema(COUNTER_REGISTRATIONS).parquet(f"{sf001}/counter_registrations.parquet")
    assert as_set(arrival_order_pool(log)) == replay([tuple(r) for r in log.collect()], 100)
    assert arrival_order_pool(log.limit(0)).count() == 0


def test_incidents_cross_days_and_idle_times(spark):
    bad, fine = "error error x error", "Error error error\t error"
    day = 86_400_000
    batches = {day - 10_000: [fine], day: [bad, None], day + 50_000: ["error", "error error"], 3 * day: [bad, bad],
               3 * day + 10_000: ["", None], 3 * day + 20_000: [bad]}
    rows = [(batch, text) for batch, texts in batches.items() for text in texts]
    found = failure_incidents(spark.createDataFrame(rows, "batch_ms long, value string"))
    assert as_set(found) == {(day, 3 * day, 3, 6), (3 * day + 20_000, 3 * day + 20_000, 1, 1)}


def test_counters_on_one_side_only_stay(spark):
    log = [(1, 10, "errors", 1, START), (2, 10, "errors", 0, START), (3, 20, "errors", 1, START), (4, 30, "Errors", 1, START),
           (5, 40, "errors", 0, START)]
    metrics = metric_register(spark.createDataFrame(log, COUNTER_REGISTRATIONS))
    recounts = spark.createDataFrame([(10, 1), (30, 0), (40, 1)], "batch_ms long, recounted long")
    assert as_set(counter_audit(metrics, recounts, "errors")) == {
        (10, 1, 1, "match"), (20, 1, None, "no_records"), (30, None, 0, "no_counter"), (40, 0, 1, "mismatch")
    }


def test_files_that_wrote_the_same_cell_both_own_it(spark):
    # Invented uploads: two files loaded at one time, an older one and an unusable one.
    then, before = START, START - timedelta(hours=1)
    lines = [
        (1, "a", then, "7,Ann,f,30"), (2, "a", then, "7,Ann,f,30"), (3, "a", then, "8,Bo,m,40,"), (4, "b", then, "7,Ann,f,31"),
        (5, "old", before, "7,Anna,f,29"), (6, "old", before, None), (7, "bad", then, ",x,y,z"), (8, "bad", then, "1,2"),
    ]
    store = [(b"7", "meta", "source", b"web", 5), (b"8", "info", "name", b"Bob", int(then.timestamp() * 1000) + 1)]
    found = upload_audit(spark.createDataFrame(lines, ROSTER_LINES), spark.createDataFrame(store, CELL_STORE))
    # Of row 7, both files hold the current name and gender, and b the greater age; row 8 keeps a later name.
    assert as_set(found) == {
        ("a", 3, 3, 0, 2, 0, 4), ("b", 1, 1, 0, 1, 0, 3), ("old", 2, 1, 1, 1, 0, 0), ("bad", 2, 0, 2, 0, 0, 0)
    }
