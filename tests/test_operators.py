"""Operators on small rows built here, checked against brute force, including odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from tidepool.functions import batch_end_ms, format_epoch_ms, tokens
from tidepool.operators import cells as cl
from tidepool.operators import metrics as mt
from tidepool.operators import ordered
from tidepool.operators import recovery as rec
from tidepool.operators import sketches as sk
from tidepool.operators import words as wd


def java_split(text):
    """Expected rule: String.split(" ") drops trailing empties; '' gives one empty word."""
    if text is None:
        return []
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


TEXTS = ["a b a", "a  b", " a", "a b  ", "", "   ", "a\tb", "a \n", "A a,", None, "é é 😀", "x\r"]


def test_tokens_follow_java_split(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = [r[0] for r in df.select(tokens(F.col("t"))).collect()]
    assert [g or [] for g in got] == [java_split(t) for t in TEXTS]


def test_batch_end_and_clock(spark):
    df = spark.createDataFrame([(9_999,), (10_000,), (-1,), (1704067209999,)], "ms long")
    ts = F.timestamp_millis(F.col("ms"))
    rows = df.select(batch_end_ms(ts, 10_000), format_epoch_ms(F.col("ms"))).collect()
    assert [r[0] for r in rows] == [10_000, 20_000, 0, 1704067210000]
    assert [r[1] for r in rows] == [
        "1970-01-01 00:00:09", "1970-01-01 00:00:10", "1969-12-31 23:59:59", "2024-01-01 00:00:09"
    ]


def test_failure_gate_replays_whole_batch(spark):
    # made-up messages: one failing word in batch 20000 sends all four of its messages
    rows = [
        (10000, "t", 0, 0, "k1", "a b a"),
        (20000, "t", 0, 1, None, "a bad bad"),
        (20000, "t", 0, 2, "k2", "c"),
        (20000, "t", 0, 3, "k2", "c"),
        (20000, "t", 0, 4, "k3", None),
    ]
    m = spark.createDataFrame(rows, "batch_ms long, topic string, partition int, offset long, key string, value string")
    failed = F.col("word") == "bad"
    errors = dict(rec.batch_error_count(m, failed).collect())
    assert errors == {10000: 0, 20000: 1}
    replay = rec.failed_batch_replay(m, rec.failed_batches(m, failed))
    assert sorted(r.offset for r in replay.collect()) == [1, 2, 3, 4]
    sample = rec.failed_batch_sample(replay).collect()
    assert [(r.batch_ms, r.offset) for r in sample] == [(20000, 1)]
    saved = {(r.batch_ms, r.word): r.cnt for r in rec.saved_rows(wd.batch_word_count(m), failed).collect()}
    assert saved == {(10000, "a"): 2, (10000, "b"): 1, (20000, "a"): 1, (20000, "c"): 2}
    always = rec.batch_error_count(m, F.lit(True))
    assert dict(always.collect()) == {10000: 2, 20000: 3}


def test_ordered_helpers_cross_buckets(spark):
    random.seed(7)
    rows = []
    for part in range(3):
        offs = sorted(random.sample(range(0, 200), 60))
        for o in offs:
            rows.append((part, o, random.randint(0, 1000)))
    df = spark.createDataFrame(rows, "p int, o long, v long")
    got = {(r.p, r.o): r.m for r in ordered.max_before(df, ["p"], "o", "v", "m", width=8).collect()}
    for p, o, v in rows:
        prior = [w for (pp, oo, w) in rows if pp == p and oo < o]
        assert got[(p, o)] == (max(prior) if prior else None)
    gaps = {(r.p, r.gap_from, r.gap_until) for r in ordered.absent_runs(df.select("p", "o"), ["p"], "o", width=8).collect()}
    expect = set()
    for p in range(3):
        offs = sorted(o for pp, o, _ in rows if pp == p)
        expect |= {(p, a + 1, b) for a, b in zip(offs, offs[1:]) if b > a + 1}
    assert gaps == expect


def test_previous_in_order(spark):
    rows = [("g", 1, t, o) for t, o in [(1, 5), (2, 3), (2, 4), (9, 1), (30, 8)]]
    df = spark.createDataFrame(rows, "g string, k int, t long, o long")
    out = ordered.previous_in_order(df, ["g", "k"], ["t", "o"], "o", "prev", F.floor(F.col("t") / 10))
    got = {(r.t, r.o): r.prev for r in out.collect()}
    assert got == {(1, 5): None, (2, 3): 5, (2, 4): 3, (9, 1): 4, (30, 8): 1}


def test_cells_round_trip_and_versions(spark):
    # made-up upload lines for the test, with quoted commas, short, empty and null lines
    lines = [
        (1, "f", "2026-03-02 00:00:00", "3,Mirela,F,41"),
        (2, "f", "2026-03-02 00:00:00", "4,Tobin,M,38"),
        (3, "f", "2026-03-02 00:00:00", "5,A,F,30,x"),
        (4, "f", "2026-03-02 00:00:00", "6,,F,31"),
        (5, "f", "2026-03-02 00:00:00", '9,"E,F",M,3'),
        (6, "f", "2026-03-02 00:00:00", "7,B,M,"),
        (7, "f", "2026-03-02 00:00:00", "8,C"),
        (8, "f", "2026-03-02 00:00:00", ",D,F,2"),
        (9, "f", "2026-03-02 00:00:00", ""),
        (10, "f", "2026-03-02 00:00:00", None),
    ]
    df = spark.createDataFrame(lines, "record_id long, source_file string, loaded_at string, line string").withColumn(
        "loaded_at", F.col("loaded_at").cast("timestamp")
    )
    accepted, rejected = cl.delimited_ingest(df)
    assert sorted(r.row_key for r in accepted.collect()) == ["3", "4", "5", "6", "9"]
    quoted = accepted.where("row_key = '9'").first()
    assert (quoted.name, quoted.gender, quoted.age) == ('"E', 'F"', "M")
    reasons = {r.record_id: r.reason for r in rejected.collect()}
    assert reasons == {6: "too_few_fields", 7: "too_few_fields", 8: "empty_key", 9: "too_few_fields", 10: "null_line"}
    cells = cl.rows_to_cells(accepted)
    rows = {r.row_key: (r.name, r.gender, r.age) for r in cl.cells_to_rows(cl.current_cells(cells)).collect()}
    assert rows[b"6"] == ("", "F", "31")
    newer = spark.createDataFrame(
        [(b"3", "info", "age", b"27", 10**13), (b"3", "info", "age", b"28", 10**13)],
        "row_key binary, family string, qualifier string, value binary, version long",
    )
    both = cells.unionByName(newer)
    cur = {(r.row_key, r.qualifier): r.value for r in cl.current_cells(both).collect()}
    assert cur[(b"3", "age")] == b"28"
    assert cl.compact(both, 1).count() == cl.current_cells(both).count()
    counts = cl.table_counts(both.unionByName(newer)).first()
    assert (counts.rows, counts.current_cells, counts.stored_cells) == (5, 15, 17)


def test_metrics_first_registration_and_retention(spark):
    regs = spark.createDataFrame(
        [(1000, "err", 1, 1), (1000, "err", 9, 2), (1000, None, 5, 3), (2000, "err", 0, 4), (3000, "err", 2, 5), (1000, "default", 7, 6)],
        "batch_ms long, name string, value long, seq long",
    )
    m = mt.metric_register(regs)
    got = {(r.batch_ms, r.name): r.value for r in m.collect()}
    assert got == {(1000, "err"): 1, (1000, "default"): 5, (2000, "err"): 0, (3000, "err"): 2}
    kept = {r.batch_ms for r in mt.metric_retention(m, 2).collect()}
    assert kept == {2000, 3000}
    rng = {r.batch_ms for r in mt.metric_range(m, "err", 1000, 3000).collect()}
    assert rng == {1000, 2000}


@pytest.mark.parametrize("tracked", [30, 100])
def test_heavy_hitters_bound(spark, tracked):
    random.seed(tracked)
    words = [f"w{int(random.paretovariate(1.2))}" for _ in range(5000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    n = len(words)
    exact = {}
    for w in words:
        exact[w] = exact.get(w, 0) + 1
    got = {r.word: r.est_cnt for r in sk.heavy_hitters(df, 0.05, tracked=tracked).collect()}
    error = 3.5 * 0.75 / tracked * n  # the summary's stated bound for a table filled to three quarters
    assert all(abs(exact[w] - c) <= error for w, c in got.items())
    assert {w for w, c in exact.items() if c >= 0.05 * n + error} <= set(got)
