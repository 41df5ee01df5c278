"""Estimates checked against exact answers computed by DuckDB, within the stated error bounds."""

import bisect
import datetime as dt

import pytest

from tests.oracle import duck
from tidepool.plans import estimates as q
from tidepool.plans.sqltext import MESSAGES, utf8_text, words

WHICH = ["sf0.01", "odd"]


def _close(est, exact):
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.mark.parametrize("which", WHICH)
def test_distinct_words_per_batch(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    exact = dict(duck(root).execute(
        f"WITH messages AS ({MESSAGES}) SELECT batch_ms, count(DISTINCT word) FROM "
        f"(SELECT batch_ms, unnest({words('value')}) AS word FROM messages) GROUP BY batch_ms"
    ).fetchall())
    got = dict((r[0], r[1]) for r in q.approx_distinct_words_per_batch(spark, root).collect())
    assert set(got) == set(exact)
    bad = [(b, got[b], exact[b]) for b in exact if not _close(got[b], exact[b])]
    assert not bad, bad[:5]


@pytest.mark.parametrize("which", WHICH)
def test_top_words(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    rows = duck(root).execute(
        f"SELECT word, count(*) FROM (SELECT unnest({words(utf8_text('value'))}) AS word FROM topic_records) GROUP BY word"
    ).fetchall()
    exact = dict(rows)
    n = sum(exact.values())
    got = dict((r[0], r[1]) for r in q.approx_top_words(spark, root).collect())
    must = {w for w, c in exact.items() if c >= 0.002 * n}
    assert must <= set(got)
    assert all(exact.get(w, 0) >= 0.001 * n for w in got)
    assert all(abs(got[w] - exact.get(w, 0)) <= 0.0005 * n for w in got)


@pytest.mark.parametrize("which", WHICH)
def test_value_length_quantiles(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    sizes = {}
    for topic, size in duck(root).execute(
        "SELECT topic, octet_length(value) FROM topic_records WHERE value IS NOT NULL"
    ).fetchall():
        sizes.setdefault(topic, []).append(size)
    got = {r[0]: r[1:] for r in q.approx_value_length_quantiles(spark, root).collect()}
    assert set(got) == set(sizes)
    for topic, values in sizes.items():
        values.sort()
        n = len(values)
        for qv, s in zip((0.5, 0.9, 0.99), got[topic]):
            assert s in set(values)
            assert bisect.bisect_left(values, s) <= (qv + 0.01) * n
            assert bisect.bisect_right(values, s) >= (qv - 0.01) * n


@pytest.mark.parametrize("which", WHICH)
def test_distinct_keys_per_hour(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    exact = {
        (t, h.replace(tzinfo=None) if isinstance(h, dt.datetime) else h): c
        for t, h, c in duck(root).execute(
            "SELECT topic, make_timestamp((epoch_ms(\"timestamp\") // 3600000) * 3600000 * 1000) AS hour, "
            "count(DISTINCT key) FROM topic_records GROUP BY ALL"
        ).fetchall()
    }
    got = {(r[0], r[1]): r[2] for r in q.approx_distinct_keys_per_hour(spark, root).collect()}
    assert set(got) == set(exact)
    for k, c in exact.items():
        assert _close(got[k], c), (k, got[k], c)
        assert (got[k] == 0) == (c == 0)
