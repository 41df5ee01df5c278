import pytest

from tests.oracle import assert_same, duck
from tidepool.plans import topic_audit as q

CASES = [
    (q.word_totals, q.WORD_TOTALS_SQL),
    (q.top_words_per_topic, q.TOP_WORDS_PER_TOPIC_SQL),
    (q.hot_key_report, q.HOT_KEY_REPORT_SQL),
    (q.partition_skew_report, q.PARTITION_SKEW_REPORT_SQL),
    (q.batch_message_stats, q.BATCH_MESSAGE_STATS_SQL),
    (q.duplicate_deliveries, q.DUPLICATE_DELIVERIES_SQL),
    (q.offset_gaps, q.OFFSET_GAPS_SQL),
    (q.message_quarantine, q.MESSAGE_QUARANTINE_SQL),
    (q.late_records, q.LATE_RECORDS_SQL),
    (q.batch_reconciliation, q.BATCH_RECONCILIATION_SQL),
    (q.dedup_batch_word_count, q.DEDUP_BATCH_WORD_COUNT_SQL),
    (q.dead_letter_key_summary, q.DEAD_LETTER_KEY_SUMMARY_SQL),
    (q.failed_batch_rate_hourly, q.FAILED_BATCH_RATE_HOURLY_SQL),
    (q.failure_incidents, q.FAILURE_INCIDENTS_SQL),
    (q.key_sessions, q.KEY_SESSIONS_SQL),
    (q.payment_event_trace, q.PAYMENT_EVENT_TRACE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, fn, sql, which):
    root = f"{data_dir}/{which}"
    assert_same(fn(spark, root), duck(root), sql)
