import pytest

from tests.oracle import assert_same, duck
from tidepool.plans import line_stream as ls
from tidepool.plans import metric_registry as mr

CASES = [
    (mr.metric_register, mr.METRIC_REGISTER_SQL),
    (mr.metric_range, mr.METRIC_RANGE_SQL),
    (mr.metric_retention, mr.METRIC_RETENTION_SQL),
    (mr.metric_latest_per_name, mr.METRIC_LATEST_PER_NAME_SQL),
    (mr.metric_hourly_rollup, mr.METRIC_HOURLY_ROLLUP_SQL),
    (mr.error_counter_audit, mr.ERROR_COUNTER_AUDIT_SQL),
    (ls.origin_word_totals, ls.ORIGIN_WORD_TOTALS_SQL),
    (ls.line_batch_preview, ls.LINE_BATCH_PREVIEW_SQL),
    (ls.text_line_quarantine, ls.TEXT_LINE_QUARANTINE_SQL),
    (ls.topic_publish, ls.TOPIC_PUBLISH_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, fn, sql, which):
    root = f"{data_dir}/{which}"
    assert_same(fn(spark, root), duck(root), sql)
