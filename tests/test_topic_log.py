import pytest

from tests.oracle import assert_same, duck
from tidepool.plans import topic_log as q

CASES = [
    (q.topic_source, q.TOPIC_SOURCE_SQL),
    (q.message_key_value, q.MESSAGE_KEY_VALUE_SQL),
    (q.micro_batch_assign, q.MICRO_BATCH_ASSIGN_SQL),
    (q.tokenize_words, q.TOKENIZE_WORDS_SQL),
    (q.batch_word_count, q.BATCH_WORD_COUNT_SQL),
    (q.batch_error_count, q.BATCH_ERROR_COUNT_SQL),
    (q.batch_offset_ranges, q.BATCH_OFFSET_RANGES_SQL),
    (q.batch_preview, q.BATCH_PREVIEW_SQL),
    (q.batch_slice, q.BATCH_SLICE_SQL),
    (q.failed_batch_replay, q.FAILED_BATCH_REPLAY_SQL),
    (q.failed_batch_sample, q.FAILED_BATCH_SAMPLE_SQL),
    (q.guarded_save, q.GUARDED_SAVE_SQL),
    (q.dead_letter_sink, q.DEAD_LETTER_SINK_SQL),
    (q.batch_audit_log, q.BATCH_AUDIT_LOG_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, fn, sql, which):
    root = f"{data_dir}/{which}"
    assert_same(fn(spark, root), duck(root), sql)
