import pytest

from tests.oracle import assert_same, duck
from tidepool.plans import consumer_groups as q

CASES = [
    (q.consumer_lag, q.CONSUMER_LAG_SQL),
    (q.resume_offsets, q.RESUME_OFFSETS_SQL),
    (q.commit_anomalies, q.COMMIT_ANOMALIES_SQL),
    (q.topic_resume_after_stop, q.TOPIC_RESUME_AFTER_STOP_SQL),
    (q.processing_delay, q.PROCESSING_DELAY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, fn, sql, which):
    root = f"{data_dir}/{which}"
    assert_same(fn(spark, root), duck(root), sql)


def test_resume_commits_after_write(spark, sf001, tmp_path):
    out = q.resume_and_commit(spark, sf001, str(tmp_path / "out"), str(tmp_path / "commits"))
    commits = spark.read.parquet(str(tmp_path / "commits"))
    ends = {(r.topic, r.partition): r.committed_offset for r in commits.collect()}
    last = out.groupBy("topic", "partition").max("offset").collect()
    assert ends == {(r[0], r[1]): r[2] + 1 for r in last}
