"""Jobs over consumer-group commits (`consumer_commits`) and the retained log: lag, restart
positions, commit anomalies and the records to deliver after a restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import consumers as cg
from tidepool.session import new_run_dir
from tidepool.sources import read_table

# Consumer group restarted by the resume job.
RESUME_GROUP = "wordcount-main"


def _both(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "topic_records"), read_table(spark, root, "consumer_commits")


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per group and partition with a commit: position, log end and records still to read."""
    return cg.consumer_lag(*_both(spark, root))


_POSITIONS = (
    "pos AS (SELECT group_id, topic, \"partition\", arg_max(committed_offset, (committed_at, committed_offset)) AS position "
    "FROM consumer_commits GROUP BY ALL), "
    "b AS (SELECT topic, \"partition\", min(\"offset\") AS first, max(\"offset\") AS last FROM topic_records GROUP BY ALL)"
)

CONSUMER_LAG_SQL = (
    f"WITH {_POSITIONS}, d AS (SELECT DISTINCT topic, \"partition\", \"offset\" FROM topic_records) "
    "SELECT p.group_id, p.topic, p.\"partition\", p.position, b.last + 1 AS log_end, "
    "(SELECT count(*) FROM d WHERE d.topic = p.topic AND d.\"partition\" = p.\"partition\" AND d.\"offset\" >= p.position) AS lag "
    "FROM pos p LEFT JOIN b USING (topic, \"partition\")"
)


def resume_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Where every group starts on every partition with records, latest-offset reset policy."""
    return cg.resume_offsets(*_both(spark, root))


RESUME_OFFSETS_SQL = (
    f"WITH {_POSITIONS}, g AS (SELECT DISTINCT group_id FROM consumer_commits) "
    "SELECT g.group_id, b.topic, b.\"partition\", "
    "CASE WHEN p.position BETWEEN b.first AND b.last + 1 THEN p.position ELSE b.last + 1 END AS start_offset, "
    "CASE WHEN p.position IS NULL THEN 'no_commit' WHEN p.position BETWEEN b.first AND b.last + 1 THEN 'committed' "
    "ELSE 'out_of_range' END AS reason "
    "FROM g CROSS JOIN b LEFT JOIN pos p ON p.group_id = g.group_id AND p.topic = b.topic AND p.\"partition\" = b.\"partition\""
)


def commit_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Commits beyond the log end, below its start, or moving a group backwards."""
    return cg.commit_anomalies(*_both(spark, root))


COMMIT_ANOMALIES_SQL = (
    f"WITH {_POSITIONS}, c AS (SELECT DISTINCT group_id, topic, \"partition\", committed_at, committed_offset FROM consumer_commits), "
    "o AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, \"partition\" ORDER BY committed_at, committed_offset) AS prev FROM c) "
    "SELECT group_id, topic, \"partition\", committed_at, committed_offset, reason FROM ("
    "SELECT o.*, CASE WHEN committed_offset > b.last + 1 THEN 'beyond_end' WHEN committed_offset < b.first THEN 'below_start' "
    "WHEN committed_offset < prev THEN 'backwards' END AS reason FROM o LEFT JOIN b USING (topic, \"partition\")) "
    "WHERE reason IS NOT NULL"
)


def topic_resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Records each partition still has to deliver to the restarted group; its new positions are
    committed once they are written."""
    return resume_and_commit(spark, root, new_run_dir(spark, "resumed"), new_run_dir(spark, "commits"))


TOPIC_RESUME_AFTER_STOP_SQL = (
    f"WITH {_POSITIONS} SELECT r.topic, r.\"partition\", r.\"offset\", r.\"timestamp\", r.key, r.value "
    "FROM topic_records r JOIN pos p ON p.topic = r.topic AND p.\"partition\" = r.\"partition\" AND p.group_id = 'wordcount-main' "
    "JOIN b ON b.topic = r.topic AND b.\"partition\" = r.\"partition\" "
    "WHERE p.position BETWEEN b.first AND b.last + 1 AND r.\"offset\" >= p.position"
)


def resume_and_commit(
    spark: SparkSession, root: str, out_dir: str, commits_dir: str, group_id: str = RESUME_GROUP
) -> DataFrame:
    """Restart job: write the records to deliver, then, only after that write succeeded, append
    the group's new positions as commits: the last delivered offset + 1, or where a partition
    starts that delivered nothing. A partition reset to the latest offset thus has a position,
    and what arrives later is delivered by the next run. A failure before the commit leaves the
    old positions, so a rerun delivers the same records again."""
    records, commits = _both(spark, root)
    pending = cg.records_to_resume(records, commits, group_id)
    pending.write.mode("overwrite").parquet(out_dir)
    written = spark.read.schema(pending.schema).parquet(out_dir)
    delivered = written.groupBy("topic", "partition").agg((F.max("offset") + F.lit(1)).alias("next"))
    group = spark.range(1).select(F.lit(group_id).alias("group_id"))
    starts = cg.resume_offsets(records, commits.where(F.col("group_id") == group_id), group)
    new_commits = starts.join(delivered, ["topic", "partition"], "left").select(
        "group_id",
        "topic",
        "partition",
        F.coalesce("next", "start_offset").alias("committed_offset"),
        F.current_timestamp().alias("committed_at"),
        F.lit(None).cast("string").alias("metadata"),
    )
    new_commits.write.mode("append").parquet(commits_dir)
    return written


def processing_delay(spark: SparkSession, root: str) -> DataFrame:
    """How long records waited for each group's commit, and how many still wait, per partition."""
    return cg.processing_delay(*_both(spark, root))


PROCESSING_DELAY_SQL = (
    f"WITH {_POSITIONS}, d AS (SELECT DISTINCT topic, \"partition\", \"offset\", \"timestamp\" AS t FROM topic_records), "
    "c AS (SELECT DISTINCT k.group_id, topic, \"partition\", committed_offset, committed_at FROM consumer_commits k "
    "JOIN b USING (topic, \"partition\") WHERE committed_offset <= last + 1), "
    "w AS (SELECT group_id, topic, \"partition\", \"offset\", floor(epoch_us(min(committed_at) FILTER (WHERE committed_offset > \"offset\" "
    "AND committed_at >= t) - any_value(t)) / 1000)::BIGINT AS delay FROM d JOIN c USING (topic, \"partition\") GROUP BY ALL) "
    "SELECT group_id, topic, \"partition\", count(*) AS records, count(*) FILTER (WHERE delay IS NULL) AS pending, "
    "quantile_disc(delay, 0.5) AS median_ms, max(delay) AS max_ms FROM w GROUP BY ALL"
)
