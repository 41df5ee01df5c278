"""Consumer-group positions over the topic log: lag, delays, restart positions and commit audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions import truncate_ms
from tidepool.operators.ordered import OFFSET_BUCKET, bucket_of, previous_in_order
from tidepool.session import new_run_dir
from tidepool.sources.sinks import stored

PARTITION_KEY = ["topic", "partition"]


def group_positions(commits: DataFrame) -> DataFrame:
    """(group_id, topic, partition, position): the offset of each group's latest commit per
    partition, by committed_at then the greater offset."""
    return commits.groupBy("group_id", *PARTITION_KEY).agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("position")
    )


def partition_bounds(records: DataFrame) -> DataFrame:
    """(topic, partition, first, last): smallest and largest retained offsets."""
    return records.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("first"), F.max("offset").alias("last")
    )


def consumer_lag(records: DataFrame, commits: DataFrame, width: int = OFFSET_BUCKET) -> DataFrame:
    """Per (group, topic, partition) with a commit: position, log end and the number of distinct
    offsets at or after the position.

    Distinct offsets are summarised per offset bucket; whole buckets after the position's bucket
    are summed from that summary and only the position's own bucket is counted offset by offset,
    so no partition's offsets meet in one task.
    """
    positions = group_positions(commits)
    offsets = records.select(*PARTITION_KEY, "offset").distinct().withColumn(
        "_b", bucket_of("offset", width)
    )
    hist = offsets.groupBy(*PARTITION_KEY, "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.max("offset").alias("_hi")
    )
    pos = positions.withColumn("_pb", bucket_of("position", width))
    later = (
        pos.join(hist, PARTITION_KEY)
        .where(F.col("_b") > F.col("_pb"))
        .groupBy("group_id", *PARTITION_KEY)
        .agg(F.sum("_n").alias("_later"))
    )
    same = (
        pos.join(offsets.withColumnRenamed("_b", "_pb"), [*PARTITION_KEY, "_pb"])
        .where(F.col("offset") >= F.col("position"))
        .groupBy("group_id", *PARTITION_KEY)
        .agg(F.count(F.lit(1)).alias("_same"))
    )
    log_end = hist.groupBy(*PARTITION_KEY).agg((F.max("_hi") + F.lit(1)).alias("log_end"))
    keys = ["group_id", *PARTITION_KEY]
    return (
        positions.join(log_end, PARTITION_KEY, "left")
        .join(later, keys, "left")
        .join(same, keys, "left")
        .select(
            *keys,
            "position",
            "log_end",
            (F.coalesce("_later", F.lit(0)) + F.coalesce("_same", F.lit(0))).cast("bigint").alias("lag"),
        )
    )


def resume_offsets(records: DataFrame, commits: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Start offset and reason for every consumer group on every partition with records, under
    the latest-offset reset policy: a committed position inside [first, last + 1] is kept,
    anything else starts after the last record.

    The row set is by definition every group paired with every partition, so the two distinct
    lists (groups from the commits, partitions from the log) are crossed; both are small
    dimension lists and the output is exactly their product. `groups` (column group_id) replaces
    the first list, for groups that may not have committed yet.
    """
    groups = commits.select("group_id").distinct() if groups is None else groups
    bounds = partition_bounds(records)
    grid = groups.crossJoin(bounds)
    pos = group_positions(commits)
    joined = grid.join(pos, ["group_id", *PARTITION_KEY], "left")
    in_range = (F.col("position") >= F.col("first")) & (F.col("position") <= F.col("last") + F.lit(1))
    return joined.select(
        "group_id",
        *PARTITION_KEY,
        F.when(in_range, F.col("position")).otherwise(F.col("last") + F.lit(1)).alias("start_offset"),
        F.when(F.col("position").isNull(), F.lit("no_commit"))
        .when(in_range, F.lit("committed"))
        .otherwise(F.lit("out_of_range"))
        .alias("reason"),
    )


def commit_anomalies(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Distinct commits beyond the log end, below its start, or behind the group's previous
    commit on the partition (ordered by committed_at, then offset)."""
    distinct = commits.select("group_id", *PARTITION_KEY, "committed_at", "committed_offset").distinct()
    ordered = previous_in_order(
        distinct,
        ["group_id", *PARTITION_KEY],
        ["committed_at", "committed_offset"],
        "committed_offset",
        "prev_offset",
        truncate_ms(F.unix_millis("committed_at"), 3_600_000),
    )
    flagged = ordered.join(partition_bounds(records), PARTITION_KEY, "left").withColumn(
        "reason",
        F.when(F.col("committed_offset") > F.col("last") + F.lit(1), F.lit("beyond_end"))
        .when(F.col("committed_offset") < F.col("first"), F.lit("below_start"))
        .when(F.col("committed_offset") < F.col("prev_offset"), F.lit("backwards")),
    )
    return flagged.where(F.col("reason").isNotNull()).select(
        "group_id", *PARTITION_KEY, "committed_at", "committed_offset", "reason"
    )


def records_to_resume(records: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Records each partition still has to deliver to `group_id` from its committed position.
    Partitions without a commit, or whose position is outside [first, last + 1], reset to the
    latest offset and deliver nothing."""
    pos = group_positions(commits.where(F.col("group_id") == F.lit(group_id)))
    valid = (
        pos.join(partition_bounds(records), PARTITION_KEY)
        .where((F.col("position") >= F.col("first")) & (F.col("position") <= F.col("last") + F.lit(1)))
        .select(*PARTITION_KEY, "position")
    )
    return (
        records.join(valid, PARTITION_KEY)
        .where(F.col("offset") >= F.col("position"))
        .select("topic", "partition", "offset", "timestamp", "key", "value")
    )


def _first_beyond(at, position, since, offset):
    """Index of the first commit at or after `since` whose position lies beyond `offset`, for numpy
    arrays of commits in time order; their number if there is none.

    Runs of commits that don't reach the offset are skipped by their greatest position, first the
    long runs, then ever shorter ones, so a record takes as many steps as that number has digits.
    """
    import numpy as np

    tops = [position]
    while 2 ** len(tops) <= len(position):
        half = 2 ** (len(tops) - 1)
        tops.append(np.maximum(tops[-1][:-half], tops[-1][half:]))
    index = np.searchsorted(at, since)
    for power in reversed(range(len(tops))):
        top = tops[power]
        short = (index < len(top)) & (top[np.minimum(index, len(top) - 1)] <= offset)
        index = index + short * 2**power
    return index


def _delays_of_bucket(records, commits):
    """Rows of `_delays` for the Arrow tables of one offset bucket's records and commits."""
    import numpy as np
    import pyarrow as pa

    column = lambda table, name: table[name].to_numpy()
    offset, kept = np.unique(column(records, "offset"), return_index=True)
    since = column(records, "at")[kept]
    found = [(None, [None], [len(offset)])]
    groups = commits["group_id"].to_numpy()
    for group in set(groups):
        own = groups == group
        at, position = column(commits, "at")[own], column(commits, "committed_offset")[own]
        order = np.argsort(at)
        at, position = at[order], position[order]
        index = _first_beyond(at, position, since, offset)
        done = index < len(at)
        found.append((group, *np.unique((at[index[done]] - since[done]) // 1000, return_counts=True)))
    parts = [
        pa.table({
            "group_id": pa.array([group] * len(n), pa.string()), "topic": pa.array([records["topic"][0].as_py()] * len(n), pa.string()),
            "partition": pa.array([records["partition"][0].as_py()] * len(n), pa.int32()),
            "delay": pa.array(delay, pa.int64()), "n": pa.array(n, pa.int64()),
        })
        for group, delay, n in found
    ]
    return pa.concat_tables(parts)


def useful_commits(rows: DataFrame, commits: DataFrame) -> DataFrame:
    """(group_id, topic, partition, reached, committed_offset, at): for every offset `bucket` of `rows`,
    as `reached`, the commits that can matter to it: from its first record's time up to the first commit
    that covers all of it after its last record's time."""
    keys, bucket = ["group_id", *PARTITION_KEY], [*PARTITION_KEY, "reached"]
    spans = rows.groupBy(*PARTITION_KEY, F.col("bucket").alias("reached")).agg(
        F.min("offset").alias("low"), F.max("offset").alias("high"), F.min("at").alias("first_at"), F.max("at").alias("last_at")
    )
    made = commits.select(*keys, "committed_offset", F.unix_micros("committed_at").alias("at")).distinct()
    near = made.join(spans, PARTITION_KEY).where("committed_offset > low and at >= first_at")
    enough = near.where("committed_offset > high and at >= last_at").groupBy("group_id", *bucket).agg(F.min("at").alias("enough"))
    return near.join(enough, ["group_id", *bucket], "left").where("enough is null or at <= enough").select(
        "group_id", *bucket, "committed_offset", "at"
    )


def _delays(records: DataFrame, commits: DataFrame, width: int = OFFSET_BUCKET) -> DataFrame:
    """(group_id, topic, partition, delay, n): how many records of an offset bucket waited `delay` ms
    for the earliest commit, not before their own time, of a position beyond them. A row without a
    delay gives the number of distinct records in a bucket."""
    rows = records.select(*PARTITION_KEY, "offset", F.unix_micros("timestamp").alias("at"), bucket_of("offset", width).alias("bucket"))
    useful = useful_commits(rows, commits).groupBy(*PARTITION_KEY, "reached")
    return rows.groupBy(*PARTITION_KEY, "bucket").cogroup(useful).applyInArrow(
        _delays_of_bucket, "group_id string, topic string, partition int, delay long, n long"
    )


def processing_delay(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and partition: its `records`, those still `pending`, and the median and longest
    time in ms from a record to the commit that covers it. Commits beyond the log's end are ignored.

    The median is the smallest delay that at least half of the finished records don't exceed. It is
    found exactly from counts per delay: first its second, then its millisecond. These counts are
    written to the session's work folder, since they are read several times.
    """
    keys = ["group_id", *PARTITION_KEY]
    valid = commits.join(partition_bounds(records), PARTITION_KEY).where(F.col("committed_offset") <= F.col("last") + 1)
    delays = stored(_delays(records, valid), new_run_dir(records.sparkSession, "delays"))
    sizes = delays.where("delay is null").groupBy(*PARTITION_KEY).agg(F.sum("n").alias("records"))
    done = delays.where("delay is not null").withColumn("second", truncate_ms("delay", 1000))
    finished = done.groupBy(*keys).agg(F.sum("n").alias("done"), F.max("delay").alias("max_ms"))
    half = F.col("done") / 2
    upto = lambda order: F.sum("n").over(Window.partitionBy(*keys).orderBy(order))
    middle = (
        done.groupBy(*keys, "second").agg(F.sum("n").alias("n")).withColumn("upto", upto("second"))
        .join(finished, keys).where((F.col("upto") >= half) & (F.col("upto") - F.col("n") < half))
        .select(*keys, "second", (half - F.col("upto") + F.col("n")).alias("left"))
    )
    median = (
        done.join(middle, [*keys, "second"]).groupBy(*keys, "delay", "left").agg(F.sum("n").alias("n"))
        .withColumn("upto", upto("delay")).where("upto >= left").groupBy(*keys).agg(F.min("delay").alias("median_ms"))
    )
    return valid.select(*keys).distinct().join(sizes, PARTITION_KEY).join(finished, keys, "left").join(median, keys, "left").select(
        *keys, "records", (F.col("records") - F.coalesce("done", F.lit(0))).alias("pending"), "median_ms", "max_ms"
    )
