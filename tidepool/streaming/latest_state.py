"""A keyed table of the latest message per key, merged from a topic stream.

The table holds one row per (topic, partition, key), dealt into buckets by a hash of all three. A
trigger reads and rewrites only the buckets its records fall into, each as a new version:
`<path>/bucket=<number>/version=<trigger>`. A replayed trigger starts from the versions before its
own and writes the same folders again, so a restart neither loses nor repeats anything.

A message without a value deletes its key. Its row stays as a tombstone with the message's offset;
otherwise an older message that arrives in a later trigger would bring the key back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.sources.files import list_folders, remove_folder

KEY = ["topic", "partition", "key"]
_STORED = "topic string, partition int, key binary, latest struct<offset: bigint, timestamp: timestamp, value: binary>"


def _latest(rows: DataFrame) -> DataFrame:
    """The row with the greatest offset of every key; one candidate per key and task is shuffled."""
    return rows.groupBy(*KEY).agg(F.max("latest").alias("latest"))


@dataclass
class LatestState:
    """The table at `path`. `buckets` is fixed when the table is new; some 100 MB each read well.

    Superseded versions that this object wrote are removed once another trigger has replaced the
    version after them; those of earlier runs stay until someone clears them.
    """

    path: str
    buckets: int = 64
    _written: set[tuple[int, int]] = field(default_factory=set)

    def _versions(self, spark: SparkSession) -> dict[int, list[int]]:
        """The versions of each bucket, oldest first."""
        found: dict[int, list[int]] = {}
        for folder in list_folders(spark, f"{self.path}/bucket=*/version=*"):
            bucket, version = map(int, re.search(r"bucket=(\d+)/version=(\d+)$", folder).groups())
            found.setdefault(bucket, []).append(version)
        return {bucket: sorted(versions) for bucket, versions in found.items()}

    def _folder(self, bucket: int, version: int) -> str:
        return f"{self.path}/bucket={bucket}/version={version}"

    def merge(self, records: DataFrame, version: int) -> None:
        """Merge records into the buckets they fall into, as `version`; null keys are left out."""
        spark = records.sparkSession
        incoming = _latest(
            records.where(F.col("key").isNotNull()).select(*KEY, F.struct("offset", "timestamp", "value").alias("latest"))
        ).withColumn("bucket", F.pmod(F.xxhash64(*KEY), F.lit(self.buckets)).cast("int")).persist()
        try:
            earlier = {
                bucket: [v for v in versions if v < version] for bucket, versions in self._versions(spark).items()
            }
            touched = [row.bucket for row in incoming.select("bucket").distinct().collect()]
            held = [self._folder(bucket, earlier[bucket][-1]) for bucket in touched if earlier.get(bucket)]
            rows = incoming.drop("bucket")
            if held:
                rows = _latest(rows.unionByName(spark.read.schema(_STORED).parquet(*held)))
            (
                rows.withColumns({
                    "bucket": F.pmod(F.xxhash64(*KEY), F.lit(self.buckets)).cast("int"), "version": F.lit(version)
                })
                .repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("bucket", "version").parquet(self.path)
            )
        finally:
            incoming.unpersist()
        self._written |= {(bucket, version) for bucket in touched}
        for bucket in touched:
            for old in earlier.get(bucket, [])[:-1]:
                if (bucket, old) in self._written:
                    remove_folder(spark, self._folder(bucket, old))
                    self._written.remove((bucket, old))

    def start(self, records: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Keep the table up to date with a stream of records; a checkpoint belongs to one table."""
        return (
            records.writeStream.foreachBatch(self.merge).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """The latest message of every key that is not deleted."""
        folders = [self._folder(bucket, versions[-1]) for bucket, versions in self._versions(spark).items()]
        rows = spark.read.schema(_STORED).parquet(*folders) if folders else spark.createDataFrame([], _STORED)
        return rows.where("latest.value is not null").select(*KEY, "latest.*")
