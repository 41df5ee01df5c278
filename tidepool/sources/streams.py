"""Live streams: subscribed topics and arriving lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.schemas import TOPIC_RECORDS


def topic_stream(
    spark: SparkSession, topics: list[str], fmt: str = "kafka", options: dict[str, str] | None = None
) -> DataFrame:
    """Records of the subscribed topics from the earliest offset, as columns of `topic_records`.

    `options` go to the reader: the brokers (`kafka.bootstrap.servers`) for `kafka`, which needs
    Spark's Kafka connector, or the `path` of a folder of records for a file format.
    """
    reader = spark.readStream.format(fmt)
    if fmt != "kafka":
        return reader.schema(TOPIC_RECORDS).options(**(options or {})).load().where(F.col("topic").isin(topics))
    settings = {"startingOffsets": "earliest", "subscribe": ",".join(topics), **(options or {})}
    return reader.options(**settings).load().withColumnRenamed("timestampType", "timestamp_type").select(
        *TOPIC_RECORDS.names
    )


def line_stream(spark: SparkSession, fmt: str = "text", options: dict[str, str] | None = None) -> DataFrame:
    """Arriving lines as (`line`, `received_at`), split at \\n only.

    `text` reads the files that appear in the folder `path`, whose lines arrive when their file
    was last written; `socket` reads from `host` and `port`.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "socket":
        lines, arrival = reader.options(includeTimestamp="true", **(options or {})).load(), F.col("timestamp")
    else:
        lines = reader.options(**{"lineSep": "\n", **(options or {})}).load()
        arrival = F.col("_metadata.file_modification_time")
    return lines.select(F.col("value").alias("line"), arrival.alias("received_at"))


def log_folder_stream(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """Lines of the text files that appear in the folders `hour=yyyy-MM-dd-HH` (UTC) of `path`, as
    (`hour`, `line`). A line ends at LF, CR or CR LF."""
    lines = spark.readStream.schema("value string, hour string").options(**(options or {})).text(path)
    hour = F.to_timestamp(F.concat("hour", F.lit("+0000")), "yyyy-MM-dd-HHZ")
    return lines.select(hour.alias("hour"), F.col("value").alias("line"))
