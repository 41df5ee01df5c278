"""Parquet tables under a root folder, read with their explicit schemas, as batches or streams.

A table called `name` is the file or folder `<root>/<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidepool.sources.files import is_folder
from tidepool.sources.schemas import BY_NAME


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table. Known tables use their declared schema, so the scan reads only
    the columns a plan needs and filters reach the Parquet reader."""
    reader = spark.read
    schema = BY_NAME.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table with its declared schema.

    A file source needs a directory, so a single-file table is streamed from its parent folder
    with a glob filter on the file name; a folder table is streamed directly.
    """
    schema = BY_NAME[name]
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
