"""Writers: per-batch folders that a rerun replaces, and topic publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.files import list_folders, path_exists


def _with_markers(df: DataFrame, batch_col: str, batches: DataFrame | None) -> DataFrame:
    """Add a row with null values for each of the `batches`, by default those that have rows."""
    markers = (df if batches is None else batches).select(batch_col).distinct()
    for name, dtype in df.dtypes:
        if name != batch_col:
            markers = markers.withColumn(name, F.lit(None).cast(dtype))
    return df.unionByName(markers.select(*df.columns))


def write_batch_partitions(
    df: DataFrame,
    path: str,
    batch_col: str = "batch_ms",
    marker_col: str | None = None,
    fmt: str = "parquet",
    batches: DataFrame | None = None,
) -> None:
    """Write `df` partitioned by `batch_col`, replacing exactly the batches present.

    Dynamic partition overwrite leaves a batch's old folder alone when the new data has no row
    for it. With `marker_col`, one marker row (that column null) is written as well for each of
    `batches`, the batches of the input, so one whose rows were all filtered out still replaces
    its earlier output; readers
    drop rows whose marker column is null (see `read_batch_partitions`).
    """
    out = df if marker_col is None else _with_markers(df, batch_col, batches)
    # Rows of a batch come together in few files; adaptive execution splits large batches.
    (
        out.hint("rebalance", batch_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch_col)
        .format(fmt)
        .save(path)
    )


def read_batch_partitions(
    spark: SparkSession, path: str, marker_col: str | None = None, fmt: str = "parquet", schema=None
) -> DataFrame:
    """Read a table written by `write_batch_partitions`, dropping marker rows. With a `schema` a
    table without any batch reads as empty."""
    reader = spark.read.format(fmt)
    df = (reader if schema is None else reader.schema(schema)).load(path)
    if marker_col is not None:
        df = df.where(F.col(marker_col).isNotNull())
    return df


def publish(
    messages: DataFrame,
    fmt: str = "parquet",
    path: str | None = None,
    options: dict[str, str] | None = None,
    batch_col: str | None = None,
) -> None:
    """Publish (topic, key, value) rows.

    With `fmt="kafka"` the rows go to the brokers named in `options`
    (`kafka.bootstrap.servers`, ...); the producer waits for acknowledgement (`acks=all` unless
    overridden). Any other format writes a folder of the same columns, one sub-folder per batch
    when `batch_col` is given, so a rerun replaces that batch's messages.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("kafka.acks", "all")
        messages.select("topic", "key", "value").write.format("kafka").options(**opts).save()
        return
    if path is None:
        raise ValueError("a folder path is needed for a non-kafka sink")
    if batch_col is not None:
        write_batch_partitions(messages, path, batch_col, fmt=fmt)
    else:
        messages.write.mode("append").format(fmt).options(**opts).save(path)


def append_cells(cells: DataFrame, path: str) -> None:
    """Append cell versions to a stored cell table, partitioned by family. Nothing is deleted;
    older versions stay and scans resolve the current one."""
    (
        cells.select("row_key", "family", "qualifier", "value", "version")
        .write.mode("append")
        .partitionBy("family")
        .parquet(path)
    )


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """A stored cell table written by `append_cells` (or any Parquet folder of cells)."""
    schema = "row_key binary, qualifier string, value binary, version long, family string"
    return spark.read.schema(schema).parquet(path).select("row_key", "family", "qualifier", "value", "version")


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a result to its own table and return what was written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_apart(quarantined: DataFrame, passed: DataFrame, path: str) -> DataFrame:
    """Write the rows that a check sets aside to `<path>/quarantined` and the others, unchanged, to
    `<path>/passed`; returns the quarantined rows as written."""
    stored(passed, f"{path}/passed")
    return stored(quarantined, f"{path}/quarantined")


def write_version(
    df: DataFrame,
    path: str,
    version: int,
    batch_col: str = "batch_ms",
    marker_col: str | None = None,
    fmt: str = "parquet",
    batches: DataFrame | None = None,
) -> None:
    """Write the rows of the batches in `df` as version `version` of those batches.

    All rows go to the one folder `<path>/version=<version>`, which is overwritten as a whole, so
    rewriting a version (a replayed trigger) is idempotent and a write costs one folder however
    many batches it covers. Readers (`read_latest`) see, for each batch, only the rows of its
    highest version: a new version of a batch replaces the batch's earlier output. Marker rows
    record those of `batches` whose new version has no rows (see `write_batch_partitions`).
    """
    out = df if marker_col is None else _with_markers(df, batch_col, batches)
    out.write.mode("overwrite").format(fmt).save(f"{path}/version={version}")


def read_latest(
    spark: SparkSession,
    path: str,
    batch_col: str = "batch_ms",
    marker_col: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Rows of each batch's highest version in a table written by `write_version`."""
    rows = spark.read.format(fmt).load(path)
    # A single version replaces nothing, which spares its rows the shuffle.
    if len(list_folders(spark, f"{path}/version=*")) > 1:
        latest = rows.groupBy(batch_col).agg(F.max("version").alias("version"))
        rows = rows.join(latest, [batch_col, "version"], "left_semi")
    out = rows.drop("version")
    if marker_col is not None:
        out = out.where(F.col(marker_col).isNotNull())
    return out


def next_version(spark: SparkSession, path: str) -> int:
    """One more than the highest version written under `path` (0 for a new table)."""
    if not path_exists(spark, path):
        return 0
    top = spark.read.parquet(path).agg(F.max("version")).first()[0]
    return 0 if top is None else top + 1
