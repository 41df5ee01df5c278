"""Cuts the wide-column table into key ranges of about equal size, for loading into a pre-split table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.cells import CELL_KEY, current_cells
from tidepool.sources.sinks import stored


def region_starts(cells: DataFrame, regions: int, work_dir: str) -> list[bytes]:
    """The smallest row key of each of at most `regions` key ranges.

    A row belongs to the range in which its first cell falls when all current cells are counted off
    in key order. So no range holds more than its equal share and the cells of one row. The count
    runs within slices of the key order and is carried over their edges; the slices are written
    to `work_dir` first, as their borders come from a sample and must not move between two reads.
    """
    slices = max(4 * regions, int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    per_row = cells.select(*CELL_KEY).distinct().groupBy("row_key").agg(F.count("*").alias("n"))
    rows = stored(per_row.repartitionByRange(slices, "row_key").withColumn("slice", F.spark_partition_id()), work_dir)
    sizes = rows.groupBy("slice").agg(F.sum("n").alias("size"))
    carried = sizes.select(
        "slice", (F.sum("size").over(Window.orderBy("slice")) - F.col("size")).alias("carried"),
        F.sum("size").over(Window.partitionBy()).alias("total"),
    )
    earlier = F.sum("n").over(Window.partitionBy("slice").orderBy("row_key")) - F.col("n")
    at = rows.withColumn("earlier", earlier).join(carried, "slice").select(
        "row_key", F.floor((F.col("earlier") + F.col("carried")) * regions / F.col("total")).alias("region")
    )
    return sorted(bytes(row.first) for row in at.groupBy("region").agg(F.min("row_key").alias("first")).collect())


def region_of(row_key: Column, starts: list[bytes]) -> Column:
    """The number, from 1, of the range that holds a row key."""
    return F.size(F.filter(F.array(*[F.lit(start) for start in starts]), lambda start: start <= row_key))


def export_regions(cells: DataFrame, path: str, regions: int = 16) -> DataFrame:
    """Write the current cells to `<path>/cells/region=<number>` and return what each region holds.

    Within a region, cells are sorted by row key, family and qualifier; a large region has several
    files, which follow each other in key order by name.
    """
    spark = cells.sparkSession
    starts = region_starts(cells, regions, f"{path}/rows")
    current = current_cells(cells).withColumn("region", region_of(F.col("row_key"), starts) if starts else F.lit(1))
    (
        current.repartitionByRange("region", "row_key").sortWithinPartitions("region", *CELL_KEY)
        .write.mode("overwrite").partitionBy("region").parquet(f"{path}/cells")
    )
    written = spark.read.schema(current.schema).parquet(f"{path}/cells")
    return written.groupBy("region", "row_key").agg(F.count("*").alias("n")).groupBy("region").agg(
        F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key"),
        F.count("*").alias("rows"), F.sum("n").alias("cells"),
    )
