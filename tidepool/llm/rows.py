"""Shared handling of document rows: identity, carried columns and tables between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import new_run_dir

NULL_ID = -(2**63)
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["id", "text_key"]


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def document_rows(documents: DataFrame) -> DataFrame:
    """The input row as `document`, with the key (`id`, `text_key`).

    Rows of equal id and text share a key, so whatever is worked out per key holds for each
    of them and a join on the key never multiplies rows. A null id sorts before all others.
    """
    return documents.select(
        F.struct(*[F.col(quoted(c)) for c in documents.columns]).alias("document"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("id"),
        F.xxhash64("text").alias("text_key"),
    )


def text_rows(documents: DataFrame) -> DataFrame:
    """Only `id`, `text_key` and `text` (null as empty), for passes that return no other column."""
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("id"),
        F.xxhash64("text").alias("text_key"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def bind(value: Column, use) -> Column:
    """`use(value)` with the value computed once per row, also where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def saved(spark: SparkSession, table: DataFrame, label: str) -> DataFrame:
    """The table written to the shared work folder and read back: what follows never redoes it."""
    path = new_run_dir(spark, label)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
