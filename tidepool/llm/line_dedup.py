"""Removes lines that several documents share: boilerplate, menus, licence lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.rows import BLANKS, KEY, LOWER, UPPER, bind, document_rows, text_rows

LINE = ["line_hash", "line_check"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _ascii_lower(text: Column) -> Column:
    """A-Z in lower case and nothing else; texts of ASCII alone take the faster built-in."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def drop_shared_lines(documents: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Drop lines found in `min_documents` or more documents, except in the smallest id holding them.

    Lines are compared without blanks at both ends and with A-Z in lower case; shorter keys
    than `min_chars` always stay. Returns `document`, `n_lines`, `n_dropped` and `kept_text`.
    A null or empty text is one empty line. Repeated rows count as one document and lose the
    same lines; a null id counts as one document that comes first.

    Only line hashes of 96 bits are shuffled to count documents. They are reduced to one row per
    document first, so a line that most documents share is summed before its rows meet.
    """
    lines = (
        text_rows(documents)
        .select(*KEY, F.posexplode(_lines(F.col("text"))).alias("position", "line"))
        .withColumn("line", F.trim("line", F.lit(BLANKS)))
        .filter(F.length("line") >= min_chars)
        .withColumn("line", _ascii_lower(F.col("line")))
        .select(*KEY, "position", F.xxhash64("line").alias("line_hash"), F.hash("line").alias("line_check"))
    )
    shared = (
        lines.select(*LINE, "id")
        .distinct()
        .groupBy(*LINE)
        .agg(F.count("*").alias("n_documents"), F.min("id").alias("first_id"))
        .filter(F.col("n_documents") >= min_documents)
        .select(*LINE, "first_id")
    )
    dropped = (
        lines.join(shared, LINE)
        .filter(F.col("id") != F.col("first_id"))
        .groupBy(*KEY)
        .agg(F.collect_set("position").alias("dropped"))
    )
    text = F.col("document.text")
    remaining = bind(
        _lines(text),
        lambda lines: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped")),
                lambda position: F.get(lines, position),
            ),
            "\n",
        ),
    )
    return document_rows(documents).join(dropped, KEY, "left").select(
        "document",
        F.size(_lines(text)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce(text, F.lit(""))).otherwise(remaining).alias("kept_text"),
    )
