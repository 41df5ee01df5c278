"""Marked stretches of text: running a finder over documents and writing its spans as text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.rows import quoted

Span = tuple[str, int, int]
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def find_spans(documents: DataFrame, make_finder: Callable[[], Callable[[list[str]], list[list[Span]]]]) -> DataFrame:
    """`document` and `spans`, an array of kind, start and end (exclusive) in code points.

    `make_finder` runs once per task and returns a function from texts to their spans. Null
    texts are read as empty.
    """
    text_at = documents.columns.index("text")
    rows = documents.select(F.struct(*[F.col(quoted(c)) for c in documents.columns]).alias("document"))
    schema = rows.withColumn("spans", F.array().cast("array<struct<kind:string,start:long,end:long>>")).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = make_finder()
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.column("document").slice(low, 500)
                found = find([text or "" for text in pc.struct_field(part, [text_at]).to_pylist()])
                spans = [[dict(zip(("kind", "start", "end"), span)) for span in spans] for spans in found]
                yield pa.RecordBatch.from_arrays([part, pa.array(spans, pa.list_(_SPAN))], names=["document", "spans"])

    return rows.mapInArrow(scan, schema)


def in_order(spans: list[Span], kinds: list[str]) -> list[Span]:
    """Sorted by start, then by the order of `kinds`."""
    return sorted(spans, key=lambda span: (span[1], kinds.index(span[0]), span[2]))


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(kinds))


def as_text(spans: Column) -> Column:
    """`kind:start:end` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
