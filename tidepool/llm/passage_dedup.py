"""Removes passages of words that already occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import hashing
from tidepool.llm.rows import KEY, document_rows, text_rows

# Cells in each of the two rows of the count-min sketch; the merged sketch has one bit a cell.
CELLS = 1 << 28
_GROUP = 22  # touched cells are sent and merged in groups of 2**22
# Windows a task gathers before it sends what it has: for the sketch, and with their places.
_SKETCHED, _PLACED = 2_000_000, 700_000
_SLOT = np.dtype(
    [("h", "<u8"), ("g", "<u4"), ("start", "<u4"), ("id", "<i8"), ("text_key", "<i8"), ("bucket", "<i4")]
)
_SENT = pa.schema([("bucket", pa.int32()), ("id", pa.int64()), ("text_key", pa.int64()), ("data", pa.binary())])


def _windows(batch: pa.RecordBatch, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Chunk by chunk: hashes of all windows inside one document, their row, start, and the word hashes."""
    texts = [t.encode() for t in batch.column("text").to_pylist()]
    for begin, end in hashing.chunks(texts):
        data = np.frombuffer(b"\n".join(texts[begin:end]), dtype=np.uint8)
        starts, ends = hashing.word_spans(data)
        words = hashing.word_hashes(data, starts, ends)
        limits = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts[begin:end])]))
        row = np.repeat(np.arange(end - begin), np.diff(limits))
        at = np.flatnonzero(row[: len(row) - window + 1] == row[window - 1 :]) if len(row) >= window else row[:0]
        yield hashing.windows(words, window)[at], row[at] + begin, at - limits[row[at]], words, at


def _cells(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes >> np.uint64(36), hashes & np.uint64(CELLS - 1)


def _gaps(cells: np.ndarray) -> bytes:
    """Sorted numbers as the gaps between them, one byte each; 255 means that the gap goes on."""
    gaps = np.diff(cells, prepend=0)
    data = np.full(len(cells) + int((gaps // 255).sum()), 255, dtype=np.uint8)
    data[np.cumsum(gaps // 255 + 1) - 1] = gaps % 255
    return data.tobytes()


def _from_gaps(data: bytes) -> np.ndarray:
    gaps = np.frombuffer(data, dtype=np.uint8)
    return np.cumsum(gaps, dtype=np.int64)[gaps != 255]


def _repeat_sketch(texts: DataFrame, window: int) -> np.ndarray:
    """The merged count-min sketch, as one bit per cell: do at least two windows fall into it?

    Every task counts its windows in a sketch of its own and sends the cells it touched, once
    or, if it counted more than one window there, twice. The sums of all tasks never
    underestimate, so a window that repeats anywhere has its bit set in both rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[np.ndarray] = []

        def sketch() -> Iterator[pa.RecordBatch]:
            for row, cells in enumerate(map(np.sort, _cells(np.concatenate(pending)))):
                kept = np.ones(len(cells), dtype=bool)
                kept[2:] = cells[2:] != cells[:-2]
                cells = cells[kept].astype(np.int64)
                edges = np.searchsorted(cells, np.arange(0, CELLS + 1, 1 << _GROUP))
                filled = np.flatnonzero(np.diff(edges))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(filled + row * (CELLS >> _GROUP), pa.int32()),
                        pa.array([_gaps(cells[edges[i] : edges[i + 1]] - (i << _GROUP)) for i in filled], pa.binary()),
                    ],
                    names=["part", "gaps"],
                )
            pending.clear()

        for batch in hashing.slices(batches):
            for hashes, *_ in _windows(batch, window):
                pending.append(hashes)
                if sum(map(len, pending)) >= _SKETCHED:
                    yield from sketch()
        if pending:
            yield from sketch()

    def merge(part: pa.Table) -> pa.Table:
        counts = np.zeros(1 << _GROUP, dtype=np.uint8)
        for gaps in part.column("gaps"):
            cells, times = np.unique(_from_gaps(gaps.as_py()), return_counts=True)
            counts[cells] = np.minimum(counts[cells] + times, 2)
        repeated = counts > 1
        return pa.table({"part": [part.column("part")[0].as_py()], "bits": [np.packbits(repeated).tobytes()]},
                        schema=pa.schema([("part", pa.int32()), ("bits", pa.binary())]))

    merged = texts.select("text").mapInArrow(count, "part int, gaps binary").groupBy("part").applyInArrow(
        merge, "part int, bits binary"
    )
    size = 1 << (_GROUP - 3)
    bits = np.zeros(2 * CELLS // 8, dtype=np.uint8)
    for row in merged.toLocalIterator():
        bits[row.part * size : (row.part + 1) * size] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits.reshape(2, -1)


def _maybe_repeated(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    found = np.ones(len(hashes), dtype=bool)
    for row, cell in zip(bits, _cells(hashes)):
        found &= (row[cell >> np.uint64(3)] >> (np.uint8(7) - (cell & np.uint64(7)).astype(np.uint8))) & 1 == 1
    return found


def _later(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split windows into the first of every word sequence and those that start after it."""
    slots = slots[np.lexsort((slots["start"], slots["id"], slots["g"], slots["h"]))]
    new = np.ones(len(slots), dtype=bool)
    new[1:] = (slots["h"][1:] != slots["h"][:-1]) | (slots["g"][1:] != slots["g"][:-1])
    first = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
    later = (slots["id"] != first["id"]) | (slots["start"] != first["start"])
    return slots[~later], slots[later]


def _by_document(slots: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per document with the starts of its windows that occur earlier."""
    slots = slots[np.lexsort((slots["text_key"], slots["id"]))]
    new = np.ones(len(slots), dtype=bool)
    new[1:] = (slots["id"][1:] != slots["id"][:-1]) | (slots["text_key"][1:] != slots["text_key"][:-1])
    edges = np.append(np.flatnonzero(new), len(slots))
    heads = slots[edges[:-1]]
    starts = slots["start"].astype("<u4")
    return pa.RecordBatch.from_arrays(
        [
            pa.array((heads["text_key"] % buckets).astype(np.int32)), pa.array(heads["id"]), pa.array(heads["text_key"]),
            pa.array([starts[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary()),
        ],
        schema=_SENT,
    )


def _by_bucket(slots: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with its windows, field after field in document order, which compresses well."""
    slots = slots[np.lexsort((slots["start"], slots["id"], slots["bucket"]))]
    edges = np.append(np.flatnonzero(np.diff(slots["bucket"], prepend=-1)), len(slots))
    heads = slots["start"][edges[:-1]]
    slots["start"] = np.diff(slots["start"], prepend=np.uint32(0))  # small numbers inside a document
    slots["start"][edges[:-1]] = heads
    parts = [slots[a:b] for a, b in zip(edges[:-1], edges[1:])]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([part["bucket"][0] for part in parts], pa.int32()),
            pa.nulls(len(parts), pa.int64()), pa.nulls(len(parts), pa.int64()),
            pa.array([b"".join(part[name].tobytes() for name in _SLOT.names) for part in parts], pa.binary()),
        ],
        schema=_SENT,
    )


def _from_bucket(data: bytes) -> np.ndarray:
    slots, offset = np.zeros(len(data) // _SLOT.itemsize, dtype=_SLOT), 0
    for name in _SLOT.names:
        slots[name] = np.frombuffer(data, dtype=_SLOT[name], count=len(slots), offset=offset)
        offset += len(slots) * _SLOT[name].itemsize
    slots["start"] = np.cumsum(slots["start"], dtype=np.uint32)
    return slots


def _repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """`id`, `text_key` and `data`, the starts of windows whose words also start earlier.

    Only windows that the sketch takes for repeated are grouped, by 96-bit hashes. A task first
    settles those it can by itself and sends the earliest of each sequence, so a passage that
    most documents share arrives once per task. Buckets follow a hash taken from inside the
    window, which neighbouring windows mostly share, and their number grows with the corpus.
    """
    bits = texts.sparkSession.sparkContext.broadcast(_repeat_sketch(texts, window))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, inner = 16 + size // 8_000_000, max(window // 2, 1)

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[np.ndarray] = []

        def settle() -> Iterator[pa.RecordBatch]:
            first, later = _later(np.concatenate(pending))
            pending.clear()
            if len(later):
                yield _by_document(later, buckets)
            if len(first):
                yield _by_bucket(first)

        for batch in hashing.slices(batches):
            ids, keys = np.array(batch.column("id")), np.array(batch.column("text_key"))
            for hashes, row, start, words, at in _windows(batch, window):
                kept = np.flatnonzero(_maybe_repeated(hashes, bits.value))
                slots = np.zeros(len(kept), dtype=_SLOT)
                slots["h"], slots["start"] = hashes[kept], start[kept]
                slots["g"] = hashing.windows(hashing.mix(words), window)[at[kept]] >> np.uint64(32)
                slots["id"], slots["text_key"] = ids[row[kept]], keys[row[kept]]
                inside = hashing.sliding_min(hashing.windows(words, inner), window - inner + 1)
                slots["bucket"] = hashing.mix(inside[at[kept]]) % np.uint64(buckets)
                pending.append(slots)
                if sum(map(len, pending)) >= _PLACED:
                    yield from settle()
        if pending:
            yield from settle()

    def resolve(bucket: pa.Table) -> pa.Table:
        sent = bucket.filter(pc.is_null(bucket.column("text_key"))).column("data").to_pylist()
        done = bucket.filter(pc.is_valid(bucket.column("text_key")))
        if sent:
            _, later = _later(np.concatenate([_from_bucket(data) for data in sent]))
            if len(later):
                done = pa.concat_tables([done.cast(_SENT), pa.Table.from_batches([_by_document(later, buckets)])])
        return done.select(["id", "text_key", "data"])

    return texts.mapInArrow(propose, "bucket int, id long, text_key long, data binary").groupBy("bucket").applyInArrow(
        resolve, "id long, text_key long, data binary"
    )


def drop_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a run of `window` words that also starts earlier in the corpus.

    Earlier means in a document of smaller id, or before it in the same document; runs are
    judged on the input, not on what is left of it. Returns `document`, `n_words`, `n_removed`
    and `kept_text`, the remaining words joined by one space. Null, empty and blank texts have
    no words. Repeated rows start at the same place, so neither removes the other; a null id
    comes before all others.
    """
    found = _repeated_windows(text_rows(documents), window).groupBy(*KEY).agg(F.collect_list("data").alias("starts"))
    rows = document_rows(documents).join(found, KEY, "left").select("document", "starts")
    text_at = documents.columns.index("text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches):
            counts, removed, kept = [], [], []
            texts = pc.struct_field(batch.column("document"), [text_at])
            for text, starts in zip(texts, batch.column("starts")):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if starts.is_valid:
                    at = np.frombuffer(b"".join(starts.as_py()), dtype="<u4").astype(np.int64)
                    depth = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
                    stay = np.cumsum(depth[: len(words)]) == 0
                    words = list(compress(words, stay.tolist()))
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())],
                names=["document", "n_words", "n_removed", "kept_text"],
            )

    schema = rows.select(
        "document", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"),
        F.lit("").alias("kept_text"),
    ).schema
    return rows.mapInArrow(remove, schema)
