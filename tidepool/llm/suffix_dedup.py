"""Removes long byte strings that occur more than once in the corpus, found by sorting suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import hashing
from tidepool.llm.rows import KEY, document_rows, saved, text_rows

# A difference cover modulo 31: every residue is the difference of two members.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
_GRAM = 24  # bytes whose hash decides a suffix's bucket
_IDENTITY = ["anchor", "print"]
_SEGMENTS = "id long, text_key long, start long, n_suffixes long, anchor long, print long, anchor_at long"
_FOUND = pa.schema([("anchor", pa.int64()), ("print", pa.int64()), ("offsets", pa.binary())])


def _segments(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes that fall into one bucket: start, count, bucket, fingerprint, anchor position.

    The anchor of a suffix is the leftmost smallest gram hash in its first `length` bytes, so
    suffixes that agree on those bytes have the same anchor at the same distance.
    """
    sums = hashing.prefix_sums(hashing.byte_values(data))
    at = np.arange(len(data) - _GRAM + 1)
    grams = hashing.range_hash(sums, at, at + _GRAM)
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    anchors = (hashing.sliding_min(ranked, length - _GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    ends = np.append(starts[1:], len(anchors))
    prints = hashing.range_hash(sums, starts, ends - 1 + length)
    return starts, ends - starts, grams[anchors[starts]].view(np.int64), prints.view(np.int64), anchors[starts]


def _split(texts: DataFrame, length: int) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches):
            rows, columns = [], []
            for row, text in enumerate(batch.column("text")):
                data = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
                if len(data) >= length:
                    columns.append(_segments(data, length))
                    rows.append(np.full(len(columns[-1][0]), row))
            if rows:
                starts, counts, anchors, prints, at = map(np.concatenate, zip(*columns))
                taken = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(taken), batch.column("text_key").take(taken),
                     *map(pa.array, (starts, counts, anchors, prints, at - starts))],
                    names=[field.split()[0] for field in _SEGMENTS.split(", ")],
                )

    return texts.mapInArrow(split, _SEGMENTS)


def _refined(ranks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Ranks after sorting by the old ranks (24 bits) and then by `keys` (40 bits)."""
    return np.unique((ranks << 40) | keys, return_inverse=True)[1]


def _cover_ranks(packed: np.ndarray, used: np.ndarray, periods: int) -> np.ndarray:
    """For every position in the cover and in `used` texts, the rank of its next `periods` * PERIOD bytes."""
    at = np.flatnonzero(used)
    samples = at[np.isin(np.arange(PERIOD), COVER)[at % PERIOD]]
    slot = np.full(len(packed) + periods * PERIOD, len(samples) - 1)
    slot[samples] = np.arange(len(samples))
    names = np.zeros(len(samples), dtype=np.int64)
    for depth in _steps(0, PERIOD):
        names = _refined(names, packed[np.minimum(samples + depth, len(packed) - 1)])
    ranks, reach, step = np.zeros(len(samples), dtype=np.int64), 0, 1
    while True:
        if periods & step:
            ranks = _refined(ranks, names[slot[samples + reach * PERIOD]])
            reach += step
        if reach == periods:
            break
        names = _refined(names, names[slot[np.minimum(samples + step * PERIOD, len(slot) - 1)]])
        step *= 2
    by_position = np.zeros(len(packed), dtype=np.int64)
    by_position[samples] = ranks
    return by_position


def _steps(begin: int, end: int) -> list[int]:
    """Offsets at which five-byte keys cover the bytes from `begin` to `end`."""
    return [*range(begin, end - 5, 5), end - 5]


def repeated_suffixes(segments: list[bytes], buckets: np.ndarray, anchor_at: np.ndarray, length: int) -> list[np.ndarray]:
    """Starts in each segment whose first `length` bytes also start elsewhere in the same bucket.

    The suffixes of a block of buckets are sorted by bucket and distance to the anchor, then by
    their last and first bytes, five at a time; those alone in their place are done. Ties that
    last are resolved by the precomputed ranks of the next position in the difference cover.
    The texts are laid out with their anchors on multiples of the period, so suffixes that tie
    reach the cover after the same number of bytes. Memory follows the block, which may have
    up to 16 million bytes, not the length of the ties.
    """
    sizes = np.array([len(s) for s in segments])
    begins = np.zeros(len(segments), dtype=np.int64)
    layout, end = [], 0
    for i, segment in enumerate(segments):
        gap = -(end + int(anchor_at[i])) % PERIOD
        begins[i] = end + gap
        layout += [bytes(gap), segment]
        end += gap + len(segment)
    text = np.frombuffer(b"".join([*layout, bytes(8)]), dtype=np.uint8)
    packed = (np.ndarray(len(text) - 7, dtype=">u8", buffer=text, strides=(1,)).astype(np.uint64) >> np.uint64(24)).view(np.int64)
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(segments)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = begins[owner] + offset

    periods = (length - PERIOD) // PERIOD
    to_cover = np.array([min((c - r) % PERIOD for c in COVER) for r in range(PERIOD)])
    group = _refined(np.unique(buckets, return_inverse=True)[1][owner], anchor_at[owner] - offset)
    active = np.arange(len(start))
    for depth in [length - 5, *_steps(0, PERIOD), *_steps(periods * PERIOD, length)[:-1], None]:
        at = start[active]
        if depth is None:
            if not len(at):
                break
            change = np.zeros(len(packed) + 8, dtype=np.int64)
            tied_texts = np.unique(owner[active])
            change[begins[tied_texts]] += 1
            change[begins[tied_texts] + sizes[tied_texts]] -= 1
            used = np.cumsum(change)[: len(packed)] > 0
            keys = _cover_ranks(packed, used, periods)[at + to_cover[at % PERIOD]]
        else:
            keys = packed[at + depth]
        group = _refined(group, keys)
        tied = np.bincount(group)[group] > 1
        active, group = active[tied], group[tied]
    return np.split(offset[active], np.searchsorted(owner[active], np.arange(1, len(segments))))


def _sorted_buckets(pieces: DataFrame, blocks: int, length: int) -> DataFrame:
    def sort(block: pa.Table) -> pa.Table:
        found = repeated_suffixes(
            block.column("data").to_pylist(), np.array(block.column("anchor")), np.array(block.column("anchor_at")), length
        )
        some = pa.array([len(x) > 0 for x in found])
        offsets = pa.array([x.astype("<u4").tobytes() for x in found], pa.binary())
        return block.select(_IDENTITY).append_column("offsets", offsets).filter(some).cast(_FOUND)

    return pieces.groupBy(F.pmod("anchor", F.lit(blocks)).alias("block")).applyInArrow(
        sort, "anchor long, print long, offsets binary"
    )


def _crowded_buckets(pieces: DataFrame, length: int) -> DataFrame:
    """The same for buckets too full for one task: suffixes are grouped one by one, by 128-bit hashes."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches):
            for anchor, name, text in zip(*(batch.column(c).to_pylist() for c in (*_IDENTITY, "data"))):
                data = np.frombuffer(text, dtype=np.uint8)
                at = np.arange(len(data) - length + 1)
                values = hashing.byte_values(data)
                one, two = (hashing.range_hash(hashing.prefix_sums(v), at, at + length).view(np.int64)
                            for v in (values, hashing.mix(values)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), anchor)), pa.array(np.full(len(at), name)), *map(pa.array, (at, one, two))],
                    names=[*_IDENTITY, "offset", "one", "two"],
                )

    suffixes = pieces.select(*_IDENTITY, "data").mapInArrow(
        hashes, "anchor long, print long, offset long, one long, two long"
    )
    repeated = suffixes.groupBy("one", "two").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    four_bytes = F.reverse(F.unhex(F.lpad(F.hex("offset"), 8, "0")))
    return suffixes.join(repeated, ["one", "two"]).groupBy(*_IDENTITY).agg(
        F.unhex(F.array_join(F.collect_list(F.hex(four_bytes)), "")).alias("offsets")
    )


def drop_repeated_strings(documents: DataFrame, length: int = 400, crowd: int = 20_000) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts anywhere else.

    All occurrences go, in one document or several; strings are judged on the input and never
    cross documents. Returns `document`, `n_bytes`, `n_removed`, `n_spans` (maximal removed
    runs) and `kept_bytes`, which need not be whole characters. Null texts are empty. Repeated
    rows are documents of their own and so remove each other's strings.

    Suffixes are dealt into buckets by a hash from inside their first `length` bytes and travel
    as runs of neighbours. A run that occurs twice is repeated as a whole. Only buckets that
    hold different runs are sorted, each distinct run once; those with more than `crowd` runs
    are spread over tasks suffix by suffix.
    """
    if length < 2 * PERIOD + 8:
        raise ValueError(f"length must be at least {2 * PERIOD + 8} bytes")
    spark, texts = documents.sparkSession, text_rows(documents)
    segments = saved(spark, _split(texts, length), "segments")
    distinct = segments.groupBy(*_IDENTITY).agg(
        F.count("*").alias("n"), F.min(F.struct(*KEY, "start", "n_suffixes", "anchor_at")).alias("place")
    )
    shared = distinct.groupBy("anchor").agg(F.count("*").alias("runs")).filter("runs > 1")
    wanted = distinct.join(shared, "anchor").groupBy("place.id", "place.text_key").agg(
        F.collect_list(F.struct(
            *_IDENTITY, "runs", "place.anchor_at", (F.col("place.start") + 1).cast("int").alias("start"),
            (F.col("place.n_suffixes") + length - 1).cast("int").alias("size"),
        )).alias("pieces")
    )
    data = F.col("text").cast("binary")
    pieces = saved(spark, texts.join(wanted, KEY).select(F.explode(F.transform("pieces", lambda p: F.struct(
        p["anchor"].alias("anchor"), p["print"].alias("print"), p["runs"].alias("runs"),
        p["anchor_at"].alias("anchor_at"), F.substring(data, p["start"], p["size"]).alias("data"),
    ))).alias("piece")).select("piece.*"), "pieces")
    size = pieces.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    partly = _sorted_buckets(pieces.filter(F.col("runs") <= crowd), 8 + size // 4_000_000, length).union(
        _crowded_buckets(pieces.filter(F.col("runs") > crowd), length)
    )
    wholly = distinct.filter("n > 1").select(*_IDENTITY, F.lit(None).cast("binary").alias("offsets"))
    found = segments.join(wholly.union(partly), _IDENTITY).groupBy(*KEY).agg(
        F.collect_list(F.struct("start", "n_suffixes", "offsets")).alias("found")
    )
    rows = document_rows(documents).join(found, KEY, "left").select("document", "found")
    text_at = documents.columns.index("text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches):
            results = []
            for text, found in zip(pc.struct_field(batch.column("document"), [text_at]), batch.column("found")):
                data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
                starts = np.zeros(len(data) + 1, dtype=bool)
                for run in found.as_py() or ():
                    if run["offsets"] is None:
                        starts[run["start"] : run["start"] + run["n_suffixes"]] = True
                    else:
                        starts[run["start"] + np.frombuffer(run["offsets"], dtype="<u4").astype(np.int64)] = True
                at = np.flatnonzero(starts)
                depth = np.zeros(len(data) + 1, dtype=np.int64)
                depth[at] += 1
                depth[at + length] -= 1
                gone = np.cumsum(depth)[:-1] > 0
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                results.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            columns = zip(*results) if results else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), *map(pa.array, columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["document", "n_bytes", "n_removed", "n_spans", "kept_bytes"],
            )

    number = F.lit(0).cast("long")
    schema = rows.select(
        "document", number.alias("n_bytes"), number.alias("n_removed"), number.alias("n_spans"),
        F.lit(b"").alias("kept_bytes"),
    ).schema
    return rows.mapInArrow(remove, schema)
