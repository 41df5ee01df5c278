"""Finds and removes documents that quote benchmark items word for word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import hashing
from tidepool.llm.rows import quoted

# Words are runs of ASCII letters, digits and any character beyond ASCII; A-Z count as a-z.
_CODES = np.arange(256)
_IN_WORD = ((_CODES >= 0x30) & (_CODES < 0x3A)) | ((_CODES >= 0x61) & (_CODES < 0x7B)) | (_CODES >= 0x80)
_LOWER = bytes(c + 32 if 0x41 <= c < 0x5B else c for c in range(256))

MATCH = "struct<item_id:string,item_start:long,start:long,length:long>"
_MATCH_ARROW = pa.struct(
    [("item_id", pa.string()), ("item_start", pa.int64()), ("start", pa.int64()), ("length", pa.int64())]
)


def _word_hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text.translate(_LOWER), dtype=np.uint8)
    return hashing.word_hashes(data, *hashing.word_spans(data, ~_IN_WORD))


def _suffixes(words: np.ndarray, starts: np.ndarray, stops: np.ndarray, depth: int) -> np.ndarray:
    """The first `depth` words from each start as one sortable byte string, zero past its stop."""
    at = starts[:, None] + np.arange(depth)
    keys = np.where(at < stops[:, None], words[np.minimum(at, len(words) - 1)], 0)
    return keys.astype(">u8").view(f"S{8 * depth}").ravel()


class TestSuffixes:
    """The suffixes of a block of benchmark items, to be looked up in suffix arrays of documents.

    A suffix reaches over `window` words; an item shorter than that has one suffix, its whole text.
    """

    __test__ = False

    def __init__(self, items: list[tuple[str, str]], window: int):
        hashes = [_word_hashes(text.encode()) for _, text in items]
        self.ids, self.window = [item_id for item_id, _ in items], window
        lengths = np.array([min(len(h), window) for h in hashes], dtype=np.int64)
        counts = np.array([max(len(h) - window, 0) + 1 if len(h) else 0 for h in hashes], dtype=np.int64)
        self.words = np.concatenate([np.zeros(0, dtype=np.uint64), *hashes])
        self.item = np.repeat(np.arange(len(items)), counts)
        self.start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        first = np.repeat(np.cumsum([0, *map(len, hashes)])[:-1].astype(np.int64), counts) + self.start
        self.length = lengths[self.item]
        if len(first):
            self.low = _suffixes(self.words, first, first + self.length, window)
            high = self.low.view(np.uint8).reshape(len(first), -1).copy()
            high[np.arange(8 * window) >= 8 * self.length[:, None]] = 0xFF
            self.high = high.view(self.low.dtype).ravel()
        # Openings of up to three words: only document suffixes that begin so can match.
        self.openings = {
            int(n): np.unique(hashing.range_hash(hashing.prefix_sums(self.words), first[m], first[m] + n))
            for n in np.unique(np.minimum(self.length, 3)) for m in [np.minimum(self.length, 3) == n]
        }

    def find(self, words: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Test suffixes found among the words of a shard, and where; `stops` ends each word's document."""
        found = np.zeros(len(words), dtype=bool)
        sums = hashing.prefix_sums(words)
        for n, openings in self.openings.items():
            if len(words) >= n:
                at = np.arange(len(words) - n + 1)
                hashes = hashing.range_hash(sums, at, at + n)
                slot = np.minimum(np.searchsorted(openings, hashes), len(openings) - 1)
                found[: len(at)] |= openings[slot] == hashes
        starts = np.flatnonzero(found)
        if not len(starts):
            return starts, starts
        keys = _suffixes(words, starts, stops[starts], self.window)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        low, high = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        count = high - low
        test = np.repeat(np.arange(len(count)), count)
        rank = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        return test, starts[order[rank]]

    def longest(self, test: np.ndarray, at: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, ...]:
        """Join suffixes matching side by side into the longest matches: item, item start, start, length."""
        item, begin = self.item[test], self.start[test]
        order = np.lexsort((at, at - begin, item))
        test, at, item, begin = test[order], at[order], item[order], begin[order]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (item[1:] != item[:-1]) | (begin[1:] != begin[:-1] + 1) | (at[1:] != at[:-1] + 1)
        new[1:] |= stops[at[1:]] != stops[at[:-1]]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        return item[first], begin[first], at[first], at[last] - at[first] + self.length[test[last]]


def _matches(texts: list[bytes], suffixes: TestSuffixes) -> tuple[list[int], list[list[dict]]]:
    """Word count and longest matches of every text; texts are read in shards of bounded size."""
    counts, matches = [], []
    for begin, end in hashing.chunks(texts):
        hashes = [_word_hashes(text) for text in texts[begin:end]]
        sizes = [len(h) for h in hashes]
        ends = np.cumsum(sizes)
        counts += sizes
        rows: list[list[dict]] = [[] for _ in sizes]
        words, stops = np.concatenate(hashes), np.repeat(ends, sizes)
        test, at = suffixes.find(words, stops)
        if len(test):
            for item, item_start, start, length in zip(*map(np.ndarray.tolist, suffixes.longest(test, at, stops))):
                row = int(np.searchsorted(ends, start, "right"))
                rows[row].append({
                    "item_id": suffixes.ids[item], "item_start": item_start,
                    "start": start - int(ends[row] - sizes[row]), "length": length,
                })
        matches += rows
    return counts, matches


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    for row in items.toLocalIterator():
        if block and size + len(row.text) > block_chars:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    yield block


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, block_chars: int = 4_000_000
) -> DataFrame:
    """Longest verbatim matches between every document and every benchmark item.

    Each task builds suffix arrays over the words of its documents, shard by shard, and finds
    every benchmark suffix in them by binary search. A match has at least `window` words, or
    all words of a shorter item. Returns `document`, `n_words`, `n_hit` (words inside a
    match), `item_ids` (distinct, sorted as strings) and `matches`, an array of item_id,
    item_start, start and length in words.

    Nothing is shuffled. The benchmark goes to the tasks in blocks of at most `block_chars`
    characters (or one longer item), each with a pass of its own over the documents. Null or
    empty texts have no words; a null item id reads as an empty string and items repeating
    both id and text count once.
    """
    rows = documents.select(
        F.struct(*[F.col(quoted(c)) for c in documents.columns]).alias("document"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(f"array<{MATCH}>").alias("matches"),
    )
    text_at = documents.columns.index("text")
    for items in _blocks(benchmark, block_chars):
        block = documents.sparkSession.sparkContext.broadcast(TestSuffixes(items, window))

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low in range(0, batch.num_rows, 1000):
                    part = batch.slice(low, 1000)
                    column = part.column("document")
                    texts = pc.struct_field(column, [text_at])
                    counts, matches = _matches([(t or "").encode() for t in texts.to_pylist()], block.value)
                    earlier = part.column("matches").to_pylist()
                    yield pa.RecordBatch.from_arrays(
                        [
                            column, pa.array(counts, pa.int64()),
                            pa.array([a + b for a, b in zip(earlier, matches)], pa.list_(_MATCH_ARROW)),
                        ],
                        names=["document", "n_words", "matches"],
                    )

        rows = rows.mapInArrow(search, rows.schema)
    hit = F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1)))
    return rows.select(
        "document", "n_words",
        F.size(F.array_distinct(hit)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct("matches.item_id")).alias("item_ids"),
        "matches",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark match, with all their columns."""
    found = find_benchmark_matches(documents, benchmark, **options)
    return found.filter(F.size("matches") == 0).select("document.*")
