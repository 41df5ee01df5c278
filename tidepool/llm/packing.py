"""Packs tokenised documents into training sequences of fixed length with little padding."""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)
MAX_OPEN = 4096


def load_encoding(folder: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of 50k entries, with the ids its `tokenizers` file gives."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": 50256}
    )


class Packer:
    """Places documents online so that few windows stay partially filled.

    `counts[level]` is the number of open windows holding `level` tokens. A document goes to
    the level that makes the sum of squared counts smallest; filling a window closes it.
    """

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.next_sequence = first_sequence
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self.open: dict[int, list[list[tuple]]] = defaultdict(list)
        self.n_open = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        """Place one document; yields the pieces of every window this fills."""
        total, whole = len(ids), len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            yield from self._close([(doc_id, start, ids[start : start + self.capacity], total)])
        if total > whole:
            yield from self._place((doc_id, whole, ids[whole:].copy(), total))
        if self.n_open > MAX_OPEN:
            yield from self.finish(last=False)

    def _place(self, piece: tuple) -> Iterator[tuple]:
        size, capacity = len(piece[2]), self.capacity
        before, after = self.counts[: capacity - size + 1], self.counts[size:]
        change = 2 * after + 1
        change[-1] = 0
        change[1:] += 1 - 2 * before[1:]
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        window = self._take(level) if level else []
        window.append(piece)
        if level + size == capacity:
            yield from self._close(window)
        else:
            self._keep(level + size, window)

    def _take(self, level: int) -> list[tuple]:
        self.counts[level] -= 1
        self.n_open -= 1
        return self.open[level].pop()

    def _keep(self, level: int, window: list[tuple]) -> None:
        self.counts[level] += 1
        self.n_open += 1
        self.open[level].append(window)

    def _close(self, window: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in window:
            data = ids.astype("<u4").tobytes()
            yield doc_id, start, len(ids), zlib.crc32(data), total, self.next_sequence, offset, data
            offset += len(ids)
        self.next_sequence += 1

    def finish(self, last: bool = True) -> Iterator[tuple]:
        """Fill the open windows, fullest first, with pieces cut from the emptiest; one may stay short."""
        left = [self._take(level) for level in np.repeat(np.arange(len(self.counts)), self.counts)]
        spare: list[tuple] = []
        while left:
            window = left.pop()
            room = self.capacity - sum(len(piece[2]) for piece in window)
            while room and (spare or left):
                if not spare:
                    spare = left.pop(0)
                doc_id, start, ids, total = spare.pop()
                window.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    spare.append((doc_id, start + room, ids[room:], total))
                room -= min(room, len(ids))
            if room and not last:
                self._keep(self.capacity - room, window)
            else:
                yield from self._close(window)
            if spare and not left:
                left, spare = [spare], []


def pack_documents(documents: DataFrame, tokenizer_dir: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Every token of every document in exactly one piece of one sequence.

    A document is its token ids and then `end_id`; a null text has that id alone. Documents
    longer than `capacity` fill whole sequences first. Returns per piece: `doc_id`, `start`
    (tokens of the document before it), `length`, `ids_crc32`, `doc_tokens`, `sequence_id`,
    `offset` in the sequence, and the `ids` themselves (little-endian, 32 bits). Repeated rows
    are packed once each.

    Each task packs its own documents and holds at most a few thousand open windows, so
    nothing is shuffled and at most one sequence per task needs padding.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_dir)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        schema = pa.schema(
            [(f.split()[0], pa.binary() if f.endswith("binary") else pa.int64()) for f in PIECES.split(", ")]
        )
        done: list[tuple] = []

        def flushed(least: int) -> Iterator[pa.RecordBatch]:
            if len(done) >= least:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*done), schema)], schema=schema
                )
                done.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                done.extend(packer.add(doc_id, np.append(ids, np.uint32(end_id))))
                yield from flushed(2000)
        done.extend(packer.finish())
        yield from flushed(1)

    return documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(pack, PIECES)
