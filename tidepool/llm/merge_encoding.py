"""Encodes texts with a merge-type (BPE) sentencepiece vocabulary, and decodes them again.

A word starts as single characters. All neighbours that together are a piece wait in an agenda,
the best score first and of equal scores the leftmost; they are merged one after the other, and
each merge puts the new piece's pairs with its neighbours on the agenda. Characters that are no
piece become their bytes. Short words are merged many at a time, one merge of each per step.
"""

from __future__ import annotations

import bisect
import codecs
import functools
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.hashing import slices
from tidepool.llm.rows import quoted

SPACE = "▁"  # stands for a space inside pieces
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_SHORT = 32  # characters of a word up to which it is merged together with others
_NEVER = np.iinfo(np.int64).max
codecs.register_error("each-byte", lambda error: ("�" * (error.end - error.start), error.end))


class MergeEncoding:
    """The pieces of a sentencepiece model file of merge type, with byte fallback.

    Ids are bytes, four per id, lowest first. If no piece joins another character to a following
    space mark, no merge can cross from one word to the next. Then each word is encoded once and
    remembered, up to `remembered` words; otherwise a text counts as one word.
    """

    def __init__(self, model_file: str, remembered: int = 1 << 19):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        packed = [number.to_bytes(4, "little") for number in range(model.get_piece_size())]
        self.pieces, self.surfaces = {}, []
        for number, piece in enumerate(model.id_to_piece(list(range(len(packed))))):
            special = model.is_control(number) or model.is_unknown(number) or model.is_unused(number)
            if model.is_byte(number):
                surface = bytes([int(piece[3:-1], 16)])
            else:
                surface = b"" if special else piece.replace(SPACE, " ").encode()
                if not special:
                    self.pieces[piece] = (-model.get_score(number), packed[number])  # the agenda takes the smallest first
            self.surfaces.append(surface)
        self.bytes = [packed[model.piece_to_id(f"<0x{byte:02X}>")] for byte in range(256)]
        self.begin, self.end = packed[model.bos_id()], packed[model.eos_id()]
        self.splits = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.pieces)
        self.words, self.wrong, self.remembered = {}, set(), remembered

    @functools.cached_property
    def _pairs(self) -> tuple[np.ndarray, ...]:
        """The symbol of every character, and for each two symbols that together are a piece, in
        order: both in one number, the piece, and its place in the agenda (equal for equal scores).

        A symbol is the number of a piece, or that of a character that is none, after all pieces.
        """
        n_pieces = self.model.get_piece_size()
        numbers = {piece: int.from_bytes(packed, "little") for piece, (_, packed) in self.pieces.items()}
        characters = np.arange(n_pieces, n_pieces + 0x110000)
        for piece, number in numbers.items():
            if len(piece) == 1:
                characters[ord(piece)] = number
        symbol = lambda part: characters[ord(part)] if len(part) == 1 else numbers.get(part)
        found = [
            (int(left) << 32 | int(right), number, self.pieces[piece][0])
            for piece, number in numbers.items() for cut in range(1, len(piece))
            if (left := symbol(piece[:cut])) is not None and (right := symbol(piece[cut:])) is not None
        ]
        keys, merged, scores = map(np.array, zip(*sorted(found)))
        return characters, keys, merged, np.unique(scores, return_inverse=True)[1]

    def _merge_short(self, words: list[str]) -> list[bytes]:
        """The same as `_merge` for each of some words, none of them empty."""
        characters, keys, merged, places = self._pairs
        n_pieces, counts = len(self.surfaces), np.array([len(word) for word in words])
        symbols = characters[np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")]

        def look_up(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            pairs = symbols[at] << 32 | symbols[at + 1]
            row = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
            return np.where(keys[row] == pairs, places[row], -1), merged[row]

        # Of each symbol and its right neighbour; the last symbol of a word has none.
        place, piece = np.full(len(symbols), -1), np.zeros(len(symbols), dtype=np.int64)
        inner = np.ones(len(symbols), dtype=bool)
        inner[np.cumsum(counts) - 1] = False
        at = np.flatnonzero(inner)
        place[at], piece[at] = look_up(at)
        while True:
            first = np.cumsum(counts) - counts
            best = np.minimum.reduceat(np.where(place < 0, _NEVER, place << 32 | np.arange(len(place))), first)
            open_words = np.flatnonzero(best != _NEVER)
            if not len(open_words):
                break
            left = best[open_words] & 0xFFFFFFFF
            symbols[left], inner[left] = piece[left], inner[left + 1]
            stays = np.ones(len(symbols), dtype=bool)
            stays[left + 1] = False
            symbols, place, piece, inner = symbols[stays], place[stays], piece[stays], inner[stays]
            left -= np.arange(len(left))  # one symbol has gone in each open word before
            counts[open_words] -= 1
            place[left] = -1
            before = left[left > 0] - 1
            at = np.concatenate([left, before])
            at = at[inner[at]]
            place[at], piece[at] = look_up(at)
        single = np.flatnonzero((symbols >= n_pieces) & (symbols < n_pieces + 128))  # characters of one byte
        symbols[single] = np.frombuffer(b"".join(self.bytes[:128]), dtype="<u4")[symbols[single] - n_pieces]
        ends = np.cumsum(counts)
        others = np.unique(np.searchsorted(ends, np.flatnonzero(symbols >= n_pieces), side="right"))
        ids, ends = symbols.astype("<u4").tobytes(), (4 * ends).tolist()
        results = [ids[begin:end] for begin, end in zip([0, *ends], ends)]
        for word in others.tolist():
            results[word] = self._merge(words[word])
        return results

    def _merge(self, word: str) -> bytes:
        pieces, symbols, last = self.pieces, list(word), len(word) - 1
        after, before = list(range(1, last + 2)), list(range(-1, last))
        agenda = [
            (pieces[pair][0], left, left + 1, pair) for left, pair in enumerate(map(str.__add__, word, word[1:])) if pair in pieces
        ]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, piece = heapq.heappop(agenda)
            # Either side may have been merged since the pair was put on the agenda.
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != piece:
                continue
            symbols[left], symbols[right] = piece, ""
            follower, leader = after[right], before[left]
            after[left] = follower
            if follower <= last:
                before[follower] = left
                pair = piece + symbols[follower]
                if pair in pieces:
                    heapq.heappush(agenda, (pieces[pair][0], left, follower, pair))
            if leader >= 0:
                pair = symbols[leader] + piece
                if pair in pieces:
                    heapq.heappush(agenda, (pieces[pair][0], leader, left, pair))
        return b"".join(
            pieces[s][1] if s in pieces else b"".join(self.bytes[byte] for byte in s.encode()) for s in symbols if s
        )

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool]]:
        """The ids of each text between those of its begin and end, and whether the library agrees.

        Spaces become marks, with one in front. Every word that is new is also encoded by the
        library, all those of the batch at once.
        """
        marked = [SPACE + text.replace(" ", SPACE) if text else "" for text in texts]
        split = [_WORDS.findall(text) if self.splits else [text] * bool(text) for text in marked]
        if len(self.words) > self.remembered:
            self.words, self.wrong = {}, set()
        new = sorted(set().union(*split).difference(self.words), key=len)
        n_short = bisect.bisect_right(new, _SHORT, key=len)
        merged = [*(self._merge_short(new[:n_short]) if n_short else []), *map(self._merge, new[n_short:])]
        theirs = self.model.encode([word[1:] for word in new], num_threads=1)
        ends = (4 * np.cumsum([len(ids) for ids in theirs], dtype=np.int64)).tolist()
        packed = np.fromiter(chain.from_iterable(theirs), dtype="<u4").tobytes()
        self.words.update(zip(new, merged))
        self.wrong.update(
            word for word, ids, begin, end in zip(new, merged, [0, *ends], ends) if ids != packed[begin:end] and word != SPACE
        )
        ids = [b"".join([self.begin, *map(self.words.__getitem__, words), self.end]) for words in split]
        agrees = [not self.wrong or self.wrong.isdisjoint(words) for words in split]
        for word in new[bisect.bisect_right(new, 100, key=len) :]:
            del self.words[word]
        return ids, agrees

    def decode(self, ids: bytes) -> str:
        """The text of some ids, without the space in front. Bytes that are no UTF-8 become U+FFFD."""
        text = b"".join(map(self.surfaces.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
        return text.removeprefix(b" ").decode("utf-8", "each-byte")


@functools.lru_cache(maxsize=1)
def _loaded(model_file: str, changed: int) -> MergeEncoding:
    return MergeEncoding(model_file)


def _encoding(model_file: str) -> MergeEncoding:
    """The encoding of a model file, which later tasks of the same Python process find loaded."""
    return _loaded(model_file, os.stat(model_file).st_mtime_ns)


def _with_rows(documents: DataFrame):
    return documents.select(F.struct(*[F.col(quoted(c)) for c in documents.columns]).alias("document"), "text")


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """`document` (the input row), `n_tokens`, `ids` and `agrees` for every row with a `text`.

    `ids` holds four bytes per token, lowest first, from the begin to the end token. `agrees` says
    whether the sentencepiece library gives the same ids for all its words. A null or empty text has
    only the begin and end token.
    """
    rows = _with_rows(documents)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(model_file)
        for batch in slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            ids, agrees = encoding.encode(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(agrees, pa.bool_())], names=["document", "n_tokens", "ids", "agrees"],
            )

    schema = rows.select("document", F.lit(0).cast("long").alias("n_tokens"), F.lit(b"").alias("ids"), F.lit(True).alias("agrees"))
    return rows.mapInArrow(encode, schema.schema)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """The columns of `encoded` and `decoded`, the text of its `ids`. Null ids give a null text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(model_file)
        for batch in slices(batches):
            texts = [None if ids is None else encoding.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(decode, encoded.withColumn("decoded", F.lit("")).schema)
