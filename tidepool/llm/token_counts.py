"""Counts the tokens of texts under a unigram vocabulary without building the tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.rows import quoted

SPACE = "▁"  # stands for a space inside pieces
_UNKNOWN_PENALTY = 10.0
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def load_pieces(path: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a sentencepiece model file and their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [
        (model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]


class TokenCounter:
    """Number of pieces in the best segmentation of a text, for scores that add up per piece.

    An Aho-Corasick automaton lists every piece ending at each character, longest first. The
    best score and its piece count are carried from character to character; a later candidate
    must be strictly better, so of equal segmentations the one whose last piece is longest
    wins, as in the tokenizers. A character that is no piece scores below the worst piece and
    counts one token per byte.

    If no piece joins another character to a following space mark, texts split there: each word
    is counted once and remembered. This is exact as long as sums of scores are, as they are
    for whole numbers.
    """

    def __init__(self, pieces: list[tuple[str, float]], remembered: int = 1 << 18):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min(score for _, score in pieces) - _UNKNOWN_PENALTY
        self.splits = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in pieces)
        self.count_word = lru_cache(remembered)(self._best)

    def _best(self, text: str) -> int:
        matches: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, piece in self.automaton.iter(text):
            matches[end].append(piece)
        scores, counts = [0.0], [0]
        for end, (character, pieces) in enumerate(zip(text, matches), 1):
            best, count = None, 0
            for length, score in pieces:
                score += scores[end - length]
                if best is None or score > best:
                    best, count = score, counts[end - length] + 1
            if character not in self.single:
                score = self.unknown + scores[-1]
                if best is None or score > best:
                    best, count = score, counts[-1] + len(character.encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def count(self, text: str) -> int:
        """Tokens of a text, whose spaces become marks and which gets one in front; an empty text has none."""
        if not text:
            return 0
        marked = SPACE + text.replace(" ", SPACE)
        if not self.splits:
            return self._best(marked)
        return sum(self.count_word(word) if len(word) < 100 else self._best(word) for word in _WORDS.findall(marked))


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """`document` and `n_tokens` of its whole text, with the pieces and scores of a sentencepiece model.

    Null and empty texts have no tokens. Each task remembers a bounded number of words.
    """
    text_at = documents.columns.index("text")
    rows = documents.select(F.struct(*[F.col(quoted(c)) for c in documents.columns]).alias("document"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(load_pieces(model_file))
        for batch in batches:
            texts = pc.struct_field(batch.column("document"), [text_at])
            counts = [counter.count(text.as_py() or "") for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(counts, pa.int64())], names=["document", "n_tokens"]
            )

    return rows.mapInArrow(count, rows.withColumn("n_tokens", F.lit(0).cast("long")).schema)
