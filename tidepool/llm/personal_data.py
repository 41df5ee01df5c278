"""Finds personal data in texts: well-formed addresses and numbers, and what a tagger adds."""

from __future__ import annotations

import re
import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.spans import Span, find_spans, in_order
from tidepool.llm.tagger import Tagger, classes

KINDS = ["email", "ip", "card", "phone"]
ALL_KINDS = KINDS + [f"likely_{kind}" for kind in KINDS]
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
WINDOW, STRIDE = 64, 32


def _emails(text: str) -> list[Span]:
    """Grown from each `@`, so that long runs without one cost nothing."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at)
        if domain:
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                free = domain.end()
                found.append(("email", start, free))
        at = text.find("@", at + 1)
    return found


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def well_formed(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers, leftmost and without overlap for each kind."""
    found = _emails(text)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return in_order(found, KINDS)


def _windows(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an @, without which there is nothing to find."""
    starts = {
        start for m in _TRIGGER.finditer(text)
        for start in range((m.start() // STRIDE) * STRIDE - (WINDOW - STRIDE), m.start() + 1, STRIDE)
    }
    return sorted(starts)


def _cut(text: str, starts: list[int], values: np.ndarray) -> np.ndarray:
    padded = np.concatenate([np.zeros(WINDOW, dtype=values.dtype), values, np.zeros(WINDOW, dtype=values.dtype)])
    return padded[np.array(starts)[:, None] + WINDOW + np.arange(WINDOW)]


def train_tagger(examples: list[tuple[str, list[Span]]], steps: int = 200) -> Tagger:
    """Fit a tagger on texts with labelled spans.

    Half of the windows are read a second time with the signs inside their spans changed to
    spaces or dots, so that the model also learns data written in unusual ways.
    """
    rng = np.random.default_rng(7)
    xs, ys = [np.zeros((1, WINDOW), dtype=np.int64)], [np.zeros((1, WINDOW), dtype=np.int64)]
    for text, spans in examples:
        tags = np.zeros(len(text), dtype=np.int64)
        for kind, start, end in spans:
            tags[start:end] = 1 + KINDS.index(kind)
        if starts := _windows(text):
            x, y = _cut(text, starts, classes(text)), _cut(text, starts, tags)
            xs.append(x)
            ys.append(y)
            varied = x[::2].copy()
            signs = (y[::2] > 1) & np.isin(varied, classes("-.()"))
            varied[signs] = rng.choice(classes(" .-"), signs.sum())
            xs.append(varied)
            ys.append(y[::2])
    tagger = Tagger(1 + len(KINDS))
    tagger.fit(np.concatenate(xs), np.concatenate(ys), steps)
    return tagger


def tagged(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans the tagger finds. Where windows overlap, each character takes its tag from the window
    in which it stands nearest to the middle, then equal neighbours join into spans."""
    starts = [_windows(text) for text in texts]
    cuts = [_cut(text, s, classes(text)) for text, s in zip(texts, starts) if s]
    tags = [tagger.decode(part) for part in np.array_split(np.concatenate(cuts), len(cuts) // 64 + 1)] if cuts else []
    decoded, used, found = np.concatenate(tags) if tags else None, 0, []
    margin = (WINDOW - STRIDE) // 2
    for text, own in zip(texts, starts):
        line = np.zeros(len(text) + 2 * WINDOW, dtype=np.int64)
        for i, start in enumerate(own, used):
            line[start + WINDOW + margin : start + WINDOW + margin + STRIDE] = decoded[i, margin : margin + STRIDE]
        used += len(own)
        line = line[WINDOW : WINDOW + len(text)]
        edges = np.flatnonzero(np.diff(line, prepend=0, append=0))
        spans = []
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if line[start]:
                spans.append((KINDS[line[start] - 1], start, end))
        found.append(spans)
    return found


def labelled_sample(documents: DataFrame, rows: int = 1500) -> list[tuple[str, list[Span]]]:
    """Training examples: the distinct texts of the `rows` documents of smallest id among those of up
    to 20,000 characters with a digit or an @, labelled with their well-formed spans.

    The documents are chosen by id and text hash alone, so no task gathers texts it won't return.
    """
    fit = documents.filter(F.col("text").rlike("[0-9@]") & (F.length("text") <= 20_000)).select(
        "doc_id", "text", F.xxhash64("text").alias("text_key")
    )
    first = fit.select("doc_id", "text_key").orderBy("doc_id", "text_key").limit(rows).collect()
    place = {row.text_key: at for at, row in enumerate(first)}
    texts = fit.filter(F.col("text_key").isin(list(place))).dropDuplicates(["text_key"]).collect()
    return [(row.text, well_formed(row.text)) for row in sorted(texts, key=lambda row: place[row.text_key])]


def find_personal_data(documents: DataFrame, tagger: Tagger, min_length: int = 7) -> DataFrame:
    """`document` and the `spans` of personal data in its whole text.

    Well-formed data always counts, as email, ip, card or phone. The tagger adds spans of at
    least `min_length` characters that hold a digit or an @ and overlap none of those; their
    kinds begin with `likely_`. Null and empty texts have none.
    """
    model = documents.sparkSession.sparkContext.broadcast(tagger)

    def find(texts: list[str]) -> list[list[Span]]:
        results = []
        for text, more in zip(texts, tagged(texts, model.value)):
            known = well_formed(text)
            added = [
                (f"likely_{kind}", start, end) for kind, start, end in more
                if end - start >= min_length and _TRIGGER.search(text, start, end)
                and not any(a < end and start < b for _, a, b in known)
            ]
            results.append(in_order(known + added, ALL_KINDS))
        return results

    return find_spans(documents, lambda: find)
