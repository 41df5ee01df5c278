"""Finds credentials in texts: known forms, and strings a tokenizer can hardly compress."""

from __future__ import annotations

import re
from string import ascii_lowercase

import tiktoken
from pyspark.sql import DataFrame

from tidepool.llm.packing import load_encoding
from tidepool.llm.spans import Span, find_spans, in_order

# Forms of secrets: a value assigned to a telling name, an access key id, a hexadecimal string.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "random"]

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Long strings that are no secrets: digests (MD5 to SHA-512), UUIDs, and names made of words and numbers.
_DIGEST = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})")
_UUID = re.compile(r"(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})")
_NAME = re.compile(r"[-_/+=]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[-_/+=]+|$))*")
_SLICE = 512
# Share of the characters per token that strings without digits may have.
_LETTERS_ONLY = 0.82


def looks_random(text: str, encoding: tiktoken.Encoding, max_chars_per_token: float) -> bool:
    """Whether a string with letters takes many tokens for its length.

    Ordinary words and names cost a token every four characters or so, random ones about one
    every two. Letters alone must take more tokens than a mix with digits, since long compound
    words come close to it; pieces of the alphabet are not random. Tokens are counted in slices of 512 characters, so long strings cost no more each.
    """
    if not re.search("[A-Za-z]", text) or text.lower() in 2 * ascii_lowercase:
        return False
    if _DIGEST.fullmatch(text) or _UUID.fullmatch(text) or (_NAME.fullmatch(text) and not text.isalpha()):
        return False
    if not re.search("[0-9]", text):
        max_chars_per_token *= _LETTERS_ONLY
    tokens = sum(len(encoding.encode_ordinary(text[i : i + _SLICE])) for i in range(0, len(text), _SLICE))
    return len(text) < max_chars_per_token * tokens


def known_secrets(text: str) -> list[Span]:
    """Secrets of the known forms, leftmost and without overlap for each kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def find_secrets(documents: DataFrame, tokenizer_dir: str, max_chars_per_token: float = 2.5) -> DataFrame:
    """`document` and the `spans` of secrets in its whole text.

    Kinds are `assign`, `access`, `hex` and, for strings of 20 or more characters that only
    their low number of characters per token gives away, `random`; the latter never overlaps
    another span. Null and empty texts have none.
    """

    def make_finder():
        encoding = load_encoding(tokenizer_dir)

        def find(text: str) -> list[Span]:
            known = known_secrets(text)
            more = [
                ("random", *m.span()) for m in _CANDIDATE.finditer(text)
                if not any(start < m.end() and m.start() < end for _, start, end in known)
                and looks_random(m[0], encoding, max_chars_per_token)
            ]
            return in_order(known + more, KINDS)

        return lambda texts: [find(text) for text in texts]

    return find_spans(documents, make_finder)
