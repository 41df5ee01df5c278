"""Text expressions: UTF-8 decoding, word splitting and delimited-field splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Bytes to text. Each invalid UTF-8 sequence becomes U+FFFD (maximal-subpart rule); null stays null.

    A plain cast keeps invalid bytes and `decode` raises on them, so the cast is followed by
    `make_valid_utf8`, which never fails and never drops a row.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def is_valid_utf8(c: Column | str) -> Column:
    """Strict UTF-8 validity of a binary column (overlong forms and surrogates are invalid)."""
    return F.is_valid_utf8(_col(c).cast("string"))


def blank_of_spaces(c: Column | str) -> Column:
    """True for an empty string or one made only of U+0020 spaces."""
    return F.rtrim(_col(c)) == F.lit("")


def tokens(c: Column | str) -> Column:
    """Words of a text, split at every single space the way `String.split(" ")` does.

    * null gives null (no words when exploded);
    * '' gives one empty word;
    * a text of only spaces gives no words;
    * otherwise trailing spaces are dropped and the rest is split at every space, keeping
      leading and inner empty words.

    Tabs, CR and LF are ordinary characters; nothing is case-folded or normalised.
    """
    text = _col(c)
    trimmed = F.rtrim(text)  # rtrim removes U+0020 only
    no_words = F.array().cast("array<string>")
    return F.when((text != F.lit("")) & (trimmed == F.lit("")), no_words).otherwise(
        F.split(trimmed, " ", -1)
    )


def split_fields(c: Column | str, sep: str = ",") -> Column:
    """Fields of a delimited line: trailing separators are dropped, then the line is split at every
    separator. Quotes and spaces are not special and nothing is trimmed. A null line gives null.
    """
    import re

    quoted = re.escape(sep)
    return F.split(F.regexp_replace(_col(c), f"(?:{quoted})+\\z", ""), quoted, -1)
