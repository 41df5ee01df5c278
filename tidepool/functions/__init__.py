"""Column expressions shared by the jobs: text decoding, tokenizing and batch time arithmetic.

Everything here returns a `pyspark.sql.Column` built from Spark built-ins, so it stays inside
whole-stage code generation and runs on the executors.
"""

from tidepool.functions.text import (
    blank_of_spaces,
    decode_utf8,
    is_valid_utf8,
    split_fields,
    tokens,
)
from tidepool.functions.times import (
    batch_end_ms,
    epoch_ms,
    format_epoch_ms,
    hour_of_batch_ms,
    truncate_ms,
)

__all__ = [
    "batch_end_ms",
    "blank_of_spaces",
    "decode_utf8",
    "epoch_ms",
    "format_epoch_ms",
    "hour_of_batch_ms",
    "is_valid_utf8",
    "split_fields",
    "tokens",
    "truncate_ms",
]
