"""Time arithmetic on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output format of batch times and published clock values.
CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: Column | str) -> Column:
    """Milliseconds since the epoch of a TIMESTAMP (finer precision is floored)."""
    return F.unix_millis(_col(ts))


def truncate_ms(ms: Column | str, unit_ms: int) -> Column:
    """Start of the `unit_ms` interval holding `ms` (floor, also for negative values)."""
    m = _col(ms)
    return m - F.pmod(m, F.lit(unit_ms).cast("bigint"))


def batch_end_ms(ts: Column | str, interval_ms: int) -> Column:
    """Label of the fixed, non-overlapping batch holding a timestamp: the batch's end.

    Equals (floor(ms / interval) + 1) * interval, so 9,999 ms lands in batch 10000 and
    10,000 ms in batch 20000.
    """
    return truncate_ms(epoch_ms(ts), interval_ms) + F.lit(interval_ms).cast("bigint")


def hour_of_batch_ms(batch_ms: Column | str) -> Column:
    """Hour a batch belongs to: floor((batch_ms - 1) / 1 h) * 1 h, so a batch ending on the hour
    belongs to the hour it closes."""
    return truncate_ms(_col(batch_ms) - F.lit(1), 3_600_000)


def format_epoch_ms(ms: Column | str, fmt: str = CLOCK_FORMAT) -> Column:
    """Format epoch milliseconds as UTC wall-clock text, truncating fractions.

    The value goes through TIMESTAMP_NTZ, which `date_format` prints as is, so the result does
    not depend on the session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    ntz = F.timestamp_add("MILLISECOND", _col(ms), epoch)
    return F.date_format(ntz, fmt)
