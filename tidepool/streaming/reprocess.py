"""Re-running dead-lettered batches after a fix.

Dead letters hold every original message of a failed batch, so recounting them gives the
batch's complete counts. Writing them as a new version of those batches replaces the
batches' earlier saved rows instead of adding to them: nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators import recovery as rec
from tidepool.operators import words as wd
from tidepool.sources.sinks import next_version, write_version


def reprocess_dead_letters(dead_letters: DataFrame, saved_dir: str, failed: Column | None = None) -> DataFrame:
    """Recount dead-lettered batches (rows with batch_ms and value) under the fixed failure rule
    `failed` (None: nothing fails any more), replace those batches in the saved table, and
    return the rows still rejected."""
    counts = wd.batch_word_count(dead_letters.select("batch_ms", "value"))
    if failed is None:
        failed = F.lit(False)
    version = next_version(dead_letters.sparkSession, saved_dir)
    batches = dead_letters.select("batch_ms")
    write_version(rec.saved_rows(counts, failed), saved_dir, version, marker_col="word", batches=batches)
    return rec.rejected_rows(counts, failed)
