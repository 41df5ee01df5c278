"""The versioned wide-column table: one row per stored cell version
(row_key, family, qualifier, value, version).

The current cell of (row_key, family, qualifier) is its largest version, ties broken by the
greater value in unsigned byte order. `max(struct(version, value))` states exactly that, and
it is associative, so current(a + b) = current(current(a) + b): loads can combine a small batch
of new cells with the already-resolved table instead of rescanning history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions import decode_utf8, epoch_ms, split_fields

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]
# Positional fields of an uploaded roster record, and the attributes stored as cells.
ROSTER_FIELDS = ["row_key", "name", "gender", "age"]
ROSTER_ATTRIBUTES = ["name", "gender", "age"]
ROSTER_FAMILY = "info"


def parse_delimited(
    lines: DataFrame, columns: Sequence[str] = ROSTER_FIELDS, line_col: str = "line", sep: str = ","
) -> DataFrame:
    """Adds the positional fields and `reason` (null when the line is accepted).

    Trailing separators are dropped, then the line is split at every separator; quotes and
    spaces are not special and nothing is trimmed. Reasons, first match wins: 'null_line',
    'too_few_fields' (fewer fields than `columns`), 'empty_key' (empty first field).
    """
    fields = split_fields(F.col(line_col), sep)
    parsed = lines.withColumn("_fields", fields)
    reason = (
        F.when(F.col(line_col).isNull(), F.lit("null_line"))
        .when(F.size("_fields") < F.lit(len(columns)), F.lit("too_few_fields"))
        .when(F.get("_fields", 0) == F.lit(""), F.lit("empty_key"))
    )
    return parsed.withColumns(
        {name: F.get("_fields", i) for i, name in enumerate(columns)} | {"reason": reason}
    ).drop("_fields")


def delimited_ingest(lines: DataFrame, columns: Sequence[str] = ROSTER_FIELDS) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with their fields, rejected lines with a reason) — bad lines never fail the job."""
    parsed = parse_delimited(lines, columns)
    accepted = parsed.where(F.col("reason").isNull()).drop("reason")
    rejected = parsed.where(F.col("reason").isNotNull()).drop(*columns)
    return accepted, rejected


def rows_to_cells(
    rows: DataFrame,
    key_col: str = "row_key",
    family: str = ROSTER_FAMILY,
    attributes: Sequence[str] = ROSTER_ATTRIBUTES,
    version: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One byte cell per attribute of each row under `family`, keyed by `key_col`.

    Values are the UTF-8 bytes of the text (empty text gives empty bytes); a null attribute
    writes no cell. `version` defaults to the load time `loaded_at` in epoch milliseconds.
    """
    version = epoch_ms(F.col("loaded_at")) if version is None else version
    long = rows.select(
        *keep,
        F.col(key_col).cast("binary").alias("row_key"),
        version.cast("bigint").alias("version"),
        *[F.col(a).cast("string").alias(a) for a in attributes],
    ).unpivot(
        [*keep, "row_key", "version"], list(attributes), "qualifier", "_text"
    )
    return long.where(F.col("_text").isNotNull()).select(
        *keep,
        "row_key",
        F.lit(family).alias("family"),
        "qualifier",
        F.col("_text").cast("binary").alias("value"),
        "version",
    )


def current_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every cell (largest version, then greatest value bytes)."""
    newest = F.max(F.struct("version", "value")).alias("_c")
    return cells.groupBy(*CELL_KEY).agg(newest).select(
        *CELL_KEY, F.col("_c.value").alias("value"), F.col("_c.version").alias("version")
    )


def cells_as_of(cells: DataFrame, as_of_version: int) -> DataFrame:
    """The table as it stood at a version time: only versions <= as_of are visible."""
    return current_cells(cells.where(F.col("version") <= F.lit(as_of_version)))


def version_history(cells: DataFrame) -> DataFrame:
    """Every distinct stored entry with its rank from newest and whether it is superseded."""
    w = Window.partitionBy(*CELL_KEY).orderBy(F.col("version").desc(), F.col("value").desc())
    return (
        cells.select(*CELL_KEY, "version", "value")
        .distinct()
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .withColumn("superseded", F.col("rank") > F.lit(1))
    )


def compact(cells: DataFrame, keep_versions: int) -> DataFrame:
    """The newest `keep_versions` distinct entries of each cell; current cells are unchanged."""
    return (
        version_history(cells)
        .where(F.col("rank") <= F.lit(keep_versions))
        .select(*CELL_COLUMNS)
    )


def cells_to_rows(
    current: DataFrame,
    columns: Sequence[str] = ROSTER_ATTRIBUTES,
    family: str = ROSTER_FAMILY,
) -> DataFrame:
    """One row per row key with a current cell in any family; each requested qualifier of
    `family` becomes a decoded text column, null when the row lacks it. Qualifiers match exactly."""
    picks = [
        F.max(
            F.when((F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(q)), F.col("value"))
        ).alias(q)
        for q in columns
    ]
    return current.groupBy("row_key").agg(*picks).select(
        "row_key", *[decode_utf8(F.col(q)).alias(q) for q in columns]
    )


def row_report(rows: DataFrame) -> DataFrame:
    """(row_key, line) with line 'Row key:K, name:N, gender:G, age:A'; a missing cell prints null."""
    line = F.format_string(
        "Row key:%s, name:%s, gender:%s, age:%s",
        decode_utf8(F.col("row_key")),
        F.col("name"),
        F.col("gender"),
        F.col("age"),
    )
    return rows.select("row_key", line.alias("line"))


def wide_map(current: DataFrame) -> DataFrame:
    """Each row key with all its current cells as a 'family:qualifier' -> decoded value map.
    A row's entries are its distinct (family, qualifier) pairs, one per current cell."""
    entry = F.struct(F.concat_ws(":", "family", "qualifier"), decode_utf8(F.col("value")))
    return (
        current.groupBy("row_key")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))
        .withColumn("n_cells", F.size("cells").cast("int"))
    )


def table_counts(cells: DataFrame) -> DataFrame:
    """One row: distinct row keys, distinct cells and distinct stored (cell, version, value) entries.
    Three chained aggregations, each over the output of the previous one."""
    per_cell = cells.groupBy(*CELL_KEY).agg(F.count_distinct("version", "value").alias("_stored"))
    per_row = per_cell.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("_cells"), F.sum("_stored").alias("_stored")
    )
    return per_row.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("_cells"), F.lit(0)).cast("bigint").alias("current_cells"),
        F.coalesce(F.sum("_stored"), F.lit(0)).cast("bigint").alias("stored_cells"),
    )


def load_changes(current: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Cells a load adds or changes: the newest new entry of a cell wins over the stored current
    one only if it is greater in (version, value); a winner with the same value is no change."""
    incoming = current_cells(new_cells)
    old = current.select(*CELL_KEY, F.struct("version", "value").alias("_old"))
    joined = incoming.withColumn("_new", F.struct("version", "value")).join(old, CELL_KEY, "left")
    changed = F.col("_old").isNull() | (
        (F.col("_new") > F.col("_old")) & (F.col("_new.value") != F.col("_old.value"))
    )
    return joined.where(changed).select(
        *CELL_KEY,
        F.col("_old.value").alias("old_value"),
        F.col("_new.value").alias("new_value"),
        F.when(F.col("_old").isNull(), F.lit("added")).otherwise(F.lit("changed")).alias("change"),
    )


def upload_audit(lines: DataFrame, store: DataFrame) -> DataFrame:
    """What became of each uploaded file once all `lines` are loaded into the cell table `store`.

    Per `source_file`: its lines, accepted and rejected; the distinct `row_keys` of accepted lines
    and those of them that `store` did not have (`new_keys`); and `live_cells`, its distinct cells
    that are still current. A current cell belongs to every file that wrote it with that version
    and value. Each count groups by key before it groups by file, so one large file is no single
    group.
    """
    parsed = parse_delimited(lines)
    accepted = parsed.where("reason is null")
    totals = parsed.groupBy("source_file").agg(
        F.count("*").alias("lines"), F.count_if(F.col("reason").isNull()).alias("accepted")
    )
    known = store.select("row_key").distinct().withColumn("known", F.lit(1))
    keys = (
        accepted.select("source_file", F.col("row_key").cast("binary").alias("row_key")).distinct()
        .join(known, "row_key", "left").groupBy("source_file")
        .agg(F.count("*").alias("row_keys"), F.count_if(F.col("known").isNull()).alias("new_keys"))
    )
    written = rows_to_cells(accepted, keep=["source_file"])
    current = current_cells(store.where(F.col("family") == ROSTER_FAMILY).select(*CELL_COLUMNS).unionByName(
        written.select(*CELL_COLUMNS)
    ))
    live = written.distinct().join(current, CELL_COLUMNS).groupBy("source_file").agg(F.count("*").alias("live_cells"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return totals.join(keys, "source_file", "left").join(live, "source_file", "left").select(
        "source_file", "lines", "accepted", (F.col("lines") - F.col("accepted")).alias("rejected"),
        count("row_keys"), count("new_keys"), count("live_cells"),
    )
