"""Jobs over the versioned wide-column table (`cell_store`) and the uploaded roster records
(`roster_lines`): parsing and quarantine, unpivot to cells, loads, scans, history, compaction,
pivots back to rows and reports.

Jobs that write (loads, compaction, report export) take the table folder they work on; the
query wrappers first copy `cell_store` into a fresh folder of the work root so the input
tables are never modified.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import decode_utf8
from tidepool.operators import cells as cl
from tidepool.operators.regions import export_regions
from tidepool.plans.sqltext import utf8_text
from tidepool.session import new_run_dir
from tidepool.sources import read_table
from tidepool.sources.files import swap_in
from tidepool.sources.sinks import append_cells, read_cells, stored

# Version time of the as-of read: 2026-03-02 00:00 UTC.
AS_OF_VERSION = 1772409600000
# Versions kept per cell by compaction.
KEEP_VERSIONS = 2


def _store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_store")


def _roster(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "roster_lines")


def copy_store(spark: SparkSession, root: str, label: str) -> str:
    """Copy `cell_store` into a fresh table folder of the work root and return its path."""
    path = f"{new_run_dir(spark, label)}/cells"
    append_cells(_store(spark, root), path)
    return path


# --- uploads -----------------------------------------------------------------------------

_PARSED = (
    "SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f, "
    "CASE WHEN line IS NULL THEN 'null_line' "
    "WHEN len(string_split(regexp_replace(line, ',+$', ''), ',')) < 4 THEN 'too_few_fields' "
    "WHEN string_split(regexp_replace(line, ',+$', ''), ',')[1] = '' THEN 'empty_key' END AS reason "
    "FROM roster_lines"
)
_ACCEPTED = (
    f"SELECT record_id, source_file, loaded_at, f[1] AS row_key, f[2] AS name, f[3] AS gender, f[4] AS age "
    f"FROM ({_PARSED}) WHERE reason IS NULL"
)
_NEW_CELLS = " UNION ALL ".join(
    f"SELECT record_id, encode(row_key) AS row_key, 'info' AS family, '{q}' AS qualifier, "
    f"encode({q}) AS value, epoch_ms(loaded_at) AS version FROM ({_ACCEPTED})"
    for q in ("name", "gender", "age")
)
_CURRENT = (
    "SELECT row_key, family, qualifier, c.b AS value, c.v AS version FROM ("
    "SELECT row_key, family, qualifier, max({{'v': version, 'b': value}}) AS c FROM {src} GROUP BY ALL)"
)


def delimited_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Accepted uploaded lines as named positional text columns."""
    accepted, _ = cl.delimited_ingest(_roster(spark, root))
    return accepted.select("record_id", "source_file", "loaded_at", *cl.ROSTER_FIELDS)


DELIMITED_INGEST_SQL = _ACCEPTED


def delimited_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded lines that cannot be loaded, with the reason, as written to their quarantine table."""
    _, rejected = cl.delimited_ingest(_roster(spark, root))
    return stored(rejected.select("record_id", "source_file", "line", "reason"), new_run_dir(spark, "line-rejects"))


DELIMITED_REJECTS_SQL = f"SELECT record_id, source_file, line, reason FROM ({_PARSED}) WHERE reason IS NOT NULL"


def _roster_cells(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    accepted, _ = cl.delimited_ingest(_roster(spark, root))
    return cl.rows_to_cells(accepted, keep=keep)


def rows_to_cells(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted record as name, gender and age byte cells under family info."""
    return _roster_cells(spark, root, keep=("record_id",)).select(
        "record_id", "row_key", "family", "qualifier", "value", "version"
    )


ROWS_TO_CELLS_SQL = _NEW_CELLS


# --- reads -------------------------------------------------------------------------------


def cell_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every cell."""
    return cl.current_cells(_store(spark, root))


CELL_TABLE_SCAN_SQL = _CURRENT.format(src="cell_store")


def cells_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per row key: decoded key and current info:name, info:gender, info:age."""
    rows = cl.cells_to_rows(cl.current_cells(_store(spark, root)))
    return rows.select("row_key", decode_utf8(F.col("row_key")).alias("key_text"), *cl.ROSTER_ATTRIBUTES)


def _pivot_sql(src: str, key_text: bool) -> str:
    picks = ", ".join(
        f"max(value) FILTER (WHERE family = 'info' AND qualifier = '{q}') AS {q}_b"
        for q in ("name", "gender", "age")
    )
    decoded = ", ".join(f"{utf8_text(q + '_b')} AS {q}" for q in ("name", "gender", "age"))
    key = f", {utf8_text('row_key')} AS key_text" if key_text else ""
    return f"SELECT row_key{key}, {decoded} FROM (SELECT row_key, {picks} FROM ({src}) GROUP BY row_key)"


CELLS_TO_ROWS_SQL = _pivot_sql(_CURRENT.format(src="cell_store"), key_text=True)


def table_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct row keys, current cells and distinct stored entries of the table."""
    return cl.table_counts(_store(spark, root))


TABLE_ROW_COUNT_SQL = (
    "SELECT count(DISTINCT row_key) AS rows, count(DISTINCT (row_key, family, qualifier)) AS current_cells, "
    "count(DISTINCT (row_key, family, qualifier, version, value)) AS stored_cells FROM cell_store"
)


def cell_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct stored entry with its rank from newest and whether it is superseded."""
    return cl.version_history(_store(spark, root))


_HISTORY = (
    "SELECT row_key, family, qualifier, version, value, CAST(rank AS INTEGER) AS rank, rank > 1 AS superseded FROM ("
    "SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rank "
    "FROM (SELECT DISTINCT row_key, family, qualifier, version, value FROM cell_store))"
)
CELL_VERSION_HISTORY_SQL = _HISTORY


def cell_table_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The table as it stood at 2026-03-02 00:00 UTC."""
    return cl.cells_as_of(_store(spark, root), AS_OF_VERSION)


CELL_TABLE_AS_OF_SQL = _CURRENT.format(src=f"(SELECT * FROM cell_store WHERE version <= {AS_OF_VERSION})")


def cells_to_wide_map(spark: SparkSession, root: str) -> DataFrame:
    """Each row key with all its current cells as a family:qualifier -> text map."""
    return cl.wide_map(cl.current_cells(_store(spark, root)))


CELLS_TO_WIDE_MAP_SQL = (
    f"SELECT row_key, map_from_entries(list((family || ':' || qualifier, {utf8_text('value')}))) AS cells, "
    f"CAST(count(*) AS INTEGER) AS n_cells FROM ({_CURRENT.format(src='cell_store')}) GROUP BY row_key"
)


def cell_table_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Labelled line per row key; the lines are also exported as text ordered by row key bytes
    and the row count (distinct row keys, not cells) is taken from the same rows."""
    rows = cl.cells_to_rows(cl.current_cells(_store(spark, root)))
    report = cl.row_report(rows)
    export_report(report, out_dir or new_run_dir(spark, "cell-report"))
    return report


def export_report(report: DataFrame, out_dir: str) -> int:
    """Write the lines as text in row-key byte order (a range-partitioned global sort) plus
    the number of rows; returns that number."""
    report.orderBy("row_key").select("line").write.mode("overwrite").text(f"{out_dir}/lines")
    spark = report.sparkSession
    # Counted from the report: a name may hold a line break, so text lines can be more than rows.
    count_df = report.agg(F.count(F.lit(1)).alias("rows"))
    count_df.write.mode("overwrite").json(f"{out_dir}/row_count")
    return spark.read.json(f"{out_dir}/row_count").first()["rows"]


CELL_TABLE_REPORT_SQL = (
    "SELECT row_key, 'Row key:' || coalesce(" + utf8_text("row_key") + ", 'null') || ', name:' || coalesce(name, 'null') "
    "|| ', gender:' || coalesce(gender, 'null') || ', age:' || coalesce(age, 'null') AS line FROM ("
    + _pivot_sql(_CURRENT.format(src="cell_store"), key_text=False) + ")"
)


# --- writes ------------------------------------------------------------------------------


def compact_table(spark: SparkSession, path: str, keep_versions: int = KEEP_VERSIONS) -> DataFrame:
    """Replace the table at `path` by its compacted form.

    The new table is written beside the old one, then takes its place. The old folder stays
    under the name `<path>-replaced-...` for whoever still reads it, and is theirs to delete.
    """
    beside = f"{path.rstrip('/')}-compacted-{uuid4().hex[:12]}"
    cl.compact(read_cells(spark, path), keep_versions).write.partitionBy("family").parquet(beside)
    swap_in(spark, beside, path)
    return read_cells(spark, path)


def cell_table_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Compact a copy of the table to the newest two versions per cell, in place."""
    return compact_table(spark, copy_store(spark, root, "compaction"), KEEP_VERSIONS)


CELL_TABLE_COMPACTION_SQL = (
    "SELECT row_key, family, qualifier, value, version FROM (" + _HISTORY + f") WHERE rank <= {KEEP_VERSIONS}"
)


def load_roster(spark: SparkSession, lines: DataFrame, table_path: str, rejects_path: str) -> DataFrame:
    """Load job: parse uploaded lines, write rejected lines with their reason to the quarantine
    table, and append the accepted records' cells to the table. Returns the current cells.

    Repeated lines and reruns append identical versions, which leave the current state as is.
    """
    accepted, rejected = cl.delimited_ingest(lines)
    rejected.select("record_id", "source_file", "line", "reason").write.mode("append").parquet(rejects_path)
    append_cells(cl.rows_to_cells(accepted), table_path)
    return cl.current_cells(read_cells(spark, table_path))


def roster_cell_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every upload into a copy of the table and return its current cells."""
    path = copy_store(spark, root, "roster-load")
    return load_roster(spark, _roster(spark, root), path, f"{path}-rejects")


_MERGED = _CURRENT.format(
    src=f"(SELECT row_key, family, qualifier, value, version FROM cell_store UNION ALL "
    f"SELECT row_key, family, qualifier, value, version FROM ({_NEW_CELLS}))"
)
ROSTER_CELL_LOAD_SQL = _MERGED


def roster_load_changes(spark: SparkSession, root: str) -> DataFrame:
    """Current cells a load of all uploads would add or change, with old and new values."""
    return cl.load_changes(cl.current_cells(_store(spark, root)), _roster_cells(spark, root))


ROSTER_LOAD_CHANGES_SQL = (
    f"WITH o AS ({_CURRENT.format(src='cell_store')}), n AS ({_MERGED}) "
    "SELECT n.row_key, n.family, n.qualifier, o.value AS old_value, n.value AS new_value, "
    "CASE WHEN o.row_key IS NULL THEN 'added' ELSE 'changed' END AS change "
    "FROM n LEFT JOIN o USING (row_key, family, qualifier) WHERE o.row_key IS NULL OR o.value <> n.value"
)


def roster_row_merge(spark: SparkSession, root: str) -> DataFrame:
    """Each row's current name, gender and age after merging all uploads into the table."""
    merged = cl.current_cells(_store(spark, root).unionByName(_roster_cells(spark, root)))
    return cl.cells_to_rows(merged)


ROSTER_ROW_MERGE_SQL = _pivot_sql(_MERGED, key_text=False)


def upsert_cells(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Append a batch of cells to the stored table (older versions stay) and return the
    current cells after the write. Writing the same batch again changes no current cell."""
    append_cells(batch, table_path)
    return cl.current_cells(read_cells(spark, table_path))


def upload_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lines, new rows and cells still current of every uploaded file, once all are loaded."""
    return cl.upload_audit(_roster(spark, root), _store(spark, root))


_FILE_CELLS = " UNION ALL ".join(
    f"SELECT source_file, encode(row_key) AS row_key, 'info' AS family, '{q}' AS qualifier, encode({q}) AS value, "
    f"epoch_ms(loaded_at) AS version FROM accepted" for q in ("name", "gender", "age")
)
UPLOAD_AUDIT_SQL = (
    f"WITH accepted AS ({_ACCEPTED}), written AS ({_FILE_CELLS}), "
    "stored AS (SELECT row_key, family, qualifier, value, version FROM cell_store "
    "UNION ALL SELECT row_key, family, qualifier, value, version FROM written), "
    f"current AS ({_CURRENT.format(src='stored')}), "
    "t AS (SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted, "
    f"count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM ({_PARSED}) GROUP BY source_file), "
    "k AS (SELECT source_file, count(DISTINCT row_key) AS row_keys, count(DISTINCT row_key) FILTER "
    "(WHERE encode(row_key) NOT IN (SELECT row_key FROM cell_store)) AS new_keys FROM accepted GROUP BY source_file), "
    "l AS (SELECT source_file, count(DISTINCT (row_key, qualifier)) AS live_cells FROM written "
    "SEMI JOIN current USING (row_key, family, qualifier, value, version) GROUP BY source_file) "
    "SELECT source_file, lines, accepted, rejected, coalesce(row_keys, 0) AS row_keys, coalesce(new_keys, 0) AS new_keys, "
    "coalesce(live_cells, 0) AS live_cells FROM t LEFT JOIN k USING (source_file) LEFT JOIN l USING (source_file)"
)


def cell_bulk_export(spark: SparkSession, root: str) -> DataFrame:
    """Write all current cells as sorted files by key range and return what each range holds."""
    return export_regions(_store(spark, root), new_run_dir(spark, "bulk-export"))
