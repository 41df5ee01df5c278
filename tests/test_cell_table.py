import pytest

from tests.oracle import assert_same, duck
from tidepool.plans import cell_table as q

CASES = [
    (q.delimited_ingest, q.DELIMITED_INGEST_SQL),
    (q.delimited_rejects, q.DELIMITED_REJECTS_SQL),
    (q.rows_to_cells, q.ROWS_TO_CELLS_SQL),
    (q.cell_table_scan, q.CELL_TABLE_SCAN_SQL),
    (q.cells_to_rows, q.CELLS_TO_ROWS_SQL),
    (q.table_row_count, q.TABLE_ROW_COUNT_SQL),
    (q.cell_version_history, q.CELL_VERSION_HISTORY_SQL),
    (q.cell_table_as_of, q.CELL_TABLE_AS_OF_SQL),
    (q.cells_to_wide_map, q.CELLS_TO_WIDE_MAP_SQL),
    (q.cell_table_report, q.CELL_TABLE_REPORT_SQL),
    (q.cell_table_compaction, q.CELL_TABLE_COMPACTION_SQL),
    (q.roster_cell_load, q.ROSTER_CELL_LOAD_SQL),
    (q.roster_load_changes, q.ROSTER_LOAD_CHANGES_SQL),
    (q.roster_row_merge, q.ROSTER_ROW_MERGE_SQL),
    (q.upload_audit, q.UPLOAD_AUDIT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, fn, sql, which):
    root = f"{data_dir}/{which}"
    assert_same(fn(spark, root), duck(root), sql)
