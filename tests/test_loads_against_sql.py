"""Check the stored results of each load mode against reference SQL run on the decoded sheets."""

from functools import partial

import pytest

from sonolake.plans import loads, loads_sql
from sonolake.sources import workbooks
from sonolake.sources.folder import TableFolder
from tests.compare import assert_same_rows, run_in_duckdb


def first_load_with_distinct_ids(spark, folder):
    readings = loads.ingest_workbooks(spark, folder).toArrow()
    assert len(readings["reading_id"].unique()) == readings.num_rows
    assert len(readings["station_id"].unique()) == len(
        readings["station_name"].unique()
    )
    return readings.drop_columns(["station_id", "reading_id"])


CASES = {
    "stream": (loads.ingest_stream, loads_sql.HOURS_LOADED_BY_ARRIVAL),
    "first": (first_load_with_distinct_ids, loads_sql.LOADED_READINGS),
    "merge": (loads.ingest_workbooks_merge, loads_sql.TOTALS_AFTER_LOAD),
    "peaks": (loads.workbooks_to_peak_report, loads_sql.LOADED_PEAKS),
    "map": (loads.workbooks_to_station_map, loads_sql.LOADED_MARKERS),
    **{
        f"restart after {table}": (
            partial(loads.ingest_restart, stop_after=table),
            loads_sql.LOADED_DATES,
        )
        for table in ("stations", "noise_reading", "noise_level_h")
    },
}


def compare(spark, folder, case):
    query, reference_sql = CASES[case]
    sheet_rows_df = workbooks.sheet_rows(
        workbooks.decode_workbooks(TableFolder(spark, folder).workbooks)
    )
    assert_same_rows(
        query(spark, folder),
        run_in_duckdb(folder, reference_sql, sheet_rows=sheet_rows_df.toArrow()),
    )


@pytest.mark.parametrize("case", CASES)
def test_load_matches_reference_sql(comparisons, case):
    comparisons[case].result()
