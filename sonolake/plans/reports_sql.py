"""DuckDB reference SQL for the report contents."""

from sonolake.plans.shared_sql import SOURCE_MONTH, peaks


def _report_sql(relation: str, order_by: str, columns: str) -> str:
    return f"""
    SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY {order_by}) AS row_no, name, {columns}
    FROM {relation} JOIN stations USING (station_id)"""


READINGS_REPORT = _report_sql(
    "noise_reading",
    "reading_id",
    f"timezone('UTC', ts_utc) AS ts_utc, db_level, part_of_day, {SOURCE_MONTH} AS src_month",
)

HOURLY_REPORT = _report_sql(
    "noise_level_h", "ts_hour_kst", "ts_hour_kst, n_samples, laeq"
)

DAILY_REPORT = _report_sql("noise_level_d", "d_kst", "d_kst, laeq_day, laeq_night")

PEAKS_REPORT = _report_sql(
    f"({peaks('noise_level_h')})",
    "kind = 'global_peak', d_kst",
    "d_kst, hour_kst, laeq, kind AS peak_type",
)

REPORT_ROW_COUNTS = f"""
WITH written AS (
    SELECT station_id, 'readings' AS report FROM noise_reading
    UNION ALL SELECT station_id, 'hourly' FROM noise_level_h
    UNION ALL SELECT station_id, 'daily' FROM noise_level_d
    UNION ALL SELECT station_id, 'peaks' FROM ({peaks("noise_level_h")})
),
sheets AS (SELECT station_id, unnest(['readings', 'hourly', 'daily', 'peaks']) AS report, name FROM stations)
SELECT sheets.*, count(written.station_id) AS n_rows
FROM sheets LEFT JOIN written USING (station_id, report) GROUP BY ALL
"""

_HOUR_COLUMNS = ", ".join(
    f"arg_min(laeq, ts_hour_kst) FILTER (hour(ts_hour_kst) = {hour}) AS h{hour + 1:02}"
    for hour in range(24)
)

MONTHLY_GRIDS = f"""
WITH wide AS (SELECT station_id, ts_hour_kst::DATE AS d_kst, {_HOUR_COLUMNS} FROM noise_level_h GROUP BY ALL)
SELECT station_id, d_kst, name, wide.* EXCLUDE (station_id, d_kst), laeq_day, laeq_night
FROM wide FULL JOIN noise_level_d USING (station_id, d_kst) JOIN stations USING (station_id)
"""
