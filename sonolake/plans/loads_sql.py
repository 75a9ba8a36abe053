"""DuckDB reference SQL for the workbook loads.

SQL cannot read workbooks, so these queries expect ``sheet_rows`` to hold the decoded ``workbooks``. Surrogate
keys are omitted because a load does not guarantee their values.
"""

from sonolake.plans.maps_sql import MARKER_COLUMNS
from sonolake.plans.shared_sql import SOURCE_MONTH, hourly_levels, mean_to_tenths, peaks
from sonolake.plans.sheets_sql import PARSED_SHEETS
from sonolake.plans.stations_sql import UPDATE_COORDINATES


def _load_ctes(dedup_order: str) -> str:
    return f"""{PARSED_SHEETS},
    accepted AS (SELECT path, modified_at FROM verdicts JOIN workbooks USING (path) WHERE status = 'ok'),
    loaded_hours AS (
        SELECT *, d_kst + to_hours(hour_label - 1) AS ts_hour_kst, timezone('Asia/Seoul', ts_hour_kst) AS ts_utc
        FROM hourly JOIN accepted USING (path)
        QUALIFY row_number() OVER (PARTITION BY station_name, d_kst, hour_label ORDER BY {dedup_order}) = 1
    ),
    loaded_days AS (
        FROM daily JOIN accepted USING (path)
        QUALIFY row_number() OVER (PARTITION BY station_name, d_kst ORDER BY {dedup_order}) = 1
    )"""


LOADED_READINGS = f"""{_load_ctes("path DESC")}
SELECT station_name, ts_utc, db_level, if(hour_label BETWEEN 7 AND 21, 'day', 'night') AS part_of_day,
    {SOURCE_MONTH} AS src_month
FROM loaded_hours
"""

LOADED_DATES = f"""{_load_ctes("path DESC")}
SELECT station_name, d_kst, count(db_level) AS n_readings, count(db_level) AS n_hours,
    max(db_level)::DECIMAL(6,2) AS max_laeq, laeq_day, laeq_night
FROM loaded_hours FULL JOIN loaded_days USING (station_name, d_kst) GROUP BY ALL
"""

LOADED_PEAKS = f"""{_load_ctes("path DESC")},
named AS (SELECT station_name AS station_id, ts_hour_kst, db_level::DECIMAL(6,2) AS laeq FROM loaded_hours)
SELECT * RENAME (station_id AS station_name) FROM ({peaks("named")})
"""

HOURS_LOADED_BY_ARRIVAL = f"""{_load_ctes("modified_at DESC, path DESC")}
SELECT station_name, ts_hour_kst, 1 AS n_samples, db_level::DECIMAL(6,2) AS laeq, laeq_day, laeq_night
FROM loaded_hours LEFT JOIN loaded_days USING (station_name, d_kst)
"""

LOADED_MARKERS = f"""{_load_ctes("path DESC")},
points AS (
    SELECT name AS station_name, arg_max(geom, station_id) AS geom FROM stations
    WHERE geom.lon BETWEEN -180 AND 180 AND geom.lat BETWEEN -90 AND 90 GROUP BY name
),
summary AS (
    SELECT station_name, geom IS NOT NULL AS positioned, coalesce(geom.lat, 37.5665) AS lat,
        coalesce(geom.lon, 126.978) AS lon, count(db_level) AS n_readings, count(laeq_day) AS n_days,
        {mean_to_tenths("laeq_day")} AS laeq_day, {mean_to_tenths("laeq_night")} AS laeq_night
    FROM (FROM loaded_hours UNION ALL BY NAME FROM loaded_days) LEFT JOIN points USING (station_name) GROUP BY ALL
)
SELECT * EXCLUDE (name), {MARKER_COLUMNS}, avg(lat) OVER () AS center_lat, avg(lon) OVER () AS center_lon
FROM (SELECT *, station_name AS name FROM summary)
"""


def _file_ledger_sql(dedup_order: str) -> str:
    aliases = {
        "hourly": "n_hourly",
        "daily": "n_daily",
        "loaded_hours": "n_hourly_won",
        "loaded_days": "n_daily_won",
    }
    counts = (
        f"(SELECT count(*) FROM {cte} WHERE path = accepted.path) AS {alias}"
        for cte, alias in aliases.items()
    )
    return f"{_load_ctes(dedup_order)} SELECT path, {', '.join(counts)} FROM accepted"


ACCEPTED_FILES_BY_PATH = _file_ledger_sql("path DESC")
ACCEPTED_FILES_BY_ARRIVAL = _file_ledger_sql("modified_at DESC, path DESC")

TOTALS_AFTER_LOAD = f"""{_load_ctes("path DESC")},
readings AS (
    SELECT DISTINCT ON (station_name, ts_utc) station_name AS station_id, ts_utc, db_level FROM (
        SELECT station_name, ts_utc, db_level, 1 AS priority FROM loaded_hours
        UNION ALL SELECT name, ts_utc, db_level, 2 FROM noise_reading JOIN stations USING (station_id)
    ) ORDER BY priority
),
hours AS (
    SELECT DISTINCT ON (station_id, ts_hour_kst) station_id AS name, laeq FROM (
        SELECT station_id, ts_hour_kst, laeq, 1 AS priority FROM ({hourly_levels("readings")})
        UNION ALL SELECT name, ts_hour_kst, laeq, 2 FROM noise_level_h JOIN stations USING (station_id)
    ) ORDER BY priority
),
days AS (
    SELECT DISTINCT ON (station_name, d_kst) station_name AS name, laeq_day, laeq_night FROM (
        SELECT station_name, d_kst, laeq_day, laeq_night, 1 AS priority FROM loaded_days
        UNION ALL SELECT name, d_kst, laeq_day, laeq_night, 2 FROM noise_level_d JOIN stations USING (station_id)
    ) ORDER BY priority
),
all_rows AS (
    SELECT name FROM stations
    UNION ALL BY NAME SELECT station_id AS name, db_level FROM readings
    UNION ALL BY NAME FROM hours
    UNION ALL BY NAME SELECT *, true AS is_daily FROM days
)
SELECT name AS station_name, station_id IS NULL AS is_new,
    if(station_id IS NULL, 126.978, lon) AS lon, if(station_id IS NULL, 37.5665, lat) AS lat,
    count(db_level) AS n_readings, coalesce(sum(db_level), 0)::DECIMAL(20,2) AS sum_db_level,
    count(laeq) AS n_hours, coalesce(sum(laeq), 0)::DECIMAL(20,2) AS sum_laeq,
    count(is_daily) AS n_days, coalesce(sum(laeq_day), 0)::DECIMAL(20,2) AS sum_laeq_day,
    coalesce(sum(laeq_night), 0)::DECIMAL(20,2) AS sum_laeq_night
FROM all_rows LEFT JOIN ({UPDATE_COORDINATES}) USING (name) GROUP BY ALL
"""
