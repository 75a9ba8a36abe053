"""DuckDB reference SQL for the data quality queries."""

from sonolake.plans.levels_sql import DAILY_LEVELS_FROM_READINGS, HOURLY_LAEQ
from sonolake.plans.shared_sql import LOCAL_READINGS


def _constraint_audit_sql(
    table: str, key_cols: list[str], required_cols: list[str], *extra_rules: str
) -> str:
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
    violation_predicates = {
        "unique": f"copy_no > 1 AND {key_not_null}",
        "not_null": " OR ".join(f"{name} IS NULL" for name in key_cols + required_cols),
        "foreign_key": "station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM stations)",
        "allowed_value": "part_of_day NOT IN ('day', 'night')",
    }
    numbered_sql = f"(SELECT *, row_number() OVER (PARTITION BY {', '.join(key_cols)}) AS copy_no FROM {table})"
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS n_rows, "
        f"count(*) FILTER ({violation_predicates[rule]}) AS n_violations FROM {numbered_sql}\n"
        for rule in ("unique", "not_null", *extra_rules)
    )


CONSTRAINT_AUDIT = " UNION ALL ".join(
    [
        _constraint_audit_sql("stations", ["name"], ["station_id", "geom"]),
        _constraint_audit_sql(
            "noise_reading",
            ["station_id", "ts_utc"],
            ["db_level"],
            "foreign_key",
            "allowed_value",
        ),
        _constraint_audit_sql(
            "reading_feed",
            ["station_id", "ts_utc"],
            ["db_level"],
            "foreign_key",
            "allowed_value",
        ),
        _constraint_audit_sql(
            "noise_level_h", ["station_id", "ts_hour_kst"], ["laeq"], "foreign_key"
        ),
        _constraint_audit_sql(
            "noise_level_d", ["station_id", "d_kst"], [], "foreign_key"
        ),
    ]
)

RECONCILE_DAILY_LEVELS = f"""
SELECT station_id, d_kst, published.laeq_day - computed.laeq_day AS day_diff,
    published.laeq_night - computed.laeq_night AS night_diff,
    CASE WHEN computed.station_id IS NULL THEN 'no_readings'
        WHEN published.station_id IS NULL THEN 'not_published'
        WHEN day_diff IS NULL AND night_diff IS NULL THEN 'not_comparable'
        WHEN abs(day_diff) > 1 OR abs(night_diff) > 1 THEN 'differs'
        ELSE 'agrees' END AS status
FROM noise_level_d published FULL JOIN ({DAILY_LEVELS_FROM_READINGS}) computed USING (station_id, d_kst)
"""

HOURLY_ROLLUP_DRIFT = f"""
WITH hours AS (
    SELECT station_id, ts_hour_kst, abs(kept.laeq - fresh.laeq) AS difference,
        CASE WHEN kept.laeq IS NULL THEN 'missing' WHEN fresh.laeq IS NULL THEN 'unbacked'
            WHEN kept.laeq = fresh.laeq AND kept.n_samples = fresh.n_samples THEN 'current' ELSE 'stale' END AS state
    FROM noise_level_h kept FULL JOIN ({HOURLY_LAEQ}) fresh USING (station_id, ts_hour_kst)
)
SELECT station_id, ts_hour_kst::DATE AS d_kst, count(*) FILTER (state = 'missing') AS n_missing,
    count(*) FILTER (state = 'unbacked') AS n_unbacked, count(*) FILTER (state = 'current') AS n_current,
    count(*) FILTER (state = 'stale') AS n_stale, max(difference) AS max_abs_diff
FROM hours GROUP BY ALL
"""

STAGED_ROW_OUTCOMES = """
WITH staged AS (
    SELECT 'staged_readings' AS table_name, path, station_name, d_kst, hour_label, db_level FROM staged_readings
    UNION ALL SELECT 'staged_hour_levels', path, station_name, d_kst, hour_label, laeq FROM staged_hour_levels
    UNION ALL SELECT 'staged_day_night', path, station_name, d_kst, 1, laeq_day + laeq_night FROM staged_day_night
),
judged AS (
    SELECT table_name, path,
        CASE WHEN station_name IS NULL OR d_kst IS NULL OR hour_label IS NULL OR db_level IS NULL THEN 'missing'
            WHEN hour_label NOT BETWEEN 1 AND 24 THEN 'label'
            WHEN station_name NOT IN (SELECT name FROM stations) THEN 'unknown' ELSE 'usable' END AS outcome
    FROM staged
)
SELECT table_name, path, count(*) FILTER (outcome = 'usable') AS n_usable,
    count(*) FILTER (outcome = 'missing') AS n_missing_value, count(*) FILTER (outcome = 'label') AS n_bad_hour_label,
    count(*) FILTER (outcome = 'unknown') AS n_unknown_station
FROM judged GROUP BY ALL
"""

CORRECTION_HISTORY = """
WITH versions AS (
    SELECT station_name, d_kst, hour_label, path, max(db_level) AS db_level FROM staged_readings
    WHERE station_name IS NOT NULL AND d_kst IS NOT NULL AND db_level IS NOT NULL AND hour_label BETWEEN 1 AND 24
    GROUP BY ALL
)
SELECT station_name, d_kst, hour_label, path, (row_number() OVER files)::INTEGER AS version_no, db_level,
    lag(path) OVER files AS previous_path, lag(db_level) OVER files AS previous_level
FROM versions WINDOW files AS (PARTITION BY station_name, d_kst, hour_label ORDER BY path)
QUALIFY db_level <> previous_level
"""

STATION_COVERAGE = f"""
WITH days AS (
    SELECT station_id, month_start, d_kst, count(DISTINCT hour_local) AS hours FROM {LOCAL_READINGS} GROUP BY ALL
),
expected AS (SELECT station_id, unnest((SELECT list(DISTINCT month_start) FROM days)) AS month_start FROM stations)
SELECT station_id, month_start, coalesce(sum(hours), 0)::BIGINT AS n_hours,
    count(*) FILTER (hours = 24) AS n_full_days, n_hours / (24 * day(last_day(month_start))) AS coverage
FROM expected LEFT JOIN days USING (station_id, month_start) GROUP BY station_id, month_start
"""

READING_GAPS = """
SELECT station_id, lag(ts_utc) OVER series AS gap_start, ts_utc AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
    lag(db_level) OVER series AS level_before, db_level AS level_after
FROM noise_reading WINDOW series AS (PARTITION BY station_id ORDER BY ts_utc, reading_id)
QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
"""

STUCK_SENSOR_RUNS = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts_utc, reading_id)
        - row_number() OVER (PARTITION BY station_id, db_level ORDER BY ts_utc, reading_id) AS run
    FROM noise_reading
)
SELECT station_id, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts, count(*) AS n_readings, db_level
FROM numbered GROUP BY station_id, db_level, run HAVING count(*) >= 6
"""

FILL_HOURLY_GAPS = """
WITH pairs AS (
    SELECT *, lead(laeq) OVER series AS next_laeq,
        (epoch_us(lead(ts_hour_kst) OVER series) - epoch_us(ts_hour_kst)) / 3600000000 AS hours
    FROM noise_level_h WINDOW series AS (PARTITION BY station_id ORDER BY ts_hour_kst)
)
SELECT station_id, ts_hour_kst, laeq::DOUBLE AS laeq, false AS is_filled FROM noise_level_h
UNION ALL
SELECT station_id, ts_hour_kst + to_hours(step), laeq + (next_laeq - laeq) * step / hours, true
FROM (SELECT *, unnest(range(1, hours::INTEGER)) AS step FROM pairs WHERE hours IN (2, 3, 4))
"""
