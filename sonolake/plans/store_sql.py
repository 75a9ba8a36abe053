"""DuckDB SQL reference implementations of the store queries."""

from sonolake.plans.shared_sql import SOURCE_MONTH, hourly_levels, leq


def _deduplicate_staged_ctes(
    staging_table: str, key_columns: str, valid_predicate: str
) -> str:
    return f"""
    usable AS (
        SELECT staged.*, station_id FROM {staging_table} staged JOIN stations ON name = station_name
        WHERE d_kst IS NOT NULL AND {valid_predicate}
    ),
    winners AS (
        FROM usable WHERE path NOT IN (SELECT path FROM usable GROUP BY path, {key_columns} HAVING count(*) > 1)
        QUALIFY row_number() OVER (PARTITION BY {key_columns} ORDER BY path DESC) = 1
    )"""


_AUDIT_TIMESTAMPS = """
    if(kept.station_id IS NULL, TIMESTAMP '2024-04-15', created_at) AS created_at,
    if(incoming.station_id IS NULL, updated_at, TIMESTAMP '2024-04-15') AS updated_at
"""

NIGHT_LEVELS_BY_STATION = f"""
WITH nights AS (FROM noise_reading WHERE part_of_day = 'night' AND db_level >= 30)
SELECT stations.station_id, name, count(db_level) AS n_readings, {leq("db_level")} AS leq,
    (SELECT max(laeq) FROM noise_level_h hours WHERE hours.station_id = stations.station_id) AS max_hourly,
    (SELECT max(laeq_night) FROM noise_level_d days WHERE days.station_id = stations.station_id) AS max_night
FROM stations LEFT JOIN nights USING (station_id) GROUP BY stations.station_id, name
"""

ROWS_BY_TABLE_AND_MONTH = f"""
SELECT table_name, period, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations FROM (
    SELECT 'stations' AS table_name, 'all' AS period, station_id FROM stations
    UNION ALL SELECT 'noise_reading', strftime({SOURCE_MONTH}, '%Y-%m'), station_id FROM noise_reading
    UNION ALL SELECT 'noise_level_h', strftime(ts_hour_kst, '%Y-%m'), station_id FROM noise_level_h
    UNION ALL SELECT 'noise_level_d', strftime(d_kst, '%Y-%m'), station_id FROM noise_level_d
) GROUP BY ALL
"""

UPSERT_READINGS = f"""
WITH {_deduplicate_staged_ctes("staged_readings", "station_id, d_kst, hour_label", "db_level NOTNULL AND hour_label BETWEEN 1 AND 24")},
incoming AS (
    SELECT station_id, timezone('Asia/Seoul', d_kst + to_hours(hour_label - 1)) AS ts_utc, db_level,
        if(hour_label BETWEEN 7 AND 21, 'day', 'night') AS part_of_day,
        (SELECT coalesce(max(reading_id), 0) FROM noise_reading)
            + 24 * (dense_rank() OVER (ORDER BY station_id, d_kst) - 1) + hour_label AS reading_id
    FROM winners
)
SELECT station_id, ts_utc, coalesce(kept.reading_id, incoming.reading_id) AS reading_id,
    coalesce(incoming.db_level, kept.db_level) AS db_level,
    coalesce(incoming.part_of_day, kept.part_of_day) AS part_of_day, {SOURCE_MONTH} AS src_month,
    CASE WHEN incoming.reading_id IS NULL THEN 'kept' WHEN kept.reading_id IS NULL THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM noise_reading kept FULL JOIN incoming USING (station_id, ts_utc)
"""

REFRESH_HOURLY = f"""
WITH in_range AS (
    FROM noise_reading
    WHERE ts_utc >= TIMESTAMPTZ '2024-01-20 00:30:00+00' AND ts_utc < TIMESTAMPTZ '2024-02-20 00:00:00+00'
)
SELECT station_id, ts_hour_kst, coalesce(incoming.n_samples, kept.n_samples) AS n_samples,
    coalesce(incoming.laeq, kept.laeq) AS laeq, {_AUDIT_TIMESTAMPS}
FROM noise_level_h kept FULL JOIN ({hourly_levels("in_range")}) incoming USING (station_id, ts_hour_kst)
"""

REFRESH_TOUCHED_HOURS = f"""
WITH touched AS (
    FROM ({UPSERT_READINGS})
    QUALIFY bool_or(outcome <> 'kept')
        OVER (PARTITION BY station_id, date_trunc('hour', timezone('Asia/Seoul', ts_utc)))
)
SELECT fresh.*, kept.laeq AS old_laeq
FROM ({hourly_levels("touched")}) fresh LEFT JOIN noise_level_h kept USING (station_id, ts_hour_kst)
"""

UPSERT_DAY_NIGHT = f"""
WITH {_deduplicate_staged_ctes("staged_day_night", "station_id, d_kst", "laeq_day NOTNULL AND laeq_night NOTNULL")}
SELECT station_id, d_kst, coalesce(incoming.laeq_day, kept.laeq_day) AS laeq_day,
    coalesce(incoming.laeq_night, kept.laeq_night) AS laeq_night, {_AUDIT_TIMESTAMPS}
FROM noise_level_d kept FULL JOIN winners incoming USING (station_id, d_kst)
"""

UPSERT_HOURLY_LEVELS = f"""
WITH {_deduplicate_staged_ctes("staged_hour_levels", "station_id, d_kst, hour_label", "laeq NOTNULL AND hour_label BETWEEN 1 AND 24")},
incoming AS (SELECT station_id, d_kst + to_hours(hour_label - 1) AS ts_hour_kst, laeq FROM winners)
SELECT station_id, ts_hour_kst, n_samples, coalesce(incoming.laeq, kept.laeq) AS laeq, {_AUDIT_TIMESTAMPS}
FROM noise_level_h kept FULL JOIN incoming USING (station_id, ts_hour_kst)
"""
