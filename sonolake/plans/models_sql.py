"""DuckDB reference SQL for the rows and naive baselines used to evaluate the models."""

FORECAST_BASELINES = """
WITH training AS (FROM noise_level_h WHERE ts_hour_kst < '2024-02-01'),
latest AS (SELECT station_id, arg_max(laeq, ts_hour_kst) AS level FROM training GROUP BY ALL HAVING count(*) >= 168),
latest_by_hour AS (
    SELECT station_id, hour(ts_hour_kst) AS clock_hour, arg_max(laeq, ts_hour_kst) AS level FROM training GROUP BY ALL
)
SELECT station_id, ts_hour_kst, laeq, coalesce(latest_by_hour.level, latest.level) AS baseline
FROM (SELECT *, hour(ts_hour_kst) AS clock_hour FROM noise_level_h)
JOIN latest USING (station_id) LEFT JOIN latest_by_hour USING (station_id, clock_hour)
WHERE ts_hour_kst >= '2024-02-01' AND ts_hour_kst < '2024-02-08'
"""

NIGHT_BASELINES = """
WITH days AS (
    SELECT *, CASE WHEN laeq_night IS NULL THEN 'missing' WHEN day(d_kst) % 5 = 0 THEN 'test' END AS role
    FROM noise_level_d WHERE laeq_day IS NOT NULL
)
SELECT station_id, d_kst, role, laeq_night,
    laeq_day + (SELECT coalesce(avg(laeq_night - laeq_day), 0) FROM days WHERE role IS NULL) AS baseline
FROM days WHERE role IS NOT NULL
"""

READINGS_TO_SCORE = """
SELECT station_id, ts_utc, first(db_level ORDER BY received_at, message_id) AS first_level,
    first_level - last(db_level ORDER BY received_at, message_id) >= 10 AS is_retracted
FROM reading_feed WHERE station_id IS NOT NULL AND ts_utc IS NOT NULL AND db_level IS NOT NULL
GROUP BY station_id, ts_utc HAVING min(received_at) >= TIMESTAMPTZ '2024-03-01 15:00:00+00'
"""
