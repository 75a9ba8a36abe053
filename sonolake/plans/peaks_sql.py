"""DuckDB reference SQL for the peak queries."""

from sonolake.plans.shared_sql import hourly_levels, leq, peaks

PEAK_REPORT = peaks(
    "(FROM noise_level_h WHERE ts_hour_kst >= '2024-01-10' AND ts_hour_kst < '2024-02-03')"
)

PEAKS_FROM_READINGS = peaks(f"({hourly_levels('noise_reading')})")

GLOBAL_PEAKS = f"SELECT * EXCLUDE (kind) FROM ({peaks('noise_level_h')}) WHERE kind = 'global_peak'"

PEAK_HOUR_DISTRIBUTION = f"""
WITH by_hour AS (
    SELECT station_id, hour_kst, count(*) AS n_days, max(laeq) AS max_laeq
    FROM ({peaks("noise_level_h")}) WHERE kind = 'day_peak' GROUP BY ALL
)
SELECT *, n_days / sum(n_days) OVER (PARTITION BY station_id) AS share,
    row_number() OVER (PARTITION BY station_id ORDER BY n_days DESC, hour_kst) = 1 AS is_usual
FROM by_hour
"""

LOUD_EPISODES = f"""
WITH loud AS (
    SELECT *, lag(ts_hour_kst) OVER (PARTITION BY station_id ORDER BY ts_hour_kst) AS previous
    FROM noise_level_h WHERE laeq >= 70
),
numbered AS (
    SELECT *, sum(if(ts_hour_kst = previous + INTERVAL 1 HOUR, 0, 1))
        OVER (PARTITION BY station_id ORDER BY ts_hour_kst) AS episode
    FROM loud
)
SELECT station_id, min(ts_hour_kst) AS first_hour, max(ts_hour_kst) AS last_hour, count(*)::INTEGER AS n_hours,
    {leq("laeq")} AS leq, max(laeq) AS peak_laeq, first(ts_hour_kst ORDER BY laeq DESC, ts_hour_kst) AS peak_hour
FROM numbered GROUP BY station_id, episode HAVING count(*) >= 3
"""
