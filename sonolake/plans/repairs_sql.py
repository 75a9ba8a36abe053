"""DuckDB reference SQL for the repair queries."""

from sonolake.plans.shared_sql import rounded_leq

HOURS_WITHOUT_BAD_READINGS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts_utc, reading_id)
        - row_number() OVER (PARTITION BY station_id, db_level ORDER BY ts_utc, reading_id) AS run
    FROM noise_reading
),
judged AS (
    SELECT *, CASE WHEN db_level NOT BETWEEN 20 AND 140 THEN 'implausible'
        WHEN count(*) OVER (PARTITION BY station_id, db_level, run) >= 6 THEN 'stuck' END AS reason
    FROM numbered
),
hours AS (
    SELECT station_id, date_trunc('hour', timezone('Asia/Seoul', ts_utc)) AS ts_hour_kst,
        count(*) FILTER (reason = 'implausible') AS n_implausible, count(*) FILTER (reason = 'stuck') AS n_stuck,
        (count(*) FILTER (reason IS NULL))::INTEGER AS n_samples, {rounded_leq("db_level", "reason IS NULL")} AS laeq
    FROM judged GROUP BY ALL HAVING count(reason) > 0
)
SELECT hours.*, stored.laeq AS old_laeq FROM hours LEFT JOIN noise_level_h stored USING (station_id, ts_hour_kst)
"""

# DuckDB lacks NFKC normalisation, so ``stations`` must provide the normalised, lower-cased name as ``folded``.
TOTALS_AFTER_STATION_MERGE = r"""
WITH members AS (
    SELECT *, min(station_id) OVER (PARTITION BY regexp_replace(folded, '[\t-\r\x{85}\p{Z}]', '', 'g')) AS survivor_id
    FROM stations
),
stored AS (
    SELECT 'readings' AS kind, station_id, epoch_us(ts_utc) AS moment, reading_id, db_level FROM noise_reading
    UNION ALL BY NAME SELECT 'hours' AS kind, station_id, epoch_us(ts_hour_kst) AS moment, laeq FROM noise_level_h
    UNION ALL BY NAME SELECT 'days' AS kind, station_id, epoch_us(d_kst) AS moment, laeq_day, laeq_night
    FROM noise_level_d
    UNION ALL BY NAME SELECT 'stations' AS kind, station_id, name FROM stations
),
ranked AS (
    SELECT survivor_id, stored.*,
        row_number() OVER (PARTITION BY survivor_id, kind, moment ORDER BY station_id, reading_id) = 1 AS stays
    FROM stored JOIN members USING (station_id)
)
SELECT survivor_id AS station_id, min(name) FILTER (stays) AS name,
    count(*) FILTER (NOT stays AND kind = 'stations') AS n_absorbed,
    count(*) FILTER (NOT stays AND kind <> 'stations') AS n_set_aside,
    count(*) FILTER (stays AND kind = 'readings') AS n_readings,
    coalesce(sum(db_level) FILTER (stays), 0)::DECIMAL(20,2) AS sum_db_level,
    count(*) FILTER (stays AND kind = 'hours') AS n_hours,
    coalesce(sum(laeq) FILTER (stays), 0)::DECIMAL(20,2) AS sum_laeq,
    count(*) FILTER (stays AND kind = 'days') AS n_days,
    coalesce(sum(laeq_day) FILTER (stays), 0)::DECIMAL(20,2) AS sum_laeq_day,
    coalesce(sum(laeq_night) FILTER (stays), 0)::DECIMAL(20,2) AS sum_laeq_night
FROM ranked GROUP BY survivor_id
"""
