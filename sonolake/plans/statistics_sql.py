"""DuckDB SQL reference implementations of the statistics queries."""

from sonolake.plans.shared_sql import LOCAL_READINGS, rounded_leq


def _exceedance_levels_sql(group_columns: str) -> str:
    return f"""
    SELECT {group_columns}, n_readings, levels[(9 * n_readings + 9) // 10] AS l10, levels[(n_readings + 1) // 2] AS l50,
        levels[(n_readings + 9) // 10] AS l90
    FROM (SELECT {group_columns}, count(*) AS n_readings, list_sort(list(db_level)) AS levels
        FROM {LOCAL_READINGS} GROUP BY ALL)"""


PERCENTILE_LEVELS = _exceedance_levels_sql("station_id, month_start")

NETWORK_PERCENTILES = _exceedance_levels_sql("month_start, hour_local")

EXACT_ACTIVE_STATIONS = f"""
SELECT grain, date_trunc(grain, d_kst)::DATE AS period_start, count(*) AS n_readings,
    count(DISTINCT station_id) AS n_active, count(DISTINCT station_id) FILTER (db_level >= 75) AS n_loud
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {LOCAL_READINGS}) GROUP BY ALL
"""

HOURLY_OUTLIERS = """
WITH hours AS (SELECT *, hour(ts_hour_kst) AS clock_hour FROM noise_level_h),
usual AS (
    SELECT station_id, clock_hour, list_sort(list(laeq))[(count(*) + 1) // 2] AS usual_laeq
    FROM hours GROUP BY ALL HAVING count(*) >= 10
),
spread AS (
    SELECT station_id, clock_hour, usual_laeq, list_sort(list(abs(laeq - usual_laeq)))[(count(*) + 1) // 2] AS mad
    FROM hours JOIN usual USING (station_id, clock_hour) GROUP BY ALL
)
SELECT station_id, ts_hour_kst, laeq, usual_laeq, mad, if(laeq > usual_laeq, 'loud', 'quiet') AS direction
FROM hours JOIN spread USING (station_id, clock_hour) WHERE mad > 0 AND abs(laeq - usual_laeq) > 5 * mad
"""

MONTHLY_CHANGE = f"""
WITH months AS (
    SELECT station_id, date_trunc('month', d_kst)::DATE AS month_start,
        {rounded_leq("laeq_day")} AS leq_day, {rounded_leq("laeq_night")} AS leq_night
    FROM noise_level_d GROUP BY ALL
)
SELECT later.*, later.leq_day - earlier.leq_day AS day_change, later.leq_night - earlier.leq_night AS night_change
FROM months later LEFT JOIN months earlier
    ON earlier.station_id = later.station_id AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
"""

LIMIT_EXCEEDANCE = """
SELECT station_id, date_trunc('month', d_kst)::DATE AS month_start,
    count(laeq_day) AS n_days, count(*) FILTER (laeq_day > 65) AS n_days_over,
    count(laeq_night) AS n_nights, count(*) FILTER (laeq_night > 55) AS n_nights_over,
    count(*) FILTER (laeq_day > 65 AND laeq_night > 55) AS n_both_over,
    greatest(
        max(laeq_day - 65) FILTER (laeq_day > 65), max(laeq_night - 55) FILTER (laeq_night > 55)
    )::DECIMAL(7,2) AS max_excess
FROM noise_level_d GROUP BY ALL
"""

LEVEL_TRENDS = """
WITH days AS (
    SELECT station_id, d_kst, laeq_day::DOUBLE AS y, d_kst - min(d_kst) OVER (PARTITION BY station_id) AS x
    FROM noise_level_d WHERE laeq_day IS NOT NULL
)
SELECT station_id, count(*) AS n_days, min(d_kst) AS first_date, regr_intercept(y, x) AS start_level,
    regr_intercept(y, x) + regr_slope(y, x) * max(x) AS end_level, 30 * regr_slope(y, x) AS db_per_30_days
FROM days GROUP BY station_id HAVING count(*) >= 14
"""

LEVEL_SHIFTS = """
WITH days AS (SELECT station_id, d_kst, (laeq_day * 100)::BIGINT AS y FROM noise_level_d WHERE laeq_day IS NOT NULL),
splits AS (
    SELECT station_id, d_kst AS shift_date, count(*) OVER earlier AS n_before, count(*) OVER later AS n_after,
        sum(y) OVER earlier AS sum_before, sum(y) OVER later AS sum_after
    FROM days
    WINDOW earlier AS (PARTITION BY station_id ORDER BY d_kst ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY station_id ORDER BY d_kst ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
best AS (
    FROM splits WHERE n_before >= 7 AND n_after >= 7
    QUALIFY row_number() OVER (
        PARTITION BY station_id
        ORDER BY (sum_before * sum_before * n_after + sum_after * sum_after * n_before) * 1000000000000
            // (n_before * n_after) DESC, shift_date
    ) = 1
)
SELECT station_id, shift_date, n_before, n_after,
    sum_before / n_before / 100 AS mean_before, sum_after / n_after / 100 AS mean_after
FROM best WHERE abs(sum_before * n_after - sum_after * n_before) >= 200 * n_before * n_after
"""
