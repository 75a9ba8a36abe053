"""DuckDB SQL reference implementations of the level queries."""

from sonolake.plans.shared_sql import (
    LOCAL_READINGS,
    SOURCE_MONTH,
    hourly_levels,
    leq,
    rounded_leq,
)

READINGS_IN_RANGE = f"""
SELECT *, {SOURCE_MONTH} AS src_month FROM noise_reading
WHERE ts_utc >= TIMESTAMPTZ '2024-01-28 15:00:00+00' AND ts_utc < TIMESTAMPTZ '2024-02-04 15:00:00+00'
"""

HOURLY_LAEQ = hourly_levels("noise_reading")

MONTHLY_LEQ = f"""
SELECT name, {SOURCE_MONTH} AS month_start, {leq("db_level")} AS leq_month
FROM noise_reading JOIN stations USING (station_id) GROUP BY ALL
"""

HOUR_OF_DAY_LEQ = f"""
SELECT name, hour_local, {leq("db_level")} AS leq_by_hour
FROM {LOCAL_READINGS} JOIN stations USING (station_id) GROUP BY ALL
"""

DAILY_LEVELS_FROM_READINGS = f"""
SELECT station_id, d_kst,
    count(*) FILTER (day_part = 'day') AS n_day,
    count(*) FILTER (day_part = 'night') AS n_night,
    {rounded_leq("db_level", "day_part = 'day'")} AS laeq_day,
    {rounded_leq("db_level", "day_part = 'night'")} AS laeq_night,
    {rounded_leq("db_level")} AS laeq_24h
FROM {LOCAL_READINGS} GROUP BY ALL
"""

DAY_NIGHT_LEQ_TOTALS = f"""
WITH by_period AS (SELECT *, unnest([strftime(month_start, '%Y-%m'), 'all']) AS period FROM {LOCAL_READINGS}),
by_part AS (SELECT station_id, period, unnest([day_part, 'all']) AS day_part, db_level FROM by_period)
SELECT station_id, period, day_part, count(*) AS n_readings, max(db_level) AS max_level, {leq("db_level")} AS leq
FROM by_part GROUP BY ALL
"""

WEEKDAY_WEEKEND_PROFILE = f"""
SELECT station_id, hour_local,
    count(*) FILTER (isodow(d_kst) <= 5) AS n_weekday,
    count(*) FILTER (isodow(d_kst) > 5) AS n_weekend,
    {rounded_leq("db_level", "isodow(d_kst) <= 5")} AS leq_weekday,
    {rounded_leq("db_level", "isodow(d_kst) > 5")} AS leq_weekend,
    leq_weekend - leq_weekday AS weekend_diff
FROM {LOCAL_READINGS} GROUP BY station_id, hour_local
"""

LOUDEST_STATIONS = f"""
WITH levels AS (
    SELECT month_start, day_part, station_id, name, count(*) AS n_readings, {rounded_leq("db_level")} AS leq
    FROM {LOCAL_READINGS} JOIN stations USING (station_id) GROUP BY ALL
)
SELECT month_start, day_part,
    (row_number() OVER (PARTITION BY month_start, day_part ORDER BY leq DESC, station_id))::INTEGER AS place,
    station_id, name, n_readings, leq
FROM levels QUALIFY place <= 10
"""

WEEKLY_LEQ_FROM_HOURLY = f"""
SELECT station_id, date_trunc('week', ts_hour_kst)::DATE AS week_start, count(*) AS n_hours,
    sum(weight)::BIGINT AS total_weight, {leq("laeq")} AS leq_by_time,
    10 * log10(sum(weight * pow(10, laeq::DOUBLE / 10)) / sum(weight)) AS leq_by_samples
FROM (SELECT *, if(n_samples >= 1, n_samples, 1) AS weight FROM noise_level_h) GROUP BY ALL
"""

DAILY_LDEN = f"""
WITH periods AS (
    SELECT station_id, ts_hour_kst::DATE AS d_kst, count(*)::INTEGER AS n_hours,
        {leq("laeq", "hour(ts_hour_kst) BETWEEN 7 AND 18")} AS l_day,
        {leq("laeq", "hour(ts_hour_kst) BETWEEN 19 AND 22")} AS l_evening,
        {leq("laeq", "hour(ts_hour_kst) NOT BETWEEN 7 AND 22")} AS l_night
    FROM noise_level_h GROUP BY ALL
)
SELECT *, 10 * log10(
    (12 * pow(10, l_day / 10) + 4 * pow(10, (l_evening + 5) / 10) + 8 * pow(10, (l_night + 10) / 10)) / 24
) AS lden
FROM periods
"""

ROLLING_24H_LEQ = """
SELECT station_id, ts_hour_kst, (count(*) OVER last_day)::INTEGER AS n_hours,
    10 * log10(avg(pow(10, laeq::DOUBLE / 10)) OVER last_day) AS leq_24h, max(laeq) OVER last_day AS max_24h
FROM noise_level_h
WINDOW last_day AS (
    PARTITION BY station_id ORDER BY epoch_us(ts_hour_kst) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
"""
