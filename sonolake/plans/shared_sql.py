"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference SQL favours readability over scalability because it serves as an independent check of the Spark plans.
"""


def leq(level: str, where: str = "true") -> str:
    """Return SQL for the equivalent continuous sound level (Leq) of the rows matching ``where``."""
    return f"10 * log10(avg(pow(10, {level}::DOUBLE / 10)) FILTER ({where}))"


def rounded_leq(level: str, where: str = "true") -> str:
    return f"round({leq(level, where)}, 2)::DECIMAL(6,2)"


def mean_to_tenths(level: str) -> str:
    """Return SQL for the exact mean of two-decimal levels, rounded half away from zero to one decimal place."""
    total = f"sum(({level} * 100)::BIGINT)"
    n = f"count({level})"
    return f"((sign({total}) * ((abs({total}) + 5 * {n}) // (10 * {n})))::BIGINT * 0.1)::DECIMAL(6,1)"


def distance(a: str, b: str) -> str:
    """Return SQL for the haversine distance in metres between two relations' ``lon`` and ``lat`` coordinates."""
    return (
        f"2 * 6371000 * asin(sqrt(least(1, pow(sin(radians({b}.lat - {a}.lat) / 2), 2)"
        f" + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))"
    )


def hourly_levels(readings: str) -> str:
    return f"""
    SELECT station_id, date_trunc('hour', timezone('Asia/Seoul', ts_utc)) AS ts_hour_kst,
        count(*)::INTEGER AS n_samples, {rounded_leq("db_level")} AS laeq
    FROM {readings} GROUP BY ALL"""


def peaks(hourly: str) -> str:
    """Return SQL for each station's daily and global peaks in a relation of hourly levels."""
    return f"""
    SELECT station_id, kind, ts_hour_kst::DATE AS d_kst, hour(ts_hour_kst)::INTEGER AS hour_kst, laeq
    FROM (SELECT *, unnest(['day_peak', 'global_peak']) AS kind FROM {hourly})
    QUALIFY row_number() OVER (
        PARTITION BY station_id, kind, if(kind = 'day_peak', ts_hour_kst::DATE, NULL)
        ORDER BY laeq DESC, ts_hour_kst
    ) = 1"""


SOURCE_MONTH = "date_trunc('month', timezone('UTC', ts_utc))::DATE"

LOCAL_READINGS = """(
    SELECT *, timezone('Asia/Seoul', ts_utc) AS local_time, local_time::DATE AS d_kst,
        hour(local_time)::INTEGER AS hour_local, date_trunc('month', local_time)::DATE AS month_start,
        if(hour_local BETWEEN 6 AND 20, 'day', 'night') AS day_part
    FROM noise_reading
)"""

LOCATED_STATIONS = """(
    SELECT station_id, geom.lon AS lon, geom.lat AS lat FROM stations
    WHERE geom.lon BETWEEN -180 AND 180 AND geom.lat BETWEEN -90 AND 90 AND isfinite(geom.lon + geom.lat)
        AND NOT (geom.lon = 126.978 AND geom.lat = 37.5665)
)"""
