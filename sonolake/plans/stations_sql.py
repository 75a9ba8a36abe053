"""DuckDB SQL reference implementations of the station registry queries."""

REGISTER_STATIONS = """
WITH unseen AS (
    (SELECT station_name AS name FROM staged_readings UNION SELECT station_name FROM staged_day_night)
    EXCEPT SELECT name FROM stations
)
SELECT name, station_id, geom.lon AS lon, geom.lat AS lat, false AS is_new FROM stations
UNION ALL
SELECT name, (SELECT coalesce(max(station_id), 0) FROM stations) + row_number() OVER (ORDER BY name),
    126.978, 37.5665, true
FROM unseen WHERE name IS NOT NULL
"""

UPDATE_COORDINATES = """
WITH newest AS (
    FROM station_coords WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND isfinite(lon + lat)
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY survey_id DESC) = 1
)
SELECT station_id, name, coalesce(newest.lon, geom.lon) AS lon, coalesce(newest.lat, geom.lat) AS lat,
    survey_id IS NOT NULL AS surveyed
FROM stations LEFT JOIN newest USING (station_id)
"""

_ROW_COUNT_COLUMNS = """
    station_id IN (SELECT station_id FROM stations) AS is_known,
    (SELECT count(*) FROM noise_reading held WHERE held.station_id = asked.station_id) AS n_readings,
    (SELECT count(*) FROM noise_level_h held WHERE held.station_id = asked.station_id) AS n_hours,
    (SELECT count(*) FROM noise_level_d held WHERE held.station_id = asked.station_id) AS n_days
"""

RETIRE_STATIONS = f"""
WITH asked AS (
    SELECT DISTINCT station_id FROM station_requests WHERE request_kind = 'retire' AND station_id IS NOT NULL
)
SELECT station_id,
    CASE WHEN NOT is_known THEN 'unknown' WHEN n_readings > 0 THEN 'refused' ELSE 'retired' END AS outcome,
    n_readings, if(outcome = 'retired', n_hours, 0) AS n_hours_removed,
    if(outcome = 'retired', n_days, 0) AS n_days_removed
FROM (SELECT *, {_ROW_COUNT_COLUMNS} FROM asked)
"""

REKEY_STATIONS = f"""
WITH asked AS (
    SELECT DISTINCT station_id, new_station_id FROM station_requests
    WHERE request_kind = 'rekey' AND station_id IS NOT NULL AND new_station_id IS NOT NULL
),
facts AS (
    SELECT *, new_station_id IN (SELECT station_id FROM stations) OR count(*) OVER (PARTITION BY station_id) > 1
        OR count(*) OVER (PARTITION BY new_station_id) > 1 AS is_contested, {_ROW_COUNT_COLUMNS}
    FROM asked
)
SELECT station_id, new_station_id,
    CASE WHEN NOT is_known THEN 'unknown' WHEN is_contested THEN 'conflict'
        WHEN n_hours + n_days > 0 THEN 'blocked' ELSE 'moved' END AS outcome,
    if(outcome = 'moved', n_readings, 0) AS n_readings_moved
FROM facts
"""
