"""DDL schemas for the stored tables and their input datasets.

A ``timestamp`` is an instant. A ``timestamp_ntz`` is a wall-clock time: local in ``_kst`` columns, otherwise UTC.
"""

STATIONS = "station_id bigint, name string, geom struct<lon: double, lat: double>"
READINGS = "reading_id bigint, station_id bigint, ts_utc timestamp, db_level decimal(5,2), part_of_day string"
HOURLY = (
    "station_id bigint, ts_hour_kst timestamp_ntz, n_samples int, laeq decimal(6,2), "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)
DAILY = (
    "station_id bigint, d_kst date, laeq_day decimal(6,2), laeq_night decimal(6,2), "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)

WORKBOOKS = "path string, modified_at timestamp, content binary"
SHEET_ROWS = (
    "path string, sheet string, sheet_idx int, row_idx int, cells array<string>"
)
STAGED_READINGS = "path string, station_name string, d_kst date, hour_label int, db_level decimal(5,2)"
STAGED_DAY_NIGHT = "path string, station_name string, d_kst date, laeq_day decimal(6,2), laeq_night decimal(6,2)"
STAGED_HOUR_LEVELS = (
    "path string, station_name string, d_kst date, hour_label int, laeq decimal(6,2)"
)
FEED = (
    "message_id bigint, station_id bigint, ts_utc timestamp, db_level decimal(5,2), part_of_day string, "
    "received_at timestamp"
)
COORDINATES = "survey_id bigint, station_id bigint, lon double, lat double"
POSITIONS = "survey_id bigint, name string, lon double, lat double"
REQUESTS = (
    "request_id bigint, request_kind string, station_id bigint, new_station_id bigint"
)
