"""DuckDB SQL reference queries for the streaming jobs' expected output after processing the full feed."""

from sonolake.plans.shared_sql import hourly_levels, leq, peaks

_MESSAGES = """(
    SELECT DISTINCT * FROM reading_feed WHERE station_id IS NOT NULL AND ts_utc IS NOT NULL AND db_level IS NOT NULL
)"""

_DEDUPLICATED_READINGS = f"""(
    FROM {_MESSAGES}
    QUALIFY row_number() OVER (PARTITION BY station_id, ts_utc ORDER BY received_at DESC, message_id DESC) = 1
)"""

FEED_VALIDATION_RESULTS = """
SELECT DISTINCT message_id, station_id, ts_utc, db_level,
    CASE WHEN station_id IS NULL OR ts_utc IS NULL OR db_level IS NULL THEN 'missing_value'
        WHEN station_id NOT IN (SELECT station_id FROM stations) THEN 'unknown_station'
        WHEN part_of_day NOT IN ('day', 'night') THEN 'bad_part_of_day'
        ELSE 'accepted' END AS verdict
FROM reading_feed
"""

# The ID of a new reading depends on how the feed is batched, so it is null here.
READINGS_AFTER_FEED = f"""
WITH incoming AS (FROM {_DEDUPLICATED_READINGS} SEMI JOIN stations USING (station_id))
SELECT station_id, ts_utc, reading_id, coalesce(incoming.db_level, kept.db_level) AS db_level,
    CASE WHEN message_id IS NULL THEN kept.part_of_day
        WHEN hour(timezone('Asia/Seoul', ts_utc)) BETWEEN 6 AND 20 THEN 'day' ELSE 'night' END AS part_of_day,
    message_id IS NOT NULL AS from_feed
FROM noise_reading kept FULL JOIN incoming USING (station_id, ts_utc)
"""

FEED_HOURLY_LEVELS = hourly_levels(_DEDUPLICATED_READINGS)

FEED_PEAKS = peaks(f"({FEED_HOURLY_LEVELS})")

FEED_SLIDING_LEVELS = f"""
SELECT station_id, to_timestamp((floor(epoch_us(ts_utc) / 900000000) - back) * 900) AS window_start,
    count(*) AS n_messages, max(db_level) AS max_level, {leq("db_level")} AS leq
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM {_MESSAGES}) GROUP BY ALL
"""

FEED_LOUD_SESSIONS = f"""
WITH loud AS (
    SELECT *, lag(ts_utc) OVER (PARTITION BY station_id ORDER BY ts_utc) AS previous
    FROM {_MESSAGES} WHERE db_level >= 70
),
numbered AS (
    SELECT *, sum(if(ts_utc <= previous + INTERVAL 10 MINUTE, 0, 1))
        OVER (PARTITION BY station_id ORDER BY ts_utc) AS session_no
    FROM loud
)
SELECT station_id, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts, count(*) AS n_messages, max(db_level) AS max_level
FROM numbered GROUP BY station_id, session_no
"""

FEED_STATION_STATUS = f"""
WITH latest AS (
    FROM {_MESSAGES} WHERE ts_utc <= received_at
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts_utc DESC, received_at DESC, message_id DESC) = 1
)
SELECT station_id, name, geom.lat AS lat, geom.lon AS lon, ts_utc AS last_ts, db_level AS last_level,
    CASE WHEN ts_utc IS NULL THEN 'no_data' WHEN ts_utc < TIMESTAMPTZ '2024-03-02 14:00:00+00' THEN 'silent'
        ELSE 'live' END AS status
FROM stations LEFT JOIN latest USING (station_id)
"""
