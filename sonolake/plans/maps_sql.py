"""DuckDB reference SQL for the map and neighbour queries.

These queries use a brute-force search within a latitude band to validate the grid-based searches.
"""

from sonolake.plans.shared_sql import LOCATED_STATIONS, distance, leq, mean_to_tenths

_NEARBY_PAIRS = f"""(
    SELECT a.station_id AS station_a, b.station_id AS station_b, {distance("a", "b")} AS distance_m
    FROM {LOCATED_STATIONS} a JOIN {LOCATED_STATIONS} b ON b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02
    WHERE a.station_id <> b.station_id
)"""

STATION_SUMMARY = f"""
SELECT station_id, name, if(isnan(geom.lat), NULL, geom.lat) AS lat, if(isnan(geom.lon), NULL, geom.lon) AS lon,
    {mean_to_tenths("laeq_day")} AS laeq_day, {mean_to_tenths("laeq_night")} AS laeq_night
FROM stations LEFT JOIN noise_level_d USING (station_id) GROUP BY ALL
"""

MARKER_COLUMNS = """
    (round_even(((laeq_day + laeq_night) * 10)::BIGINT / 2, 0)::BIGINT * 0.1)::DECIMAL(6,1) AS laeq_avg,
    '<b>' || name || '</b><br>🌞 Day: ' || laeq_day || ' dB<br>🌙 Night: ' || laeq_night
        || ' dB<br>📊 Average: ' || laeq_avg || ' dB' AS label"""

STATION_MAP_LAYERS = f"""
SELECT *, {MARKER_COLUMNS},
    if(lat IS NULL OR lon IS NULL, NULL, 1) AS heat_weight,
    avg(lat) OVER () AS center_lat, avg(lon) OVER () AS center_lon
FROM ({STATION_SUMMARY})
"""

LOUDNESS_GRID = f"""
WITH levels AS (
    SELECT station_id, {leq("laeq_day")} AS by_day, {leq("laeq_night")} AS by_night FROM noise_level_d GROUP BY ALL
)
SELECT floor(lon * 100)::INTEGER AS cell_x, floor(lat * 100)::INTEGER AS cell_y, count(*) AS n_stations,
    {leq("by_day")} AS leq_day, {leq("by_night")} AS leq_night
FROM {LOCATED_STATIONS} LEFT JOIN levels USING (station_id) GROUP BY ALL
"""

INTERPOLATED_LEVEL_SURFACE = f"""
WITH levels AS (
    SELECT station_id, lon, lat, avg(laeq_day) AS level
    FROM {LOCATED_STATIONS} JOIN noise_level_d USING (station_id) WHERE laeq_day IS NOT NULL GROUP BY ALL
),
node_rows AS (SELECT *, round(lat * 200)::INTEGER + unnest(range(-3, 4)) AS node_y FROM levels),
nodes AS (
    SELECT *, unnest(if(
        abs(lat) > 80 OR abs(lon) > 179,
        range(-36000, 36001),
        range((lon * 200)::INTEGER - 12, (lon * 200)::INTEGER + 13)
    )) AS node_x
    FROM node_rows WHERE abs(node_y) <= 18000
),
placed AS (SELECT *, {{lon: lon, lat: lat}} AS station, {{lon: node_x / 200, lat: node_y / 200}} AS node FROM nodes),
measured AS (
    SELECT *, {distance("station", "node")} AS distance_m, pow(greatest(distance_m, 10), -2) AS weight FROM placed
)
SELECT node_x::INTEGER AS node_x, node_y::INTEGER AS node_y, count(*) AS n_stations,
    sum(weight * level) / sum(weight) AS level_day
FROM measured WHERE distance_m <= 1000 GROUP BY ALL
"""

NEAREST_STATIONS = f"""
SELECT station_a AS station_id,
    (row_number() OVER (PARTITION BY station_a ORDER BY round(distance_m * 1000), station_b))::INTEGER AS place,
    station_b AS neighbour_id, distance_m
FROM {_NEARBY_PAIRS} WHERE distance_m <= 2000 QUALIFY place <= 3
"""

NEIGHBOUR_AGREEMENT = f"""
SELECT station_a, station_b, count(*) AS n_hours, avg(abs(a.laeq - b.laeq)) AS mean_abs_diff,
    if(count(DISTINCT a.laeq) > 1 AND count(DISTINCT b.laeq) > 1, corr(a.laeq, b.laeq), NULL) AS correlation
FROM {_NEARBY_PAIRS}
JOIN noise_level_h a ON a.station_id = station_a
JOIN noise_level_h b ON b.station_id = station_b AND b.ts_hour_kst = a.ts_hour_kst
WHERE distance_m <= 500 AND station_a < station_b GROUP BY ALL HAVING count(*) >= 48
"""

LOUD_ZONES = f"""
WITH RECURSIVE loud AS (
    SELECT station_id, avg(laeq_day) AS mean_day FROM {LOCATED_STATIONS} JOIN noise_level_d USING (station_id)
    GROUP BY ALL HAVING sum(laeq_day) >= 65 * count(laeq_day)
),
links AS MATERIALIZED (
    FROM {_NEARBY_PAIRS} WHERE distance_m <= 500 AND station_b IN (SELECT station_id FROM loud)
),
reached AS (
    SELECT station_id, station_id AS member FROM loud
    UNION SELECT station_id, station_b FROM reached JOIN links ON station_a = member
)
SELECT station_id, mean_day, min(member) AS zone_id, count(*) AS zone_size
FROM loud JOIN reached USING (station_id) GROUP BY ALL
"""
