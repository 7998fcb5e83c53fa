"""DuckDB SQL stating what the history and silver jobs return."""

from roadpulse.plans.detections_sql import DETECTIONS_CTE

# Type-2 camera history: latest record per change time, no-op changes dropped.
CAMERA_HISTORY_CTE = """
cc AS (
  SELECT camera_id, location, road_segment_id, calibration_date, status, station_id,
         changed_at::TIMESTAMP AS changed_at, loaded_at::TIMESTAMP AS loaded_at FROM camera_changes),
cc1 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY camera_id, changed_at
        ORDER BY loaded_at DESC, road_segment_id DESC NULLS LAST, station_id DESC NULLS LAST,
                 location DESC NULLS LAST, status DESC NULLS LAST, calibration_date DESC NULLS LAST) AS rn
    FROM cc) WHERE rn = 1),
cc2 AS (
  SELECT *, row_number() OVER w AS k,
         location IS NOT DISTINCT FROM lag(location) OVER w
         AND road_segment_id IS NOT DISTINCT FROM lag(road_segment_id) OVER w
         AND calibration_date IS NOT DISTINCT FROM lag(calibration_date) OVER w
         AND status IS NOT DISTINCT FROM lag(status) OVER w
         AND station_id IS NOT DISTINCT FROM lag(station_id) OVER w AS same
  FROM cc1 WINDOW w AS (PARTITION BY camera_id ORDER BY changed_at)),
cam_hist AS (
  SELECT camera_id, location, road_segment_id, calibration_date, status, station_id,
         changed_at AS valid_from,
         coalesce(lead(changed_at) OVER (PARTITION BY camera_id ORDER BY changed_at), TIMESTAMP '2100-01-01') AS valid_to
  FROM cc2 WHERE k = 1 OR NOT same)"""

CAMERA_SCD2_HISTORY_SQL = "WITH " + CAMERA_HISTORY_CTE + " SELECT * FROM cam_hist"

ATTACH_SEGMENT_SQL = "WITH " + DETECTIONS_CTE + "," + CAMERA_HISTORY_CTE + """
SELECT d.detection_id, d.camera_id, d.ts, h.road_segment_id AS segment_id, h.station_id
FROM det d LEFT JOIN cam_hist h ON d.camera_id = h.camera_id AND h.valid_from <= d.ts AND d.ts < h.valid_to"""

# One weather reading per (station, ts): highest temp (NULL and NaN lowest), then greatest condition.
WEATHER_POINTS_CTE = """
wr AS (
  SELECT station_id, ts::TIMESTAMP AS ts, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
         condition, precipitation FROM weather_readings),
wp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, ts
        ORDER BY temp DESC NULLS LAST, condition DESC NULLS LAST, precipitation DESC NULLS LAST) AS rn
    FROM wr) WHERE rn = 1)"""

ATTACH_WEATHER_ASOF_SQL = "WITH " + DETECTIONS_CTE + "," + CAMERA_HISTORY_CTE + "," + WEATHER_POINTS_CTE + """,
seg AS (
  SELECT d.detection_id, d.camera_id, d.ts, h.station_id
  FROM det d LEFT JOIN cam_hist h ON d.camera_id = h.camera_id AND h.valid_from <= d.ts AND d.ts < h.valid_to),
m AS (
  SELECT s.*, w.ts AS w_ts, w.temp, w.condition
  FROM seg s ASOF LEFT JOIN wp w ON s.station_id = w.station_id AND w.ts <= s.ts)
SELECT detection_id, camera_id, ts, station_id,
       CASE WHEN w_ts >= ts - INTERVAL 3 HOUR THEN temp END AS temperature,
       CASE WHEN w_ts >= ts - INTERVAL 3 HOUR THEN condition END AS weather_condition,
       CASE WHEN w_ts >= ts - INTERVAL 3 HOUR THEN w_ts END AS weather_ts
FROM m"""

LATEST_SEGMENT_VERSIONS_SQL = """
SELECT segment_id, length_km, lanes, speed_limit, valid_from::TIMESTAMP AS valid_from,
       valid_to::TIMESTAMP AS valid_to, loaded_at::TIMESTAMP AS loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY segment_id, valid_from ORDER BY valid_to DESC, loaded_at DESC,
        length_km DESC NULLS LAST, lanes DESC, speed_limit DESC NULLS LAST) AS rn FROM road_segments)
WHERE rn = 1"""

SILVER_CTE = DETECTIONS_CTE + "," + CAMERA_HISTORY_CTE + """,
once AS (SELECT DISTINCT * FROM det WHERE ts IS NOT NULL),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY camera_id, ts, vehicle_type ORDER BY detection_id DESC) AS rn FROM once)
  WHERE rn = 1 OR camera_id IS NULL OR vehicle_type IS NULL),
silver AS (
  SELECT k.detection_id, k.camera_id, h.road_segment_id AS segment_id, k.ts, k.vehicle_type, k.speed, k.confidence,
         k.arrival_ts AS valid_from, TIMESTAMP '2100-01-01' AS valid_to
  FROM kept k LEFT JOIN cam_hist h ON k.camera_id = h.camera_id AND h.valid_from <= k.ts AND k.ts < h.valid_to
  WHERE k.speed BETWEEN 0 AND 180)"""

SILVER_BUILD_SQL = "WITH " + SILVER_CTE + " SELECT * FROM silver"

APPLY_RETENTION_SQL = "WITH " + SILVER_CTE + """
SELECT * FROM silver WHERE valid_from > TIMESTAMP '2026-09-26 00:00:00' - INTERVAL 180 DAY"""
