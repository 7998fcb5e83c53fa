"""DuckDB SQL stating what the detection and quality jobs return.

Each constant reads the landed tables as views named after them. The tests
run the Spark job and the SQL over the same folder and compare the rows.
"""

# Bronze detections with NaN measures as NULL and UTC timestamps.
DETECTIONS_CTE = """
det AS (
  SELECT detection_id, camera_id, object_id, ts::TIMESTAMP AS ts, arrival_ts::TIMESTAMP AS arrival_ts,
         vehicle_type,
         CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed,
         CASE WHEN isnan(confidence) THEN NULL ELSE confidence END AS confidence,
         direction, frame_path,
         CASE WHEN isnan(weather_temp) THEN NULL ELSE weather_temp END AS weather_temp,
         weather_condition
  FROM detections)"""

# The five per-event checks with their issue list, passed flag and details.
CHECKED_CTE = DETECTIONS_CTE + """,
pre AS (
  SELECT *, epoch_us(arrival_ts) - epoch_us(ts) AS lag_us,
         coalesce(speed, 0.0) AS sp, coalesce(confidence, 1.0) AS cf,
         object_id IS NOT NULL AND object_id <> 0
           AND row_number() OVER (PARTITION BY camera_id, object_id, ts ORDER BY arrival_ts, detection_id) > 1 AS rep
  FROM det),
chk0 AS (
  SELECT *, list_filter([
      CASE WHEN ts IS NOT NULL AND lag_us > 60000000
             THEN 'timestamp_lag: ' || (((lag_us / 1000000.0)::VARCHAR)::DECIMAL(24,1))::VARCHAR || 's'
           WHEN ts IS NOT NULL AND lag_us < -5000000
             THEN 'timestamp_future: ' || (((lag_us / 1000000.0)::VARCHAR)::DECIMAL(24,1))::VARCHAR || 's' END,
      CASE WHEN sp < 0 THEN 'negative_speed: ' || ((sp::VARCHAR)::DECIMAL(24,1))::VARCHAR
           WHEN sp > 180 THEN 'excessive_speed: ' || ((sp::VARCHAR)::DECIMAL(24,1))::VARCHAR END,
      CASE WHEN rep THEN 'duplicate_detection: ' || object_id::VARCHAR END,
      CASE WHEN vehicle_type IS NULL OR vehicle_type NOT IN ('car', 'truck', 'bus', 'motorcycle', 'bicycle', 'person')
             THEN 'invalid_vehicle_type: ' || coalesce(vehicle_type, '') END,
      CASE WHEN cf < 0.3 THEN 'low_confidence: ' || ((cf::VARCHAR)::DECIMAL(24,2))::VARCHAR END
    ], lambda x: x IS NOT NULL) AS issues
  FROM pre),
chk AS (
  SELECT *, len(issues) = 0 AS passed,
         CASE WHEN len(issues) = 0 THEN 'all_checks_passed' ELSE array_to_string(issues, '; ') END AS details
  FROM chk0)"""

CHECK_EVENTS_SQL = "WITH " + CHECKED_CTE + """
SELECT detection_id, camera_id, object_id, ts, arrival_ts, passed, details FROM chk"""

QUALITY_GATE_GOOD_SQL = "WITH " + CHECKED_CTE + """
SELECT detection_id, camera_id, object_id, ts, arrival_ts, vehicle_type, speed, confidence, direction,
       frame_path, weather_temp, weather_condition
FROM chk WHERE passed"""

QUALITY_LOG_SQL = "WITH " + CHECKED_CTE + """
SELECT 'streaming_processor' AS pipeline, 'comprehensive_quality' AS check_name, arrival_ts AS "timestamp",
       passed, details, camera_id, coalesce(object_id::VARCHAR, 'None') AS object_id,
       CASE WHEN passed THEN 0 ELSE 2 END AS severity
FROM chk"""

QUALITY_FAIL_RATE_SQL = "WITH " + CHECKED_CTE + """,
win AS (SELECT * FROM chk WHERE arrival_ts > TIMESTAMP '2026-03-31 17:00:00' AND arrival_ts <= TIMESTAMP '2026-03-31 18:00:00')
SELECT count(*) AS total_checks_last_hour,
       coalesce(count(*) FILTER (WHERE NOT coalesce(passed, false)) / nullif(count(*), 0)::DOUBLE, 0.0) AS quality_fail_rate
FROM win"""

CAMERA_QUALITY_DAILY_SQL = "WITH " + CHECKED_CTE + """,
t AS (SELECT *, list_transform(issues, lambda x: split_part(x, ':', 1)) AS kinds FROM chk)
SELECT camera_id, arrival_ts::DATE AS day, count(*) AS checks, count(*) FILTER (WHERE NOT passed) AS failed,
       (count(*) FILTER (WHERE NOT passed))::DOUBLE / count(*) AS fail_rate,
       count(*) FILTER (WHERE list_contains(kinds, 'timestamp_lag') OR list_contains(kinds, 'timestamp_future')) AS late,
       count(*) FILTER (WHERE list_contains(kinds, 'duplicate_detection')) AS duplicates,
       count(*) FILTER (WHERE list_contains(kinds, 'invalid_vehicle_type')) AS rejected_type
FROM t GROUP BY 1, 2"""

QUALITY_ISSUE_BREAKDOWN_SQL = "WITH " + CHECKED_CTE + """,
t AS (SELECT date_trunc('hour', arrival_ts) AS hour, unnest(list_distinct(list_transform(issues, lambda x: split_part(x, ':', 1)))) AS issue FROM chk)
SELECT hour, issue, count(*) AS row_count FROM t GROUP BY 1, 2"""

LATEST_DETECTIONS_SQL = "WITH " + DETECTIONS_CTE + """
SELECT detection_id, camera_id, ts, vehicle_type, speed, confidence FROM det
WHERE ts IS NOT NULL ORDER BY ts DESC, detection_id DESC LIMIT 10"""

READ_BRONZE_DETECTIONS_SQL = "WITH " + DETECTIONS_CTE + " SELECT * FROM det"

READ_BRONZE_WEATHER_SQL = """
SELECT station_id, ts::TIMESTAMP AS ts, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp, condition, precipitation
FROM weather_readings"""

ASSIGN_SURROGATE_IDS_SQL = """
SELECT row_number() OVER (ORDER BY arrival_ts, detection_id) AS id, detection_id, arrival_ts::TIMESTAMP AS arrival_ts
FROM detections"""

RAW_DETECTIONS_SQL = """
SELECT * REPLACE (ts::TIMESTAMP AS ts, arrival_ts::TIMESTAMP AS arrival_ts) FROM detections"""

APPEND_RAW_BATCH_SQL = "SELECT count(*) AS rows_appended FROM detections"

ARRIVAL_LAG_COUNTS_SQL = """
SELECT camera_id, count(*) AS n,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(ts) > 60000000) / count(*)::DOUBLE AS late_share,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(ts) < -5000000) / count(*)::DOUBLE AS early_share
FROM detections WHERE ts IS NOT NULL GROUP BY camera_id"""

LATEST_QUALITY_LOG_SQL = "SELECT * FROM (" + QUALITY_LOG_SQL + """
) ORDER BY timestamp DESC, camera_id, object_id, details LIMIT 50"""
