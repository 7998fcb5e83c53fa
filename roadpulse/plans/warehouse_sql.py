"""DuckDB SQL stating what the batch warehouse jobs return."""

from roadpulse.plans.silver_sql import CAMERA_HISTORY_CTE, WEATHER_POINTS_CTE

STAGED_CTE = """
st AS (
  SELECT detection_id, camera_id, vehicle_type, speed_kmh, detected_at::TIMESTAMP AS detected_at, raw_payload,
         ingested_at::TIMESTAMP AS ingested_at,
         to_timestamp(floor(epoch(ingested_at) / 900) * 900)::TIMESTAMP AS load_start
  FROM staging_detections)"""

CLEANED_CTE = STAGED_CTE + """,
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY load_start, camera_id, detected_at, vehicle_type ORDER BY detection_id DESC) AS rn
    FROM st)
  WHERE rn = 1 OR camera_id IS NULL OR detected_at IS NULL OR vehicle_type IS NULL),
cleaned AS (
  SELECT detection_id, camera_id, vehicle_type, speed_kmh, detected_at,
         coalesce(speed_kmh BETWEEN 0 AND 180, false) AS is_valid,
         CASE WHEN speed_kmh < 0 THEN ['negative_speed'] WHEN speed_kmh > 180 THEN ['excessive_speed']
              ELSE []::VARCHAR[] END AS quality_issues
  FROM kept)"""

DEDUPE_LATEST_SQL = """
SELECT detection_id, camera_id, vehicle_type, speed_kmh, detected_at::TIMESTAMP AS detected_at, raw_payload,
       ingested_at::TIMESTAMP AS ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, detected_at, vehicle_type ORDER BY detection_id DESC) AS rn
      FROM staging_detections)
WHERE rn = 1 OR camera_id IS NULL OR detected_at IS NULL OR vehicle_type IS NULL"""

CLEAN_STAGING_SQL = "WITH " + CLEANED_CTE + " SELECT * FROM cleaned"

AUDIT_REPORT_SQL = "WITH " + CLEANED_CTE + """,
g AS (SELECT count(*) AS n FROM cleaned GROUP BY camera_id, detected_at, vehicle_type),
c AS (SELECT (SELECT count(*) FROM g WHERE n > 1)::INTEGER AS d,
             (SELECT count(*) FROM cleaned WHERE NOT is_valid)::INTEGER AS b)
SELECT 'duplicate_check' AS check_name, 'core.cleaned_detections' AS table_name, d AS issue_count,
       '{"duplicate_groups":' || d || '}' AS details FROM c
UNION ALL
SELECT 'speed_validation', 'core.cleaned_detections', b, '{"invalid_speed_count":' || b || '}' FROM c"""

CONFORM_STAGING_SQL = """
SELECT detection_id,
       TRY_CAST(nullif(regexp_extract(trim(camera_id), '^[Cc][Aa][Mm][_-]([0-9]+)$', 1), '') AS BIGINT) AS camera_id,
       NULL::BIGINT AS object_id, detected_at::TIMESTAMP AS ts, ingested_at::TIMESTAMP AS arrival_ts, vehicle_type,
       speed_kmh AS speed,
       CASE WHEN json_valid(raw_payload) AND json_type(raw_payload) = 'OBJECT'
                 AND json_type(raw_payload, '$.confidence') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN (raw_payload ->> '$.confidence')::DOUBLE END AS confidence,
       NULL::VARCHAR AS direction
FROM staging_detections"""

ENRICHED_CTE = CLEANED_CTE + "," + CAMERA_HISTORY_CTE + "," + WEATHER_POINTS_CTE + """,
valid AS (
  SELECT c.*, TRY_CAST(nullif(regexp_extract(trim(c.camera_id), '^[Cc][Aa][Mm][_-]([0-9]+)$', 1), '') AS BIGINT) AS cam
  FROM cleaned c WHERE is_valid),
seg AS (
  SELECT v.*, h.station_id FROM valid v
  LEFT JOIN cam_hist h ON v.cam = h.camera_id AND h.valid_from <= v.detected_at AND v.detected_at < h.valid_to),
m AS (
  SELECT s.*, w.ts AS w_ts, w.temp, w.condition
  FROM seg s ASOF LEFT JOIN wp w ON s.station_id = w.station_id AND w.ts <= s.detected_at),
enriched AS (
  SELECT detection_id, camera_id, vehicle_type, speed_kmh, detected_at,
         CASE WHEN w_ts >= detected_at - INTERVAL 3 HOUR THEN temp END AS temperature_c,
         CASE WHEN w_ts >= detected_at - INTERVAL 3 HOUR THEN condition
              WHEN hour(detected_at) BETWEEN 6 AND 18 THEN 'clear' ELSE 'cloudy' END AS weather_condition,
         dayofweek(detected_at) IN (0, 6) AS is_weekend, hour(detected_at)::INTEGER AS hour_of_day
  FROM m)"""

ENRICH_DETECTIONS_SQL = "WITH " + ENRICHED_CTE + " SELECT * FROM enriched"

HOURLY_TRAFFIC_CTE = ENRICHED_CTE + """,
e AS (SELECT *, date_trunc('hour', detected_at) AS hour FROM enriched WHERE detected_at IS NOT NULL AND camera_id IS NOT NULL),
t AS (SELECT hour, camera_id, vehicle_type, count(*) AS n FROM e GROUP BY ALL),
mode AS (SELECT hour, camera_id, arg_min(vehicle_type, (-n, vehicle_type)) AS primary_vehicle_type FROM t GROUP BY ALL),
agg AS (SELECT hour, camera_id, count(*)::INTEGER AS total_vehicles,
               sum((speed_kmh * 100)::BIGINT) AS cents, count(speed_kmh) AS ns FROM e GROUP BY ALL),
hourly AS (
  SELECT a.hour, a.camera_id, a.total_vehicles,
         (CASE WHEN cents < 0 THEN -((-cents + 5 * ns) // (10 * ns)) ELSE (cents + 5 * ns) // (10 * ns) END
          / 10)::DECIMAL(9,1) AS avg_speed_kmh,
         m.primary_vehicle_type
  FROM agg a JOIN mode m USING (hour, camera_id))"""

HOURLY_TRAFFIC_SQL = "WITH " + HOURLY_TRAFFIC_CTE + " SELECT * FROM hourly"
