"""DuckDB SQL stating what the gold mart jobs return."""

from roadpulse.plans.detections_sql import DETECTIONS_CTE
from roadpulse.plans.silver_sql import CAMERA_HISTORY_CTE, WEATHER_POINTS_CTE

# Congestion rows: gated, de-duplicated detections with their segment.
CONGESTION_ROWS_CTE = DETECTIONS_CTE + "," + CAMERA_HISTORY_CTE + """,
elig AS (
  SELECT *, object_id IS NOT NULL AND object_id <> 0 AS tracked FROM det
  WHERE ts IS NOT NULL
    AND NOT (epoch_us(arrival_ts) - epoch_us(ts) > 60000000 OR epoch_us(arrival_ts) - epoch_us(ts) < -5000000)
    AND coalesce(speed, 0.0) BETWEEN 0 AND 180
    AND coalesce(vehicle_type IN ('car', 'truck', 'bus', 'motorcycle', 'bicycle', 'person'), false)
    AND coalesce(confidence, 1.0) >= 0.3),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY CASE WHEN tracked THEN camera_id END, CASE WHEN tracked THEN object_id END,
                     CASE WHEN tracked THEN ts END, CASE WHEN NOT tracked THEN detection_id END
        ORDER BY arrival_ts, detection_id) AS rn
    FROM elig) WHERE rn = 1),
crows AS (
  SELECT f.*, h.road_segment_id AS segment_id, h.station_id
  FROM firsts f JOIN cam_hist h ON f.camera_id = h.camera_id AND h.valid_from <= f.ts AND f.ts < h.valid_to)"""

MINUTE_CONGESTION_CTE = CONGESTION_ROWS_CTE + """,
minute AS (
  SELECT segment_id, date_trunc('minute', ts) AS ts, avg(speed) AS avg_speed, count(*) AS intensity
  FROM crows GROUP BY ALL),
congestion AS (
  SELECT *, CASE WHEN avg_speed IS NULL THEN NULL WHEN avg_speed >= 60 THEN 0 WHEN avg_speed >= 40 THEN 1
                 WHEN avg_speed >= 20 THEN 2 WHEN avg_speed >= 10 THEN 3 ELSE 4 END AS congestion_level
  FROM minute)"""

MINUTE_CONGESTION_SQL = "WITH " + MINUTE_CONGESTION_CTE + " SELECT * FROM congestion"

WRITE_MONTHLY_MART_SQL = "WITH " + MINUTE_CONGESTION_CTE + """
SELECT *, strftime(ts, '%Y%m') AS month FROM congestion"""

LATEST_CONGESTION_SQL = "WITH " + MINUTE_CONGESTION_CTE + """
SELECT * FROM congestion ORDER BY ts DESC, segment_id ASC LIMIT 10"""


HISTORICAL_TRENDS_SQL = "WITH " + CONGESTION_ROWS_CTE + """,
b AS (SELECT segment_id, time_bucket(INTERVAL 15 MINUTE, ts) AS ts, avg(speed) AS avg_speed, count(*) AS intensity
      FROM crows GROUP BY ALL)
SELECT c.segment_id, c.ts, c.avg_speed, c.intensity,
       CASE WHEN p.avg_speed <> 0 THEN 100 * (c.avg_speed - p.avg_speed) / p.avg_speed END AS speed_pct_diff_vs_last_week,
       c.ts::DATE AS load_date
FROM b c LEFT JOIN b p ON p.segment_id = c.segment_id AND p.ts = c.ts - INTERVAL 7 DAY"""

FLOW_STRUCTURE_SQL = "WITH " + CONGESTION_ROWS_CTE + """,
g AS (SELECT segment_id, time_bucket(INTERVAL 5 MINUTE, ts) AS ts, vehicle_type, count(*) AS count FROM crows GROUP BY ALL)
SELECT *, 100.0 * count / sum(count) OVER (PARTITION BY segment_id, ts) AS share_percent FROM g"""

HEAVY_TRUCK_HOURS_SQL = "WITH " + CONGESTION_ROWS_CTE + """
SELECT segment_id, ts::DATE AS date, hour(ts)::INTEGER AS hour,
       count(*) FILTER (WHERE vehicle_type = 'truck') AS heavy_truck_count,
       count(*) FILTER (WHERE vehicle_type = 'truck') > 5 AS threshold_exceeded
FROM crows WHERE hour(ts) IN (7, 8, 9, 17, 18, 19) GROUP BY ALL"""

PROXIMITY_CTE = CONGESTION_ROWS_CTE + """,
o AS (
  SELECT *, lag(ts) OVER w AS pts, lag(object_id) OVER w AS pobj
  FROM crows WHERE direction IS NOT NULL
  WINDOW w AS (PARTITION BY camera_id, direction ORDER BY ts, detection_id)),
ev AS (
  SELECT * FROM o
  WHERE pts IS NOT NULL AND epoch_us(ts) - epoch_us(pts) <= 2000000
    AND (pobj IS NULL OR pobj = 0 OR object_id IS NULL OR object_id = 0 OR pobj <> object_id)),
ends AS (SELECT segment_id, direction, date_trunc('minute', ts) + k * INTERVAL 1 MINUTE AS ts
         FROM ev, range(1, 6) r(k)),
proximity AS (SELECT segment_id, ts, direction, count(*) AS proximity_events_5min FROM ends GROUP BY ALL)"""

DANGEROUS_PROXIMITY_SQL = "WITH " + PROXIMITY_CTE + " SELECT * FROM proximity"

PRESCRIPTIVE_ACTIONS_SQL = "WITH " + PROXIMITY_CTE + """,
minute AS (
  SELECT segment_id, date_trunc('minute', ts) AS ts, avg(speed) AS avg_speed FROM crows GROUP BY ALL),
lc AS (SELECT segment_id, arg_max(avg_speed, ts) AS s FROM minute WHERE ts <= TIMESTAMP '2026-03-31 18:00:00' GROUP BY ALL),
lp AS (SELECT segment_id, direction, arg_max(proximity_events_5min, ts) AS e FROM proximity
       WHERE ts <= TIMESTAMP '2026-03-31 18:00:00' GROUP BY ALL),
tr AS (SELECT segment_id, ts::DATE::TIMESTAMP + hour(ts) * INTERVAL 1 HOUR AS start,
              count(*) FILTER (WHERE vehicle_type = 'truck') AS n
       FROM crows WHERE hour(ts) IN (7, 8, 9, 17, 18, 19) GROUP BY ALL),
lt AS (SELECT segment_id, arg_max(n, start) AS n FROM tr WHERE start <= TIMESTAMP '2026-03-31 18:00:00' GROUP BY ALL)
SELECT segment_id, NULL::VARCHAR AS direction, 'reroute' AS action_type,
       TIMESTAMP '2026-03-31 18:10:00' AS valid_until, 1 AS priority
FROM lc WHERE s < 10
UNION ALL
SELECT segment_id, direction, 'lower_speed_limit', TIMESTAMP '2026-03-31 18:10:00', 2 FROM lp WHERE e >= 3
UNION ALL
SELECT segment_id, NULL, 'restrict_trucks', TIMESTAMP '2026-03-31 18:10:00', 3 FROM lt WHERE n > 5"""

TRAFFIC_FACTS_SQL = "WITH " + CONGESTION_ROWS_CTE + "," + WEATHER_POINTS_CTE + """,
b AS (SELECT *, time_bucket(INTERVAL 30 MINUTE, ts) AS bucket FROM crows),
agg AS (SELECT segment_id, bucket, avg(speed) AS avg_speed, count(*)::INTEGER AS intensity_30min,
               (count(*) FILTER (WHERE vehicle_type = 'car'))::INTEGER AS cars,
               (count(*) FILTER (WHERE vehicle_type = 'truck'))::INTEGER AS trucks,
               (count(*) FILTER (WHERE vehicle_type = 'bus'))::INTEGER AS busses
        FROM b GROUP BY ALL),
sc AS (SELECT segment_id, bucket, station_id, count(*) AS n FROM b WHERE station_id IS NOT NULL GROUP BY ALL),
st AS (SELECT segment_id, bucket, arg_min(station_id, (-n, station_id)) AS station_id FROM sc GROUP BY ALL),
f AS (SELECT a.*, s.station_id FROM agg a LEFT JOIN st s USING (segment_id, bucket)),
m AS (SELECT f.*, w.ts AS w_ts, w.temp, w.condition, w.precipitation
      FROM f ASOF LEFT JOIN wp w ON f.station_id = w.station_id AND w.ts <= f.bucket)
SELECT segment_id, bucket AS "timestamp", bucket::DATE AS date, strftime(bucket, '%H:%M:%S') AS time, avg_speed,
       CASE WHEN w_ts >= bucket - INTERVAL 3 HOUR THEN condition END AS weather_type,
       CASE WHEN w_ts >= bucket - INTERVAL 3 HOUR THEN
         CASE condition WHEN 'clear' THEN 0 WHEN 'cloudy' THEN 1 WHEN 'rain' THEN 2 WHEN 'fog' THEN 3 END END AS weather_code,
       CASE WHEN w_ts >= bucket - INTERVAL 3 HOUR THEN temp END AS temperature,
       CASE WHEN w_ts >= bucket - INTERVAL 3 HOUR THEN precipitation END AS precipitation,
       intensity_30min, cars, trucks, busses
FROM m"""

APPROX_DISTINCT_DETECTIONS_SQL = "WITH " + CONGESTION_ROWS_CTE + """
SELECT segment_id, ts::DATE AS day, count(DISTINCT (camera_id, object_id))::DOUBLE AS vehicles_est, count(*) AS detections
FROM crows WHERE tracked GROUP BY ALL"""

SPEED_LIMIT_COMPLIANCE_SQL = "WITH " + CONGESTION_ROWS_CTE + """,
ver AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY segment_id, valid_from
                       ORDER BY valid_to DESC, loaded_at DESC, length_km DESC NULLS LAST, lanes DESC,
                                speed_limit DESC NULLS LAST) AS rn FROM road_segments) WHERE rn = 1),
lim AS (SELECT segment_id, speed_limit, valid_from::TIMESTAMP AS f,
               lead(valid_from::TIMESTAMP) OVER (PARTITION BY segment_id ORDER BY valid_from) AS u FROM ver),
j AS (SELECT c.segment_id, c.ts, c.speed, l.speed_limit FROM crows c
      LEFT JOIN lim l ON l.segment_id = c.segment_id AND l.f <= c.ts AND (l.u IS NULL OR c.ts < l.u)
      WHERE c.speed IS NOT NULL)
SELECT segment_id, date_trunc('hour', ts) AS hour, count(*) AS n, count(speed_limit) AS n_with_limit,
       max(speed_limit) AS speed_limit, count(*) FILTER (WHERE speed > speed_limit) AS over_limit,
       (count(*) FILTER (WHERE speed > speed_limit))::DOUBLE / nullif(count(speed_limit), 0) AS over_share,
       avg(speed - speed_limit) FILTER (WHERE speed > speed_limit) AS mean_excess_kmh
FROM j GROUP BY ALL"""

TRAVEL_TIME_INDEX_SQL = "WITH " + CONGESTION_ROWS_CTE + """,
ver AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY segment_id, valid_from
                       ORDER BY valid_to DESC, loaded_at DESC, length_km DESC NULLS LAST, lanes DESC,
                                speed_limit DESC NULLS LAST) AS rn FROM road_segments) WHERE rn = 1),
lim AS (SELECT segment_id, length_km, speed_limit, valid_from::TIMESTAMP AS f,
               lead(valid_from::TIMESTAMP) OVER (PARTITION BY segment_id ORDER BY valid_from) AS u FROM ver),
b AS (SELECT segment_id, time_bucket(INTERVAL 15 MINUTE, ts) AS ts, avg(speed) AS avg_speed, count(*) AS intensity
      FROM crows WHERE speed IS NOT NULL GROUP BY ALL),
j AS (SELECT b.*, l.length_km, l.speed_limit,
             CASE WHEN b.avg_speed > 0 THEN 60 * l.length_km / b.avg_speed END AS travel_time_min,
             CASE WHEN l.speed_limit > 0 THEN 60 * l.length_km / l.speed_limit END AS free_flow_min
      FROM b LEFT JOIN lim l ON l.segment_id = b.segment_id AND l.f <= b.ts AND (l.u IS NULL OR b.ts < l.u))
SELECT *, travel_time_min / free_flow_min AS travel_time_index FROM j"""



ACCIDENT_IMPACT_SQL = "WITH " + PROXIMITY_CTE + """,
a AS (
  SELECT accident_id, segment_id, ts::TIMESTAMP AS ts, severity, cleared_at::TIMESTAMP AS cleared_at,
         CASE WHEN cleared_at > ts THEN cleared_at::TIMESTAMP END AS until FROM accidents
  QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY reported_at DESC, cleared_at DESC NULLS LAST, ts DESC NULLS LAST,
                             segment_id DESC, severity DESC NULLS LAST) = 1),
speeds AS (SELECT segment_id, ts, speed FROM crows WHERE speed IS NOT NULL AND NOT isnan(speed)),
w AS (
  SELECT accident_id, segment_id, 'before' AS name, ts - INTERVAL 1 HOUR AS lo, ts AS hi FROM a
  UNION ALL SELECT accident_id, segment_id, 'during', ts, until FROM a
  UNION ALL SELECT accident_id, segment_id, 'after', until, until + INTERVAL 1 HOUR FROM a
  UNION ALL SELECT accident_id, segment_id, 'week', ts - INTERVAL 7 DAY, until - INTERVAL 7 DAY FROM a),
m AS (
  SELECT accident_id, avg(speed) FILTER (WHERE name = 'before') AS speed_before, avg(speed) FILTER (WHERE name = 'during') AS speed_during,
         avg(speed) FILTER (WHERE name = 'after') AS speed_after, avg(speed) FILTER (WHERE name = 'week') AS speed_week_before
  FROM w JOIN speeds s ON s.segment_id = w.segment_id AND s.ts >= lo AND s.ts < hi GROUP BY accident_id),
c AS (SELECT accident_id, count(*) AS n FROM w JOIN ev ON ev.segment_id = w.segment_id AND ev.ts >= lo AND ev.ts < hi
      WHERE name = 'before' GROUP BY accident_id)
SELECT a.accident_id, segment_id, ts, severity, cleared_at, speed_before, speed_during, speed_after, speed_week_before,
       coalesce(n, 0) AS close_following_before
FROM a LEFT JOIN m USING (accident_id) LEFT JOIN c USING (accident_id) WHERE ts IS NOT NULL"""
