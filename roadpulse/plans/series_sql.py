"""DuckDB SQL stating what the series analysis jobs return."""

# The delivered series, one row per (segment_id, timestamp).
SERIES_CTE = """
s AS (
  SELECT DISTINCT segment_id, "timestamp"::TIMESTAMP AS "timestamp", date, time, avg_speed, weather_type,
         weather_code, temperature, precipitation, intensity_30min, cars, trucks, busses
  FROM traffic_series)"""

READ_TRAFFIC_SERIES_SQL = "WITH " + SERIES_CTE + " SELECT * FROM s"

SPEED_BY_HOUR_SQL = "WITH " + SERIES_CTE + """
SELECT segment_id, hour("timestamp")::INTEGER AS hour, avg(avg_speed) AS avg_speed FROM s GROUP BY ALL"""

SPEED_BY_WEEKDAY_SQL = "WITH " + SERIES_CTE + """
SELECT segment_id, isodow("timestamp")::INTEGER - 1 AS day_of_week,
       ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][isodow("timestamp")] AS day_label,
       avg(avg_speed) AS avg_speed
FROM s GROUP BY ALL"""

SPEED_HISTOGRAM_SQL = "WITH " + SERIES_CTE + """,
v AS (SELECT segment_id, avg_speed FROM s WHERE avg_speed IS NOT NULL),
r AS (SELECT segment_id, CASE WHEN min(avg_speed) = max(avg_speed) THEN min(avg_speed) - 0.5 ELSE min(avg_speed) END AS lo,
             CASE WHEN min(avg_speed) = max(avg_speed) THEN max(avg_speed) + 0.5 ELSE max(avg_speed) END AS hi
      FROM v GROUP BY ALL),
e AS (SELECT segment_id, b AS bin, lo + ((b - 1) * (hi - lo)) / 50 AS lower,
             CASE WHEN b = 50 THEN hi ELSE lo + (b * (hi - lo)) / 50 END AS upper
      FROM r, range(1, 51) t(b))
SELECT e.segment_id, e.bin, e.lower, e.upper,
       (SELECT count(*) FROM v WHERE v.segment_id = e.segment_id AND v.avg_speed >= e.lower
          AND (v.avg_speed < e.upper OR (e.bin = 50 AND v.avg_speed <= e.upper))) AS count
FROM e"""

SPEED_BOXPLOT_SQL = "WITH " + SERIES_CTE + """,
v AS (SELECT segment_id, weather_type, avg_speed FROM s WHERE avg_speed IS NOT NULL AND weather_type IS NOT NULL),
q AS (SELECT segment_id, weather_type, count(*) AS n, quantile_cont(avg_speed, 0.25) AS q1,
             quantile_cont(avg_speed, 0.5) AS median, quantile_cont(avg_speed, 0.75) AS q3 FROM v GROUP BY ALL),
w AS (SELECT q.segment_id, q.weather_type,
             min(avg_speed) FILTER (WHERE avg_speed >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(avg_speed) FILTER (WHERE avg_speed <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM v JOIN q USING (segment_id, weather_type) GROUP BY ALL)
SELECT q.*, w.whisker_low, w.whisker_high,
       (SELECT count(*) FROM v WHERE v.segment_id = q.segment_id AND v.weather_type = q.weather_type
          AND (v.avg_speed < w.whisker_low OR v.avg_speed > w.whisker_high)) AS outliers
FROM q JOIN w USING (segment_id, weather_type)"""

DATASET_SUMMARY_SQL = "WITH " + SERIES_CTE + """
SELECT segment_id, count(*) AS row_count, min("timestamp")::DATE AS first_date, max("timestamp")::DATE AS last_date,
       avg(avg_speed) AS speed_mean, stddev_samp(avg_speed) AS speed_std, min(avg_speed) AS speed_min,
       max(avg_speed) AS speed_max, avg(temperature) AS temperature_mean, avg(precipitation) AS precipitation_mean
FROM s GROUP BY ALL"""

WEATHER_SHARES_SQL = "WITH " + SERIES_CTE + """,
g AS (SELECT segment_id, weather_type, count(*) AS count FROM s GROUP BY ALL)
SELECT segment_id, weather_type, count, 100.0 * count / sum(count) OVER (PARTITION BY segment_id) AS percent
FROM g QUALIFY weather_type IS NOT NULL"""

CURRENT_SITUATION_SQL = "WITH " + SERIES_CTE + """
SELECT segment_id, "timestamp", avg_speed, temperature, precipitation, intensity_30min, cars, trucks, busses, weather_type
FROM s QUALIFY row_number() OVER (PARTITION BY segment_id ORDER BY "timestamp" DESC) = 1"""

RECENT_SPEED_SERIES_SQL = "WITH " + SERIES_CTE + """,
top AS (SELECT segment_id, "timestamp", avg_speed FROM s
        QUALIFY row_number() OVER (PARTITION BY segment_id ORDER BY "timestamp" DESC) <= 500)
SELECT segment_id, row_number() OVER (PARTITION BY segment_id ORDER BY "timestamp")::INTEGER AS rank, "timestamp", avg_speed
FROM top"""

TRAFFIC_STATUS_BANDS_SQL = "WITH " + SERIES_CTE + """
SELECT segment_id, "timestamp", avg_speed,
       CASE WHEN avg_speed IS NULL THEN NULL WHEN avg_speed >= 60 THEN 'free' WHEN avg_speed >= 40 THEN 'moderate'
            WHEN avg_speed >= 20 THEN 'dense' ELSE 'jam' END AS status,
       CASE WHEN avg_speed IS NULL THEN NULL WHEN avg_speed >= 60 THEN 'green' WHEN avg_speed >= 20 THEN 'orange'
            ELSE 'red' END AS color
FROM s"""

MODEL_FEATURES_SQL = "WITH " + SERIES_CTE + """,
f AS (
  SELECT segment_id, "timestamp", hour("timestamp")::INTEGER AS hour, (isodow("timestamp") - 1)::INTEGER AS day_of_week,
         month("timestamp")::INTEGER AS month, temperature, precipitation, intensity_30min, cars, trucks, busses,
         CASE weather_type WHEN 'clear' THEN 0 WHEN 'cloudy' THEN 1 WHEN 'rain' THEN 2 WHEN 'fog' THEN 3 END AS weather_encoded,
         avg_speed
  FROM s)
SELECT * FROM f
WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND precipitation IS NOT NULL AND NOT isnan(precipitation)
  AND avg_speed IS NOT NULL AND NOT isnan(avg_speed) AND weather_encoded IS NOT NULL"""

CORRELATION_VARIABLES = ["avg_speed", "temperature", "precipitation", "intensity_30min", "cars", "trucks",
                         "busses", "hour", "day_of_week"]


def _corr_pair(x: str, y: str) -> str:
    cx, cy = f"v.{x}", f"v.{y}"
    return (f"SELECT segment_id, '{x}' AS x, '{y}' AS y, CASE WHEN regr_count({cy}, {cx}) >= 2 AND regr_sxx({cy}, {cx}) > 0 "
            f"AND regr_syy({cy}, {cx}) > 0 THEN greatest(-1.0, least(1.0, regr_sxy({cy}, {cx}) / "
            f"sqrt(regr_sxx({cy}, {cx}) * regr_syy({cy}, {cx})))) END AS corr FROM v GROUP BY segment_id")


# Pairwise-complete Pearson correlation of every ordered pair of variables, per segment.
CORRELATION_MATRIX_SQL = "WITH " + SERIES_CTE + """,
v AS (SELECT segment_id, avg_speed::DOUBLE AS avg_speed, temperature::DOUBLE AS temperature,
             precipitation::DOUBLE AS precipitation, intensity_30min::DOUBLE AS intensity_30min, cars::DOUBLE AS cars,
             trucks::DOUBLE AS trucks, busses::DOUBLE AS busses, hour("timestamp")::DOUBLE AS hour,
             (isodow("timestamp") - 1)::DOUBLE AS day_of_week FROM s)
""" + "\nUNION ALL\n".join(_corr_pair(x, y) for x in CORRELATION_VARIABLES for y in CORRELATION_VARIABLES)


CONGESTION_EPISODES_SQL = "WITH " + SERIES_CTE + """,
marked AS (SELECT *, coalesce(avg_speed < 40 AND NOT isnan(avg_speed), false) AS slow,
                  row_number() OVER (PARTITION BY segment_id ORDER BY "timestamp") AS place FROM s),
runs AS (SELECT a.*, NOT coalesce(b.slow AND a."timestamp" <= b."timestamp" + INTERVAL 30 MINUTE, false) AS opens
         FROM marked a LEFT JOIN marked b ON a.segment_id = b.segment_id AND b.place = a.place - 1 WHERE a.slow),
numbered AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY segment_id ORDER BY "timestamp") AS episode FROM runs)
SELECT segment_id, min("timestamp") AS start_ts, max("timestamp") + INTERVAL 30 MINUTE AS end_ts, count(*) AS intervals,
       min(avg_speed) AS min_speed, avg(avg_speed) AS mean_speed, sum(intensity_30min)::BIGINT AS vehicles
FROM numbered GROUP BY segment_id, episode"""
