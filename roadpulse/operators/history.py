"""Versioned dimensions: camera history, segment versions and the as-of lookups.

Dimensions are small next to the detections (cameras and stations number in
the thousands), so joins against them are written as plain equi-joins with a
range condition; adaptive execution measures the dimension side at run time and
broadcasts it when it is small, and falls back to a sort-merge join (with skew
splitting) when it is not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.dedupe import keep_extreme

OPEN_END = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
CAMERA_TRACKED = ["location", "road_segment_id", "calibration_date", "status", "station_id"]


def open_end():
    """The far-future end of a current version, 2100-01-01 00:00:00 UTC."""
    return F.lit(OPEN_END).cast("timestamp")


def scd2(changes: DataFrame, keys: list[str], tracked: list[str], ts: str,
         loaded: str, tie_order: list[str]) -> DataFrame:
    """Type-2 history from a change feed.

    Per key and change time the latest recorded row wins (ties by
    ``tie_order``, NULL lowest). Changes that repeat the previous version's
    tracked attributes are dropped; each survivor is valid from its change time
    to the next survivor's, the last one to 2100-01-01.
    """
    latest = keep_extreme(changes, [*keys, ts], [loaded, *tie_order], latest=True)
    w = Window.partitionBy(*keys).orderBy(ts)
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag(ts).over(w).isNull()
    kept = latest.withColumn("_keep", first | ~same).filter("_keep")
    return kept.select(
        *keys, *tracked,
        F.col(ts).alias("valid_from"),
        F.coalesce(F.lead(ts).over(w), open_end()).alias("valid_to"),
    )


def camera_history(changes: DataFrame) -> DataFrame:
    """Versions of camera attributes: one per real change, [valid_from, valid_to) intervals."""
    h = scd2(changes, ["camera_id"], CAMERA_TRACKED, "changed_at", "loaded_at",
             ["road_segment_id", "station_id", "location", "status", "calibration_date"])
    return h.select("camera_id", "location", "road_segment_id", "calibration_date", "status",
                    "station_id", "valid_from", "valid_to")


def latest_segment_versions(segments: DataFrame) -> DataFrame:
    """One row per (segment_id, valid_from): the highest valid_to, then the latest load."""
    return keep_extreme(segments, ["segment_id", "valid_from"], ["valid_to", "loaded_at"],
                        latest=True).select(*segments.columns)


def attach_segment(det: DataFrame, history: DataFrame, camera: str = "camera_id", ts: str = "ts") -> DataFrame:
    """Add segment_id and station_id of the camera version valid at each row's time.

    Rows without a matching version (NULL time, unknown camera, time before the
    first change) keep NULLs. Every input row is kept.
    """
    h = history.select(
        F.col("camera_id").alias("_cam"), F.col("road_segment_id").alias("segment_id"),
        "station_id", F.col("valid_from").alias("_vf"), F.col("valid_to").alias("_vt"))
    cond = (F.col(camera) == F.col("_cam")) & (F.col("_vf") <= F.col(ts)) & (F.col(ts) < F.col("_vt"))
    return det.join(h, cond, "left").drop("_cam", "_vf", "_vt")


def weather_points(weather: DataFrame) -> DataFrame:
    """One reading per (station, ts): highest temp wins (NULL lowest), then the greatest condition."""
    return keep_extreme(weather, ["station_id", "ts"], ["temp", "condition"], latest=True)


def weather_intervals(weather: DataFrame, tolerance_s: int, bucket_s: int) -> DataFrame:
    """Readings as intervals [ts, next reading) cut to the tolerance, one row per time bucket touched.

    A reading can only answer detections within ``tolerance_s`` after it and
    before the station's next reading, so each reading spans at most
    tolerance / bucket + 1 buckets. The bucket turns the as-of lookup into an
    equi-join instead of a nested loop.
    """
    pts = weather_points(weather)
    w = Window.partitionBy("station_id").orderBy("ts")
    tol = tolerance_s * 1_000_000
    iv = pts.select(
        "station_id", F.col("ts").alias("w_ts"), "temp", "condition",
        *[c for c in ("precipitation",) if c in pts.columns],
        F.lead("ts").over(w).alias("w_next"),
    )
    end_us = F.unix_micros("w_ts") + tol
    step = bucket_s * 1_000_000
    first_b = F.floor(F.unix_micros("w_ts") / step)
    last_b = F.floor(end_us / step)
    return iv.withColumn("_bucket", F.explode(F.sequence(first_b, last_b)))


def attach_weather_asof(df: DataFrame, weather: DataFrame, station: str = "station_id",
                        ts: str = "ts", tolerance_s: int = 3 * 3600,
                        bucket_s: int = 3600) -> DataFrame:
    """Add the latest reading of each row's station at or before ``ts`` within the tolerance.

    Adds weather_ts, temp, condition (and precipitation when the readings have
    it); all NULL when nothing matches. Every input row is kept.
    """
    iv = weather_intervals(weather, tolerance_s, bucket_s)
    step = bucket_s * 1_000_000
    left = df.withColumn("_qbucket", F.floor(F.unix_micros(F.col(ts)) / step))
    right = iv.withColumnRenamed("station_id", "_st")
    tol = F.expr(f"INTERVAL {tolerance_s} SECONDS")
    cond = ((F.col(station) == F.col("_st")) & (F.col("_qbucket") == F.col("_bucket"))
            & (F.col("w_ts") <= F.col(ts)) & (F.col(ts) >= F.col("w_ts"))
            & (F.col(ts) <= F.col("w_ts") + tol)
            & (F.col("w_next").isNull() | (F.col(ts) < F.col("w_next"))))
    out = left.join(right, cond, "left").drop("_st", "_bucket", "_qbucket", "w_next")
    return out.withColumnRenamed("w_ts", "weather_ts")
