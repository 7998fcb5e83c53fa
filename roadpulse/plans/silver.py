"""The silver layer and the versioned dimensions it is built with."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import history
from roadpulse.operators.dedupe import dedupe_latest, drop_copies
from roadpulse.session import new_work_dir
from roadpulse.sources import sinks
from roadpulse.sources.tables import Tables

RETENTION_AS_OF = dt.datetime(2026, 9, 26, tzinfo=dt.timezone.utc)
RETENTION_DAYS = 180
SILVER_COLUMNS = ["detection_id", "camera_id", "segment_id", "ts", "vehicle_type", "speed",
                  "confidence", "valid_from", "valid_to"]


def to_silver(det: DataFrame, cameras_history: DataFrame) -> DataFrame:
    """Silver detections: one row per detection, repeats removed, valid speed, segment attached."""
    d = drop_copies(det.filter(F.col("ts").isNotNull()), "detection_id")
    d = dedupe_latest(d, ["camera_id", "ts", "vehicle_type"])
    d = d.filter(F.col("speed").between(0, 180))
    seg = history.attach_segment(d, cameras_history)
    return seg.select("detection_id", "camera_id", "segment_id", "ts", "vehicle_type", "speed",
                      "confidence", F.col("arrival_ts").alias("valid_from"),
                      history.open_end().alias("valid_to"))


def apply_retention(silver: DataFrame, as_of: Column, days: int = RETENTION_DAYS) -> DataFrame:
    """Rows whose valid_from is strictly later than as_of minus ``days``."""
    return silver.filter(F.col("valid_from") > as_of - F.make_dt_interval(F.lit(days)))


def write_silver(silver: DataFrame, path: str) -> None:
    """Write silver partitioned by month of ts, sorted by detection_id and ts."""
    sinks.write_monthly(silver, path, "ts", ["detection_id", "ts"])


def expire_silver(spark: SparkSession, path: str, as_of: Column, days: int = RETENTION_DAYS) -> list[str]:
    """Apply retention to the silver table at ``path``, rewriting only months that lose rows.

    Returns the months rewritten. The kept rows of those months are staged
    first, because a table cannot be read and overwritten by one job.
    """
    table = spark.read.parquet(path)
    cutoff = as_of - F.make_dt_interval(F.lit(days))
    losing = table.filter(~(F.col("valid_from") > cutoff)).select("month").distinct()
    months = [r["month"] for r in losing.collect()]  # one row per month: a few dozen per year
    if not months:
        return []
    keep = table.filter(F.col("month").isin(months) & (F.col("valid_from") > cutoff))
    stage = f"{path.rstrip('/')}_stage"
    keep.write.mode("overwrite").partitionBy("month").parquet(stage)
    kept = spark.read.parquet(stage)
    (kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(path))
    emptied = set(months) - {r["month"] for r in kept.select("month").distinct().collect()}
    for m in emptied:
        spark.createDataFrame([], table.drop("month").schema).write.mode("overwrite").parquet(f"{path}/month={m}")
    sinks.delete_own(spark, stage)
    return months


def camera_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The type-2 camera history, written to the camera history table and read back."""
    out = new_work_dir(spark, "camera_history")
    history.camera_history(Tables(spark, root).camera_changes()).write.parquet(out)
    return spark.read.parquet(out)


def attach_segment_job(spark: SparkSession, root: str) -> DataFrame:
    """Each detection with the segment and station of its camera's version at ts."""
    t = Tables(spark, root)
    det = t.detections().select("detection_id", "camera_id", "ts")
    return history.attach_segment(det, history.camera_history(t.camera_changes()))


def attach_weather_asof_job(spark: SparkSession, root: str) -> DataFrame:
    """Each detection with its station's latest weather reading within three hours."""
    t = Tables(spark, root)
    det = t.detections().select("detection_id", "camera_id", "ts")
    seg = history.attach_segment(det, history.camera_history(t.camera_changes()))
    wx = history.attach_weather_asof(seg, t.weather())
    return wx.select("detection_id", "camera_id", "ts", "station_id", F.col("temp").alias("temperature"),
                     F.col("condition").alias("weather_condition"), "weather_ts")


def latest_segment_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per segment version as the replacing table declares it."""
    return history.latest_segment_versions(Tables(spark, root).road_segments())


def silver(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return to_silver(t.detections(), history.camera_history(t.camera_changes()))


def silver_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Silver detections, written by month and read back."""
    out = new_work_dir(spark, "silver")
    rows = silver(spark, root)
    write_silver(rows, out)
    return sinks.read_back(spark, out, rows.schema).select(*SILVER_COLUMNS)


def apply_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Silver detections after the 180-day retention as of 2026-09-26 UTC."""
    out = new_work_dir(spark, "silver")
    rows = silver(spark, root)
    write_silver(rows, out)
    if sinks.try_read(spark, out) is not None:
        expire_silver(spark, out, F.lit(RETENTION_AS_OF).cast("timestamp"))
    return sinks.read_back(spark, out, rows.schema).select(*SILVER_COLUMNS)
