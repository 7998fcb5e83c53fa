"""Gold marts over the detection table.

Each job rebuilds the congestion rows (gated, de-duplicated detections with
their segment) and aggregates them. ``refresh_gold_marts`` builds the rows
once, persists them in the shared folder and derives every mart from that copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import history, incidents, marts
from roadpulse.session import new_work_dir
from roadpulse.sources import sinks
from roadpulse.sources.tables import Tables

ACTIONS_AS_OF = dt.datetime(2026, 3, 31, 18, 0, tzinfo=dt.timezone.utc)
CONGESTION_COLUMNS = ["segment_id", "ts", "avg_speed", "intensity", "congestion_level", "update_time"]


def congestion_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return marts.congestion_rows(t.detections(), history.camera_history(t.camera_changes()))


def minute_congestion(spark: SparkSession, root: str) -> DataFrame:
    return marts.minute_congestion(congestion_rows(spark, root))


def minute_congestion_job(spark: SparkSession, root: str) -> DataFrame:
    """The per-minute congestion mart, written by month and read back."""
    out = new_work_dir(spark, "congestion_mart")
    mart = minute_congestion(spark, root)
    sinks.write_monthly(mart, out, "ts", ["segment_id", "ts"])
    return sinks.read_back(spark, out, mart.schema).select(*CONGESTION_COLUMNS)


def write_monthly_mart_job(spark: SparkSession, root: str) -> DataFrame:
    """The congestion mart written into month folders and read back with its month."""
    out = new_work_dir(spark, "congestion_mart")
    mart = minute_congestion(spark, root).drop("update_time")
    sinks.write_monthly(mart, out, "ts", ["segment_id", "ts"])
    df = sinks.read_back(spark, out, mart.withColumn("month", sinks.month_of("ts")).schema)
    return df.select("segment_id", "ts", "avg_speed", "intensity", "congestion_level",
                     F.col("month").cast("string").alias("month"))


def latest_congestion_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten newest rows of the congestion mart."""
    top = marts.latest_rows(minute_congestion(spark, root), n, [F.col("ts").desc(), F.col("segment_id").asc()])
    return top.select("segment_id", "ts", "avg_speed", "intensity", "congestion_level")


def historical_trends_job(spark: SparkSession, root: str) -> DataFrame:
    """15-minute speed and volume with the change against the week before."""
    return marts.historical_trends(congestion_rows(spark, root))


def flow_structure_job(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle types per segment and 5-minute bucket, with shares."""
    return marts.flow_structure(congestion_rows(spark, root))


def heavy_truck_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Trucks per segment, date and peak hour, flagged above the threshold."""
    return marts.heavy_truck_hours(congestion_rows(spark, root))


def dangerous_proximity_job(spark: SparkSession, root: str) -> DataFrame:
    """Close-following events over sliding five-minute windows."""
    return marts.dangerous_proximity(congestion_rows(spark, root))


def prescriptive_actions_job(spark: SparkSession, root: str) -> DataFrame:
    """Actions from the latest congestion, proximity and truck signals at the report time (default 2026-03-31 18:00 UTC)."""
    rows = congestion_rows(spark, root)
    return marts.prescriptive_actions(
        marts.minute_congestion(rows), marts.dangerous_proximity(rows), marts.heavy_truck_hours(rows),
        F.lit(ACTIONS_AS_OF).cast("timestamp"))


def traffic_facts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    segments = history.latest_segment_versions(t.road_segments())
    return marts.traffic_facts(congestion_rows(spark, root), t.weather(), segments)


def traffic_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """The 30-minute series per segment built from detections and weather."""
    return traffic_facts(spark, root)


def approx_distinct_vehicles_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tracked vehicles per segment and day."""
    return marts.distinct_vehicles(congestion_rows(spark, root))


def approx_speed_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated speed percentiles per segment and hour."""
    return marts.speed_percentiles(congestion_rows(spark, root))


def refresh_gold_marts(spark: SparkSession, root: str, warehouse: str, as_of=ACTIONS_AS_OF) -> DataFrame:
    """Rebuild every gold mart from the detections, the camera history and the series.

    The congestion rows are written once to ``warehouse/congestion_rows`` (a
    table in the shared folder, which also cuts the lineage) and every mart is
    derived from that copy. Returns one row per mart with its rows and path.
    """
    from roadpulse.operators import forecast as fc
    from roadpulse.plans import forecasting

    wh = warehouse.rstrip("/")
    congestion_rows(spark, root).write.mode("overwrite").parquet(f"{wh}/congestion_rows")
    rows = spark.read.parquet(f"{wh}/congestion_rows")
    minute = marts.minute_congestion(rows)
    proximity = marts.dangerous_proximity(rows)
    trucks = marts.heavy_truck_hours(rows)
    version, model = forecasting.trained(spark, root)
    outputs = {
        "congestion": (minute, ["segment_id", "ts"], "ts"),
        "historical_trends": (marts.historical_trends(rows), ["segment_id", "ts"], "ts"),
        "flow_structure": (marts.flow_structure(rows), ["segment_id", "ts"], "ts"),
        "heavy_truck_hours": (trucks.withColumn("_ts", F.to_timestamp("date")), ["segment_id", "date"], "_ts"),
        "dangerous_proximity": (proximity, ["segment_id", "ts"], "ts"),
        "forecast": (fc.forecast_mart(fc.horizons(model, forecasting.current(spark, root)), version),
                     ["segment_id", "forecast_ts"], "forecast_ts"),
        "prescriptive_actions": (marts.prescriptive_actions(
            minute, proximity, trucks,
            F.lit(as_of).cast("timestamp")), ["segment_id", "action_type"], "valid_until"),
    }
    report = []
    for name, (df, sort_by, ts) in outputs.items():
        path = f"{wh}/{name}"
        sinks.write_monthly(df, path, ts, sort_by)
        # Counted from the written files: range partitioning samples its input
        # in a separate pass, so an observation during the write would count twice.
        written = sinks.try_read(spark, path)  # an empty mart leaves no files
        report.append((name, 0 if written is None else written.count(), path))
    return spark.createDataFrame(report, "mart string, rows long, path string")


def gold_marts_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh all gold marts into a fresh warehouse folder; one report row per mart."""
    return refresh_gold_marts(spark, root, new_work_dir(spark, "gold"))


def speed_limit_compliance_job(spark: SparkSession, root: str) -> DataFrame:
    """Detections over the speed limit in force, per segment and hour."""
    t = Tables(spark, root)
    return marts.speed_limit_compliance(congestion_rows(spark, root), history.latest_segment_versions(t.road_segments()))


def travel_time_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Travel time and its ratio to free flow per segment and 15 minutes."""
    t = Tables(spark, root)
    return marts.travel_time_index(congestion_rows(spark, root), history.latest_segment_versions(t.road_segments()))


def accident_impact_job(spark: SparkSession, root: str) -> DataFrame:
    """Each accident with the speeds around it and the close following before it."""
    out = new_work_dir(spark, "accident_impact")
    rows = congestion_rows(spark, root)
    rows.write.parquet(f"{out}/rows")  # read for speeds and for headways
    rows = spark.read.schema(rows.schema).parquet(f"{out}/rows")
    return incidents.accident_impact(incidents.latest_messages(Tables(spark, root).accidents()), rows, marts.proximity_events(rows))
