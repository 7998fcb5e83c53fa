"""Laws the marts and writers promise, on real table folders."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadpulse.operators import history, marts, staging
from roadpulse.plans import gold, silver, warehouse
from roadpulse.sources import sinks
from roadpulse.sources.tables import Tables


def test_flow_shares_sum_to_100(spark, data_root):
    f = gold.flow_structure_job(spark, f"{data_root}/sf0.01")
    sums = f.groupBy("segment_id", "ts").agg(F.sum("share_percent").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 100) > 1e-9).count() == 0


def test_camera_versions_never_overlap_and_differ(spark, data_root):
    h = history.camera_history(Tables(spark, f"{data_root}/odd").camera_changes())
    w = Window.partitionBy("camera_id").orderBy("valid_from")
    n = h.select("*", F.lead("valid_from").over(w).alias("nxt"), F.lag("status").over(w).alias("ps"),
                 F.lag("location").over(w).alias("pl"), F.lag("road_segment_id").over(w).alias("pr"),
                 F.lag("station_id").over(w).alias("pst"), F.lag("calibration_date").over(w).alias("pc"))
    assert n.filter(F.col("nxt").isNotNull() & (F.col("valid_to") != F.col("nxt"))).count() == 0
    assert n.filter(F.col("valid_from") >= F.col("valid_to")).count() == 0
    same = (F.col("status").eqNullSafe(F.col("ps")) & F.col("location").eqNullSafe(F.col("pl"))
            & F.col("road_segment_id").eqNullSafe(F.col("pr")) & F.col("station_id").eqNullSafe(F.col("pst"))
            & F.col("calibration_date").eqNullSafe(F.col("pc")))
    assert n.filter(F.col("ps").isNotNull() & same).count() == 0


def test_upsert_is_idempotent(spark, data_root):
    root = f"{data_root}/sf0.001"
    mart = staging.hourly_traffic(warehouse.enriched(spark, root), F.lit(None).cast("timestamp")).withColumn("day", F.to_date("hour"))
    wh = tempfile.mkdtemp(prefix="rp-up-")
    path = f"{wh}/mart"
    first = mart.filter(F.col("hour") < F.lit("2026-03-30").cast("timestamp"))
    first.write.partitionBy("day").parquet(path)
    sinks.upsert_partitions(spark, path, mart, warehouse.MART_KEYS, "day", wh)
    once = sorted(spark.read.parquet(path).select(*warehouse.MART_COLUMNS).collect())
    sinks.upsert_partitions(spark, path, mart, warehouse.MART_KEYS, "day", wh)
    twice = sorted(spark.read.parquet(path).select(*warehouse.MART_COLUMNS).collect())
    assert once == twice == sorted(mart.select(*warehouse.MART_COLUMNS).collect())


def test_monthly_rewrite_replaces_only_its_months(spark, data_root):
    root = f"{data_root}/sf0.001"
    mc = gold.minute_congestion(spark, root).drop("update_time")
    path = tempfile.mkdtemp(prefix="rp-month-") + "/mart"
    sinks.write_monthly(mc, path, "ts", ["segment_id", "ts"])
    before = sorted(spark.read.parquet(path).collect())
    march = mc.filter(F.month("ts") == 3)
    sinks.write_monthly(march, path, "ts", ["segment_id", "ts"])
    assert sorted(spark.read.parquet(path).collect()) == before


def test_retention_twice_changes_nothing(spark, data_root):
    root = f"{data_root}/sf0.001"
    path = tempfile.mkdtemp(prefix="rp-silver-") + "/silver"
    silver.write_silver(silver.silver(spark, root), path)
    as_of = F.lit(silver.RETENTION_AS_OF).cast("timestamp")
    silver.expire_silver(spark, path, as_of)
    once = sorted(spark.read.parquet(path).collect())
    assert silver.expire_silver(spark, path, as_of) == []
    assert sorted(spark.read.parquet(path).collect()) == once
    assert spark.read.parquet(path).filter(F.col("valid_from") <= as_of - F.expr("INTERVAL 180 DAYS")).count() == 0


def test_dedupe_twice_changes_nothing(spark, data_root):
    staged = Tables(spark, f"{data_root}/odd").staging()
    from roadpulse.operators.dedupe import dedupe_latest
    once = dedupe_latest(staged, staging.DEDUPE_KEYS)
    twice = dedupe_latest(once, staging.DEDUPE_KEYS)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.select("detection_id").distinct().count() == once.count()


def test_congestion_rows_unique_per_repeat_key(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    rows = marts.congestion_rows(t.detections(), history.camera_history(t.camera_changes()))
    keyed = marts.repeat_key(rows)
    assert keyed.groupBy("_k_cam", "_k_obj", "_k_ts", "_k_id").count().filter("count > 1").count() == 0


def test_gold_refresh_writes_every_mart(spark, data_root):
    root = f"{data_root}/sf0.001"
    report = {r["mart"]: r for r in gold.refresh_gold_marts(spark, root, tempfile.mkdtemp(prefix="rp-gold-")).collect()}
    assert set(report) == {"congestion", "historical_trends", "flow_structure", "heavy_truck_hours",
                           "dangerous_proximity", "forecast", "prescriptive_actions"}
    assert report["congestion"]["rows"] == gold.minute_congestion(spark, root).count()
    assert report["flow_structure"]["rows"] == gold.flow_structure_job(spark, root).count()
    assert report["dangerous_proximity"]["rows"] == gold.dangerous_proximity_job(spark, root).count()
    written = spark.read.parquet(report["congestion"]["path"])
    assert "month" in written.columns and written.count() == report["congestion"]["rows"]
