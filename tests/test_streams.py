"""Streams over several micro-batches and a restart equal the batch result."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadpulse.operators import history, marts, quality
from roadpulse.sources.tables import Tables
from roadpulse.streaming import jobs


def _split_into_files(spark, root, folder, parts):
    """Write the detections of ``root`` as ``parts`` files, file k holding every parts-th row."""
    det = Tables(spark, root).detections().withColumn("_k", F.pmod(F.xxhash64("detection_id", "arrival_ts"), F.lit(parts)))
    for k in range(parts):
        det.filter(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(folder)
    return det.drop("_k")


def _rows(df, drop):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def test_congestion_stream_batches_and_restart(spark, data_root):
    root = f"{data_root}/sf0.001"
    t = Tables(spark, root)
    hist = history.camera_history(t.camera_changes())
    src = tempfile.mkdtemp(prefix="rp-src-")
    det = Tables(spark, root).detections().withColumn("_k", F.pmod(F.col("detection_id"), F.lit(3)))
    work = tempfile.mkdtemp(prefix="rp-work-")
    job = jobs.CongestionStream(spark, work, hist, ttl_days=40)  # each file spans the whole four weeks
    for k in range(3):
        det.filter(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(src)
        job.start(jobs.detection_stream(spark, src, max_files=1), trigger=None).awaitTermination()
    want = marts.minute_congestion(marts.congestion_rows(t.detections(), hist))
    # speeds are added up in another order, which may change their last digit
    exact = lambda df: _rows(df.withColumn("avg_speed", F.round("avg_speed", 9)), ["update_time"])
    assert exact(job.mart()) == exact(want)


def test_congestion_stream_takes_rows_back_and_forgets_keys(spark, tmp_path):
    # detections made up for the test: id, vehicle, day, seconds from event to arrival, speed
    from roadpulse.sources import schemas
    batches = [[(5, 1, 1, 9, 50.0), (6, 2, 1, 9, 70.0)], [(4, 1, 1, 3, 20.0), (6, 2, 1, 9, 70.0), (7, 0, 1, 1, None)], [(8, 3, 20, 0, 10.0)],
               [(9, 4, 1, 0, 30.0), (7, 0, 1, 1, None)]]
    history = spark.sql("SELECT 1L camera_id, 77L road_segment_id, 1L station_id, timestamp'2020-01-01' valid_from, timestamp'2100-01-01' valid_to")
    job, found = jobs.CongestionStream(spark, str(tmp_path / "out"), history), []
    for batch in batches:
        rows = [f"({i}L, 1L, {v}L, timestamp'2026-03-{d:02} 12:00:00', timestamp'2026-03-{d:02} 12:00:{lag:02}', 'car', {s or 'cast(null as double)'}D, 0.9D, 'N', 'f', null, null)".replace(")D", ")")
                for i, v, d, lag, s in batch]
        made = spark.sql(f"SELECT * FROM VALUES {', '.join(rows)}").toDF(*schemas.DETECTIONS.fieldNames())
        made.select(*[F.col(f.name).cast(f.dataType) for f in schemas.DETECTIONS]).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        job.start(jobs.detection_stream(spark, str(tmp_path / "in"), max_files=1), trigger=None).awaitTermination()
        found.append([(r.ts.day, r.avg_speed, r.intensity) for r in job.mart().orderBy("ts").collect()])
    # id 4 arrived before id 5 and takes its place; by day 20, day 1 is forgotten, so the repeat of id 7 counts again
    assert found == [[(1, 60.0, 2)], [(1, 45.0, 3)], [(1, 45.0, 3), (20, 10.0, 1)], [(1, 40.0, 5), (20, 10.0, 1)]]


def test_quality_stream_flags_repeats_from_earlier_batches(spark, data_root):
    root = f"{data_root}/sf0.001"
    src = tempfile.mkdtemp(prefix="rp-src-")
    det = Tables(spark, root).detections()
    # Files in arrival order, as a stream receives them; then the last 50 rows
    # of the third file are delivered again in a fourth.
    ordered = det.withColumn("_r", F.percent_rank().over(Window.orderBy("arrival_ts", "detection_id")))
    for lo, hi in ((0.0, 1 / 3), (1 / 3, 2 / 3), (2 / 3, 1.01)):
        ordered.filter((F.col("_r") >= lo) & (F.col("_r") < hi)).drop("_r").coalesce(1).write.mode("append").parquet(src)
    again = ordered.orderBy(F.col("_r").desc()).limit(50).drop("_r")
    again.coalesce(1).write.mode("append").parquet(src)
    job = jobs.QualityStream(spark, tempfile.mkdtemp(prefix="rp-work-"))
    job.start(jobs.detection_stream(spark, src, max_files=1), trigger=None).awaitTermination()
    log = job.log()
    assert log.select("id").distinct().count() == log.count() == det.count() + 50
    want = quality.quality_log(quality.check_events(spark.read.parquet(src)))
    got = log.drop("id")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_bronze_ingest_restart_keeps_every_row_once(spark, data_root):
    root = f"{data_root}/sf0.001"
    src = tempfile.mkdtemp(prefix="rp-src-")
    det = _split_into_files(spark, root, src, 2)
    work = tempfile.mkdtemp(prefix="rp-work-")
    for _ in range(2):  # the second run finds nothing new
        jobs.ingest_bronze(jobs.detection_stream(spark, src, max_files=1), f"{work}/bronze", f"{work}/ck").awaitTermination()
    out = spark.read.parquet(f"{work}/bronze")
    assert out.count() == det.count()
    assert out.exceptAll(det).count() == 0 and det.exceptAll(out).count() == 0


def test_batch_job_audit_over_several_runs(spark, data_root):
    from roadpulse.operators import staging as st
    from roadpulse.plans import warehouse
    root = f"{data_root}/odd"
    t = Tables(spark, root)
    src = tempfile.mkdtemp(prefix="rp-src-")
    staged = t.staging().withColumn("_r", F.percent_rank().over(Window.orderBy("ingested_at", "detection_id")))
    etl = warehouse.BatchEtl(spark, tempfile.mkdtemp(prefix="rp-wh-"), t.camera_changes(), t.weather())
    for lo, hi in ((0.0, 0.4), (0.4, 0.7), (0.7, 1.01)):
        staged.filter((F.col("_r") >= lo) & (F.col("_r") < hi)).drop("_r").coalesce(1).write.mode("append").parquet(src)
        etl.run(src)
    etl.run(src)  # nothing new: nothing changes
    cleaned = etl.current("cleaned_detections")
    audit = spark.read.parquet(etl.path("quality_audit")).toPandas()
    loads = sorted(r[0] for r in cleaned.select("load_start").distinct().collect())
    assert len(audit) == 2 * len(loads)
    for load in loads[:: max(1, len(loads) // 15)] + [loads[-1]]:
        upto = cleaned.filter(F.col("load_start") <= F.lit(load))
        want = st.audit_counts(upto).first()
        got = audit[audit["load_start"] == load].set_index("check_name")["issue_count"]
        assert got["duplicate_check"] == want["duplicate_groups"]
        assert got["speed_validation"] == want["invalid_speed_count"]
    mart = etl.mart().drop("updated_at")
    want_mart = st.hourly_traffic(warehouse.enriched(spark, root)).drop("updated_at")
    assert mart.exceptAll(want_mart).count() == 0 and want_mart.exceptAll(mart).count() == 0


def test_batch_job_gives_one_mart_however_the_rows_are_cut(spark, data_root):
    from roadpulse.operators import staging as st
    from roadpulse.plans import warehouse
    t = Tables(spark, f"{data_root}/odd")
    etl = warehouse.BatchEtl(spark, tempfile.mkdtemp(prefix="rp-wh-"), t.camera_changes(), t.weather())
    src = tempfile.mkdtemp(prefix="rp-src-")
    # Each load is dealt over three runs, later rows of a repeat not always last.
    for k in (1, 0, 2):
        t.staging().where(F.pmod(F.xxhash64("detection_id"), F.lit(3)) == k).coalesce(1).write.mode("append").parquet(src)
        etl.run(src)
    rows = lambda df, *drop: sorted(map(tuple, df.drop(*drop).collect()), key=str)
    want = st.clean_loads(t.staging())
    assert rows(etl.current("cleaned_detections").select(want.columns), "processed_at") == rows(want, "processed_at")
    assert rows(etl.mart(), "updated_at") == rows(st.hourly_traffic(warehouse.enriched(spark, t.root)), "updated_at")
    counts = st.audit_counts(want).first()
    last = spark.read.parquet(etl.path("quality_audit")).where("batch = 2").groupBy("check_name").agg(F.max("issue_count")).collect()
    assert dict(map(tuple, last)) == {"duplicate_check": counts.duplicate_groups, "speed_validation": counts.invalid_speed_count}


def test_hours_without_rows_leave_the_mart(spark, tmp_path):
    from roadpulse.sources import sinks
    table = lambda text: spark.sql(f"SELECT * FROM VALUES {text} AS t(k, v, day)")
    path = str(tmp_path / "mart")
    sinks.upsert_partitions(spark, path, table("(1, 'a', 'x'), (2, 'b', 'x'), (3, 'c', 'y')"), ["k"], "day", str(tmp_path))
    sinks.upsert_partitions(spark, path, table("(1, 'A', 'x'), (4, 'd', 'z')"), ["k"], "day", str(tmp_path), table("(1, '', 'x'), (3, '', 'y'), (4, '', 'z')"))
    assert sorted(map(tuple, spark.read.parquet(path).select("k", "v", "day").collect())) == [(1, "A", "x"), (2, "b", "x"), (4, "d", "z")]
