"""The quality stream over many micro-batches: replays, restarts and keys that are forgotten."""

import os

from pyspark.sql import functions as F

from roadpulse.sources import schemas
from roadpulse.sources.tables import Tables
from roadpulse.streaming import jobs


def rows(df):
    return sorted(map(tuple, df.drop("id").collect()), key=str)


def consume(spark, job, source):
    job.start(jobs.detection_stream(spark, str(source), max_files=1)).awaitTermination()


def test_a_batch_processed_again_changes_nothing(spark, data_root, tmp_path):
    detections = Tables(spark, f"{data_root}/sf0.001").detections()
    for k in range(2):
        detections.where(F.col("detection_id") % 2 == k).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    job = jobs.QualityStream(spark, str(tmp_path / "out"))
    consume(spark, job, tmp_path / "in")
    before, ids = rows(job.log()), {r.id for r in job.log().select("id").collect()}
    assert len(before) == len(ids) == detections.count()
    # as if the job had stopped after writing the last batch's rows, before noting that it is done
    commits = tmp_path / "out" / "_checkpoint" / "commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if (commits / name).exists():
            os.remove(commits / name)
    consume(spark, jobs.QualityStream(spark, str(tmp_path / "out")), tmp_path / "in")
    assert rows(job.log()) == before and {r.id for r in job.log().select("id").collect()} == ids


def test_old_keys_are_forgotten_and_late_rows_logged(spark, tmp_path):
    # detections made up for the test: day of the event, day of arrival, vehicle
    batches = [[(1, 1, 7), (1, 1, 8), (None, 1, 9)], [(1, 2, 7), (None, 2, 9), (2, 2, 0)], [(20, 20, 7)], [(1, 20, 7), (1, 21, 7), (None, 21, 9)],
               [(25, 25, 1)], [(1, 25, 7)]]
    job = jobs.QualityStream(spark, str(tmp_path / "out"))
    number = 0
    for batch in batches:
        day = lambda d: f"timestamp'2026-03-{d:02} 12:00:00'" if d else "cast(null as timestamp)"
        for event, arrival, vehicle in batch:
            number += 1
        values = ", ".join(f"({number - len(batch) + i}L, 1L, {v}L, {day(e)}, {day(a)}, 'car', 50D, 0.9D, 'N', 'f', null, null)" for i, (e, a, v) in enumerate(batch))
        made = spark.sql(f"SELECT * FROM VALUES {values}").toDF(*schemas.DETECTIONS.fieldNames())
        made.select(*[F.col(f.name).cast(f.dataType) for f in schemas.DETECTIONS]).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        consume(spark, job, tmp_path / "in")
    log = job.log().orderBy("id").collect()
    assert len(log) == number
    repeats = [(r.timestamp.day, r.object_id) for r in log if "duplicate_detection" in r.details]
    # day 1's keys are gone by day 20; the late row then starts anew and is remembered for another week
    assert sorted(repeats) == [(2, "7"), (2, "9"), (21, "7"), (25, "7")]
    state = spark.read.format("statestore").option("stateVarName", "seen").load(str(tmp_path / "out" / "_checkpoint"))
    assert 0 < state.count() < 6
