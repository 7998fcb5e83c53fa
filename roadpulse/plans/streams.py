"""Streaming jobs run over a landed detection table until it is consumed."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators.history import camera_history
from roadpulse.session import new_work_dir
from roadpulse.sources import schemas
from roadpulse.sources.tables import Tables
from roadpulse.streaming import jobs


def bronze_stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the detection table into bronze Parquet and read bronze back."""
    t = Tables(spark, root)
    work = new_work_dir(spark, "bronze_stream")
    q = jobs.ingest_bronze(jobs.raw_detection_stream(spark, t.path("detections")), f"{work}/bronze",
                           f"{work}/_checkpoint")
    q.awaitTermination()
    return spark.read.schema(schemas.DETECTIONS).parquet(f"{work}/bronze")


def _consumed(source: dict) -> bool:
    # The file source reports no latest offset; an unlimited batch took every
    # file listed when it started. Streams with a file limit must not be
    # stopped by this rule: wait for them with processAllAvailable.
    latest = source.get("latestOffset")
    return latest in (None, "None") or source.get("endOffset") == latest


def _run_until_consumed(q, poll_s: float = 0.2, max_wait_s: float = 3600.0) -> None:
    """Stop a triggered query once a finished batch has consumed its sources.

    ``processAllAvailable`` would wait for a further, empty trigger, which on
    a one-minute schedule means a minute of idling after the table is read.
    """
    deadline = time.time() + max_wait_s
    try:
        while q.isActive and time.time() < deadline:
            for p in q.recentProgress:
                srcs = p.get("sources", [])
                if p.get("batchId", -1) >= 0 and srcs and all(_consumed(s) for s in srcs):
                    return
            time.sleep(poll_s)
        if q.exception() is not None:
            raise q.exception()
        if q.isActive:
            q.processAllAvailable()
    finally:
        q.stop()


def congestion_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """The congestion mart maintained by a one-minute-trigger stream over the table."""
    t = Tables(spark, root)
    job = jobs.CongestionStream(spark, new_work_dir(spark, "congestion_stream"), camera_history(t.camera_changes()))
    _run_until_consumed(job.start(jobs.detection_stream(spark, t.path("detections")), trigger="60 seconds"))
    return job.mart()


def congestion_stream_drain_job(spark: SparkSession, root: str) -> DataFrame:
    """The congestion mart after one bounded run that ends with the input."""
    t = Tables(spark, root)
    job = jobs.CongestionStream(spark, new_work_dir(spark, "congestion_drain"), camera_history(t.camera_changes()))
    job.start(jobs.detection_stream(spark, t.path("detections")), trigger=None).awaitTermination()
    return job.mart()


def proximity_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """The dangerous-proximity mart maintained by a stream over the table."""
    t = Tables(spark, root)
    job = jobs.ProximityStream(spark, new_work_dir(spark, "proximity_stream"), camera_history(t.camera_changes()))
    job.start(jobs.detection_stream(spark, t.path("detections")), trigger=None).awaitTermination()
    return job.mart()


def quality_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """The quality log written by a stream over the table."""
    t = Tables(spark, root)
    job = jobs.QualityStream(spark, new_work_dir(spark, "quality_stream"))
    job.start(jobs.detection_stream(spark, t.path("detections")), trigger=None).awaitTermination()
    return job.log()
