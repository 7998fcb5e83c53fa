"""Jobs over decoded video frames and detector output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import frames as ops
from roadpulse.operators import tracking
from roadpulse.operators.history import camera_history
from roadpulse.session import new_work_dir
from roadpulse.sources import sinks
from roadpulse.sources.tables import Tables


def sample_frames_job(spark: SparkSession, root: str) -> DataFrame:
    """Two whole frames per second per camera."""
    return ops.sample_frames(Tables(spark, root).frames())


def detect_frames_job(spark: SparkSession, root: str) -> DataFrame:
    """The contrast detector run over the sampled frames on executors."""
    return ops.detect_frames(ops.sample_frames(Tables(spark, root).frames()), ops.contrast_detector)


def flatten_frame_boxes_job(spark: SparkSession, root: str) -> DataFrame:
    """One detection row per detector box."""
    return ops.flatten_boxes(Tables(spark, root).frame_boxes())


def pack_payload_job(spark: SparkSession, root: str) -> DataFrame:
    """The staged JSON payload of each detector box."""
    return ops.box_payloads(ops.flatten_boxes(Tables(spark, root).frame_boxes()))


def video_frames_to_detections_job(spark: SparkSession, root: str) -> DataFrame:
    """Sampled frames' boxes as detection rows, appended to bronze."""
    t = Tables(spark, root)
    flat = ops.flatten_boxes(ops.boxes_of_sampled(ops.sample_frames(t.frames()), t.frame_boxes())).persist()
    sinks.append_batch(ops.as_bronze(flat), f"{new_work_dir(spark, 'bronze')}/detections", "0")
    return flat


def track_objects_job(spark: SparkSession, root: str) -> DataFrame:
    """Each detected box with the frame and box that its track began with."""
    return tracking.track_objects(Tables(spark, root).detector_boxes())


def video_vehicle_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles per road segment, minute and type, followed across frames so that each counts once."""
    t = Tables(spark, root)
    return tracking.vehicle_counts(tracking.track_objects(t.detector_boxes()), camera_history(t.camera_changes()))


def detect_frames_accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    """The deployed detector's boxes against the known ones, with its precision and recall stored beside them."""
    t = Tables(spark, root)
    out = new_work_dir(spark, "detector_accuracy")
    tracking.score_detector(t.detector_boxes(), t.frame_boxes()).write.parquet(f"{out}/frames")
    scores = spark.read.parquet(f"{out}/frames")
    tracking.precision_and_recall(scores).write.parquet(f"{out}/classes")
    return scores
