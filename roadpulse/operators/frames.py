"""Video frames to detection rows: sampling, distributed detection, flattening.

Decoding video is outside Spark; the jobs start from decoded frames (RGB bytes
with width and height). Detection runs a caller-supplied model once per task
through ``mapInPandas``, so the model is loaded per executor task rather than
per frame.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.payload import pack_payload
from roadpulse.operators.dedupe import drop_copies, keep_extreme
from roadpulse.sources import schemas

try:
    from pyspark import cloudpickle

    # Executors need not have this package installed: the per-task detection
    # code of this module travels with the task.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

# Detector class ids and names (the COCO label ids the detector emits); other ids have no name.
CLASS_NAMES = {0: "person", 1: "bicycle", 2: "car", 3: "motorcycle", 5: "bus", 7: "truck",
               9: "traffic light", 16: "dog"}

FLAT_COLUMNS = ["camera_id", "frame_no", "box_index", "ts", "vehicle_type", "confidence", "bbox",
                "object_id", "frame_path"]


def whole_frames(frames: DataFrame) -> DataFrame:
    """Frames whose buffer holds exactly width x height x 3 bytes, one copy of each."""
    ok = F.length("pixels") == F.col("width") * F.col("height") * 3
    return drop_copies(frames.filter(ok).withColumn("_k", F.struct("camera_id", "frame_no")), "_k").drop("_k")


def sample_frames(frames: DataFrame, fps: float = 2) -> DataFrame:
    """One whole frame per camera and 1/fps-second interval: the earliest, then the lowest number."""
    period_us = 1_000_000 / fps
    w = whole_frames(frames).withColumn("_slot", F.floor(F.unix_micros("ts") / F.lit(period_us)))
    kept = keep_extreme(w, ["camera_id", "_slot"], ["ts", "frame_no"], latest=False)
    return kept.select("camera_id", "frame_no", "ts", "width", "height", "pixels")


Detector = Callable[[np.ndarray], list[tuple[int, float, int | None, list[int]]]]


def detect_frames(frames: DataFrame, make_detector: Callable[[], Detector]) -> DataFrame:
    """Run a detector over frames; one output row per frame with its array of boxes.

    ``make_detector`` is called once per task on the executor and returns a
    function from an (height, width, 3) uint8 array to a list of
    (class_id, confidence, track_id, [x1, y1, x2, y2]).
    """
    out_schema = schemas.FRAME_BOXES

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detector = make_detector()
        for pdf in batches:
            boxes = []
            for pix, w, h in zip(pdf["pixels"], pdf["width"], pdf["height"]):
                img = np.frombuffer(pix, dtype=np.uint8).reshape(int(h), int(w), 3)
                boxes.append([{"class_id": int(c), "confidence": float(p),
                               "track_id": None if t is None else int(t), "bbox": [int(v) for v in b]}
                              for c, p, t, b in detector(img)])
            yield pd.DataFrame({"camera_id": pdf["camera_id"], "frame_no": pdf["frame_no"],
                                "ts": pdf["ts"], "boxes": boxes})

    return frames.select("camera_id", "frame_no", "ts", "width", "height", "pixels").mapInPandas(run, out_schema)


def contrast_detector(threshold: int = 60, class_id: int = 2) -> Detector:
    """A small model-free detector: one box around pixels far from the frame's median colour.

    Stands in where no trained network is deployed; a real deployment passes a
    factory that loads its network instead.
    """
    def detect(img: np.ndarray):
        med = np.median(img.reshape(-1, 3), axis=0)
        mask = np.abs(img.astype(np.int16) - med).max(axis=2) > threshold
        if not mask.any():
            return []
        ys, xs = np.nonzero(mask)
        conf = float(min(1.0, mask.mean() * 4 + 0.3))
        return [(class_id, conf, None, [int(xs.min()), int(ys.min()), int(xs.max()) + 1, int(ys.max()) + 1])]
    return detect


def class_name(class_id: Column, names: Mapping[int, str] = CLASS_NAMES) -> Column:
    m = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, class_id)


def flatten_boxes(frame_boxes: DataFrame, names: Mapping[int, str] = CLASS_NAMES) -> DataFrame:
    """One detection row per box: class name, object id (track, else frame number) and frame path."""
    e = frame_boxes.select("camera_id", "frame_no", "ts", F.posexplode("boxes").alias("_pos", "b"))
    track = F.col("b.track_id")
    return e.select(
        "camera_id", "frame_no", (F.col("_pos") + 1).cast("int").alias("box_index"), "ts",
        class_name(F.col("b.class_id"), names).alias("vehicle_type"),
        F.col("b.confidence").alias("confidence"), F.col("b.bbox").alias("bbox"),
        F.coalesce(F.nullif(track, F.lit(0)), F.col("frame_no")).alias("object_id"),
        F.concat(F.lit("frame_"), F.col("frame_no").cast("string"), F.lit("_"),
                 F.coalesce(track.cast("string"), F.lit("None")), F.lit(".jpg")).alias("frame_path"),
    )


def box_payloads(flat: DataFrame) -> DataFrame:
    """The staged JSON payload of each flattened box."""
    return flat.select("camera_id", "frame_no", "box_index", pack_payload("confidence", "bbox").alias("raw_payload"))


def boxes_of_sampled(sampled: DataFrame, frame_boxes: DataFrame) -> DataFrame:
    """Detector rows of the sampled frames only."""
    return frame_boxes.join(sampled.select("camera_id", "frame_no"), ["camera_id", "frame_no"], "left_semi")


def as_bronze(flat: DataFrame) -> DataFrame:
    """Flattened boxes in the bronze detection schema, ready to append."""
    return flat.select(
        F.xxhash64("camera_id", "frame_no", "box_index").alias("detection_id"), "camera_id", "object_id", "ts",
        F.current_timestamp().alias("arrival_ts"), "vehicle_type", F.lit(None).cast("double").alias("speed"),
        "confidence", F.lit(None).cast("string").alias("direction"), "frame_path",
        F.lit(None).cast("double").alias("weather_temp"), F.lit(None).cast("string").alias("weather_condition"))
