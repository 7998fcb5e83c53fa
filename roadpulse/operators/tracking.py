"""Following detected objects across frames, and scoring a detector against known boxes.

A track lives for a second after its last box, so a camera's recording falls
apart into sessions wherever no box is seen for longer. Sessions are dealt over
tasks, and a task reads its frames in time order, holding only the tracks that
can still go on. Neither a busy camera nor a recording without breaks has to fit
into memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.dedupe import keep_extreme
from roadpulse.operators.frames import class_name
from roadpulse.operators.history import attach_segment

try:
    from pyspark import cloudpickle

    # Executors need not have this package installed: the tracker travels with the task.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

#: A track goes on if its last box is at most so old and overlaps the new one at least so much.
MAX_GAP_US = 1_000_000
MIN_OVERLAP = 0.3
#: A detected box is right if it overlaps a known one at least so much.
MATCH_OVERLAP = 0.5

#: Stretch of time in which frames look for the frame before them, far longer than any gap bridged.
SESSION_BUCKET_US = 60_000_000

#: Vehicles that are counted, by class id.
COUNTED = {0: "person", 1: "bicycle", 2: "car", 3: "motorcycle", 5: "bus", 7: "truck"}


def valid_boxes(frames: DataFrame) -> DataFrame:
    """One row per frame (camera_id, frame_no, ts) with its usable boxes: position from 1, class and corners.

    Boxes need a class and four numbers that span an area. Rows equal in
    camera and frame number count once; ``boxes`` stays NULL where it is.
    """
    once = keep_extreme(frames.select("camera_id", "frame_no", "ts", "boxes"), ["camera_id", "frame_no"], ["ts"], latest=False)
    numbered = F.transform("boxes", lambda b, i: F.struct(
        (i + 1).alias("box_index"), b["class_id"].alias("class_id"), b["confidence"].alias("confidence"), b["bbox"].alias("bbox")))
    side = lambda b, i: F.get(b["bbox"], F.lit(i))
    usable = lambda b: F.coalesce(b["class_id"].isNotNull() & (F.size(b["bbox"]) == 4)
                                  & (side(b, 0) < side(b, 2)) & (side(b, 1) < side(b, 3)), F.lit(False))
    return once.withColumn("boxes", F.filter(numbered, usable))


def with_session(frames: DataFrame, max_gap_us: int = MAX_GAP_US) -> DataFrame:
    """Add ``session``, the time of the first frame since the last gap of over ``max_gap_us`` in the camera's frames.

    Gaps are found inside minutes. What crosses from minute to minute is worked
    out on one row per minute, so no camera's frames meet in one task.
    """
    if max_gap_us > SESSION_BUCKET_US:
        raise ValueError("a gap may last no longer than a minute")
    part = ["camera_id", "_minute"]
    us = F.unix_micros("ts")
    in_minute = Window.partitionBy(*part).orderBy("ts", "frame_no")
    timed = frames.withColumn("_minute", F.floor(us / SESSION_BUCKET_US))
    opens = F.when(us - F.lag(us).over(in_minute) > max_gap_us, F.col("ts"))
    timed = timed.withColumn("_opens", opens).withColumn(
        "_opened", F.max("_opens").over(in_minute.rowsBetween(Window.unboundedPreceding, 0)))
    minutes = timed.groupBy(*part).agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.max("_opens").alias("_latest"))
    by_minute = Window.partitionBy("camera_id").orderBy("_minute")
    before = F.lag("_last").over(by_minute)
    fresh = before.isNull() | (F.unix_micros("_first") - F.unix_micros(before) > max_gap_us)
    minutes = minutes.withColumn("_fresh", F.when(fresh, F.col("_first")))
    carried = F.last(F.coalesce("_latest", "_fresh"), ignorenulls=True).over(by_minute.rowsBetween(Window.unboundedPreceding, -1))
    minutes = minutes.select(*part, F.coalesce("_fresh", carried).alias("_entering"))
    return timed.join(minutes, part).withColumn("session", F.coalesce("_opened", "_entering")).drop("_minute", "_opens", "_opened", "_entering")


def overlap(a: list[int], b: list[int]) -> float:
    """Shared area of two boxes over the area they cover together."""
    width, height = min(a[2], b[2]) - max(a[0], b[0]), min(a[3], b[3]) - max(a[1], b[1])
    if width <= 0 or height <= 0:
        return 0.0
    shared = width * height
    return shared / ((a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - shared)


class Tracker:
    """Gives each box of a camera's frames, fed in time order, the track it belongs to."""

    def __init__(self, max_gap_us: int, min_overlap: float):
        self.max_gap_us, self.min_overlap = max_gap_us, min_overlap
        self.tracks: dict[tuple[int, int], tuple[int, list[int]]] = {}  # first frame and box: last time and box

    def follow(self, time_us: int, frame_no: int, boxes: list[dict]) -> list[tuple[int, int]]:
        """The first frame number and box index of each box's track."""
        self.tracks = {start: last for start, last in self.tracks.items() if time_us - last[0] <= self.max_gap_us}
        pairs = [(-shared, start, box["box_index"], k) for start, (_, last) in self.tracks.items()
                 for k, box in enumerate(boxes) if (shared := overlap(last, box["bbox"])) >= self.min_overlap]
        found: dict[int, tuple[int, int]] = {}
        taken = set()
        for _, start, _, k in sorted(pairs):
            if k not in found and start not in taken:
                found[k] = start
                taken.add(start)
        out = [found.get(k, (frame_no, box["box_index"])) for k, box in enumerate(boxes)]
        self.tracks |= {start: (time_us, box["bbox"]) for start, box in zip(out, boxes)}
        return out


def track_objects(frames: DataFrame, max_gap_us: int = MAX_GAP_US, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Follow boxes from frame to frame: one row per usable box, with the frame and box its track began with.

    In each frame, boxes continue the tracks they overlap most, whatever their
    class. The greatest overlap is taken first; ties go to the older track, then
    to the earlier box. Boxes left over begin a track. Frames are in order of
    time, then number; frames without a time are left out.
    """
    seen = valid_boxes(frames).where((F.size("boxes") > 0) & F.col("ts").isNotNull())
    laid = with_session(seen, max_gap_us).repartition("camera_id", "session").sortWithinPartitions("camera_id", "session", "ts", "frame_no")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tracker, current = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if (row["camera_id"], row["session"]) != current:
                    tracker, current = Tracker(max_gap_us, min_overlap), (row["camera_id"], row["session"])
                starts = tracker.follow(row["us"], row["frame_no"], row["boxes"])
                out += [(row["camera_id"], row["frame_no"], box["box_index"], row["us"], box["class_id"], *start)
                        for box, start in zip(row["boxes"], starts)]
            names = ("camera_id", "frame_no", "box_index", "us", "class_id", "start_frame_no", "start_box_index")
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    found = laid.select("camera_id", F.unix_micros("session").alias("session"), F.unix_micros("ts").alias("us"), "frame_no", "boxes").mapInArrow(
        run, "camera_id long, frame_no long, box_index int, us long, class_id int, start_frame_no long, start_box_index int")
    return found.select("camera_id", "frame_no", "box_index", F.timestamp_micros("us").alias("ts"), "class_id", "start_frame_no", "start_box_index")


def vehicle_counts(tracks: DataFrame, history: DataFrame) -> DataFrame:
    """Vehicles per road segment, minute and type, each counted once, when its track begins.

    A track's class is the most frequent one of its boxes (ties: the smallest
    id). Tracks of other things than vehicles and people, and those of cameras
    without a segment at that time, are left out.
    """
    track = ["camera_id", "start_frame_no", "start_box_index"]
    by_class = tracks.groupBy(*track, "class_id").agg(F.count("*").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    whole = by_class.groupBy(*track).agg(
        F.min_by("class_id", F.struct(-F.col("n"), F.col("class_id"))).alias("class_id"), F.min("first").alias("first"), F.max("last").alias("last"))
    typed = whole.withColumn("vehicle_type", class_name(F.col("class_id"), COUNTED)).where("vehicle_type is not null")
    placed = attach_segment(typed, history, ts="first").where("segment_id is not null")
    seconds = (F.unix_micros("last") - F.unix_micros("first")) / 1e6
    return placed.groupBy("segment_id", F.date_trunc("minute", "first").alias("ts"), "vehicle_type").agg(
        F.count("*").alias("vehicles"), F.avg(seconds).alias("mean_seconds"))


def matched_overlaps(detected: list[dict], known: list[dict], least: float) -> list[float]:
    """Overlaps of detected boxes with the known boxes they are matched to, one to one.

    Detected boxes choose in order of confidence (missing and NaN last), then
    position; each takes the free known box that it overlaps most.
    """
    sure = lambda b: b["confidence"] if b["confidence"] is not None and b["confidence"] == b["confidence"] else float("-inf")
    free, out = sorted(known, key=lambda b: b["box_index"]), []
    for box in sorted(detected, key=lambda b: (-sure(b), b["box_index"])):
        shared = [overlap(box["bbox"], other["bbox"]) for other in free]
        if shared and max(shared) >= least:
            out.append(max(shared))
            del free[shared.index(max(shared))]
    return out


def score_detector(detected: DataFrame, known: DataFrame, least: float = MATCH_OVERLAP) -> DataFrame:
    """Compare a detector's boxes with known ones, per frame and class.

    Frames count if their known boxes were delivered (not NULL); where the
    detector has no row or no boxes, it found nothing. Returns camera_id,
    frame_no, class_id, the numbers of true_boxes, detected_boxes and
    matched_boxes, and mean_overlap of the matched ones (NULL if none).
    """
    frame = ["camera_id", "frame_no"]
    truth = valid_boxes(known).where("boxes is not null").select(*frame, F.col("boxes").alias("known"))
    both = truth.join(valid_boxes(detected).select(*frame, F.col("boxes").alias("detected")), frame, "left")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                boxes = {}
                for side in ("known", "detected"):
                    for box in row[side] or ():
                        boxes.setdefault(box["class_id"], {"known": [], "detected": []})[side].append(box)
                for class_id, b in boxes.items():
                    found = matched_overlaps(b["detected"], b["known"], least)
                    out.append((row["camera_id"], row["frame_no"], class_id, len(b["known"]), len(b["detected"]), len(found),
                                sum(found) / len(found) if found else None))
            if out:
                names = (*frame, "class_id", "true_boxes", "detected_boxes", "matched_boxes", "mean_overlap")
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return both.mapInArrow(run, "camera_id long, frame_no long, class_id int, true_boxes long, detected_boxes long, "
                                "matched_boxes long, mean_overlap double")


def precision_and_recall(scores: DataFrame) -> DataFrame:
    """Per class over all frames: the share of detected boxes that are right, and of true boxes that were found."""
    right = F.sum("matched_boxes")
    return scores.groupBy("class_id").agg(
        F.try_divide(right, F.sum("detected_boxes")).alias("precision"), F.try_divide(right, F.sum("true_boxes")).alias("recall"))
