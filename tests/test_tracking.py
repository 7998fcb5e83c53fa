"""Tracks, vehicle counts and detector scores against plain versions that look at every box."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import tracking
from roadpulse.plans import video
from roadpulse.sources.tables import Tables


def area_share(a, b):
    cells = max(0, min(a[2], b[2]) - max(a[0], b[0])) * max(0, min(a[3], b[3]) - max(a[1], b[1]))
    size = lambda r: (r[2] - r[0]) * (r[3] - r[1])
    return cells / (size(a) + size(b) - cells)


def frames_of(df):
    """Per camera, the frames in time order with their usable boxes as (position, class, corners, confidence)."""
    cameras = defaultdict(dict)
    for r in df.select("camera_id", "frame_no", F.unix_micros("ts").alias("us"), "boxes").collect():
        boxes = [(i, b.class_id, b.bbox, b.confidence) for i, b in enumerate(r.boxes or (), 1) if b.class_id is not None and b.bbox
                 and len(b.bbox) == 4 and None not in b.bbox and b.bbox[0] < b.bbox[2] and b.bbox[1] < b.bbox[3]]
        cameras[r.camera_id][r.frame_no] = (r.us, r.frame_no, boxes, r.boxes is None)
    return {c: sorted(f.values(), key=lambda f: f[:2]) for c, f in cameras.items()}


def plain_tracks(df):
    found = {}
    for camera, frames in frames_of(df).items():
        last = {}  # every track ever begun
        for us, number, boxes, _ in frames:
            free = {b[0]: b for b in boxes}
            open_tracks = {s: v for s, v in last.items() if us - v[0] <= 1_000_000}
            while True:
                pairs = [(-area_share(v[1], b[2]), s, i) for s, v in open_tracks.items() for i, b in free.items()]
                pairs = [p for p in pairs if -p[0] >= 0.3]
                if not pairs:
                    break
                _, start, i = min(pairs)
                found[camera, number, i] = start
                last[start] = (us, free.pop(i)[2])
                del open_tracks[start]
            for i, b in free.items():
                found[camera, number, i] = (number, i)
                last[number, i] = (us, b[2])
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tracks_and_counts(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    want = plain_tracks(t.detector_boxes())
    rows = video.track_objects_job(spark, t.root).collect()
    assert {(r.camera_id, r.frame_no, r.box_index): (r.start_frame_no, r.start_box_index) for r in rows} == want and len(rows) == len(want)
    counts = video.video_vehicle_counts_job(spark, t.root)
    tracks = defaultdict(list)
    for r in rows:
        tracks[r.camera_id, r.start_frame_no, r.start_box_index].append(r)
    classes = [min(Counter(r.class_id for r in t).items(), key=lambda c: (-c[1], c[0]))[0] for t in tracks.values()]
    known = {r[0] for r in Tables(spark, t.root).camera_changes().select("camera_id").distinct().collect()}
    if {c for c, _, _ in tracks} <= known:
        assert counts.agg(F.sum("vehicles")).first()[0] == sum(c in tracking.COUNTED for c in classes)
    assert counts.where("mean_seconds < 0 or vehicles < 1").count() == 0


def test_tracks_survive_minutes_and_end_after_a_second(spark):
    box = lambda x: [(2, 0.9, [x, 0, x + 100, 50])]
    times = [59.2, 59.9, 60.9, 61.900001, 121.0, 121.5, 180.0, 180.4, 181.4, 182.5]
    rows = [(1, k, t, box(k)) for k, t in enumerate(times)] + [(1, 3, times[3], box(3)), (2, 0, 59.0, []), (2, 1, 60.0, None)]
    frames = spark.createDataFrame(rows, "camera_id long, frame_no long, s double, boxes array<struct<class_id int, confidence double, bbox array<int>>>")
    frames = frames.withColumn("ts", F.timestamp_micros((F.col("s") * 1_000_000).cast("long"))).drop("s")
    found = {r.frame_no: r.start_frame_no for r in tracking.track_objects(frames).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6, 8: 6, 9: 9}
    sessions = {r.frame_no: r.session for r in tracking.with_session(frames.where("camera_id = 1").dropDuplicates(["frame_no"])).collect()}
    assert [len({sessions[k] for k in part}) for part in ((0, 1, 2), (4, 5), (6, 7, 8), range(10))] == [1, 1, 1, 5]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_detector_scores(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    detected = {(c, f[1]): f[2] for c, frames in frames_of(t.detector_boxes()).items() for f in frames}
    want = {}
    for camera, frames in frames_of(t.frame_boxes()).items():
        for _, number, known, missing in frames:
            mine = [] if missing else detected.get((camera, number), [])
            for kind in {b[1] for b in (*known, *mine)}:
                true, ours = [b for b in known if b[1] == kind], [b for b in mine if b[1] == kind]
                free, shares = list(true), []
                for b in sorted(ours, key=lambda b: (b[3] is None or b[3] != b[3], -(b[3] or 0), b[0])):
                    best = min(free, key=lambda o: (-area_share(b[2], o[2]), o[0]), default=None)
                    if best and area_share(b[2], best[2]) >= 0.5:
                        shares.append(area_share(b[2], best[2]))
                        free.remove(best)
                want[camera, number, kind] = (len(true), len(ours), len(shares), pytest.approx(sum(shares) / len(shares)) if shares else None)
    rows = video.detect_frames_accuracy_job(spark, t.root).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == want and len(rows) == len(want)
