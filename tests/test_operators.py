"""Operators on small hand-built rows, boundary cases included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse.functions.bands import congestion_level
from roadpulse.operators import history, marts, quality, series, staging
from roadpulse.operators.dedupe import dedupe_latest
from roadpulse.sources import schemas

T0 = dt.datetime(2026, 3, 16, 10, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def detections(spark, rows):
    """Detection rows from (id, camera, object, ts_s, arrival_s, type, speed, confidence, direction)."""
    full = [(i, cam, obj, None if ts is None else at(ts), at(arr), vt, sp, cf, d, f"frame_{i}.jpg", None, None)
            for i, cam, obj, ts, arr, vt, sp, cf, d in rows]
    return spark.createDataFrame(full, schemas.DETECTIONS)


def details(df):
    return {r["detection_id"]: r["details"] for r in df.collect()}


def test_check_messages_and_boundaries(spark):
    det = detections(spark, [
        (1, 7, 11, 0, 60, "car", 50.0, 0.9, "N"),            # exactly 60 s late passes
        (2, 7, 12, 0, 60.000001, "car", 50.0, 0.9, "N"),     # just above: reported with one decimal
        (3, 7, 13, 10, 5, "car", 50.0, 0.9, "N"),            # exactly 5 s ahead passes
        (4, 7, 14, 10.05, 5, "car", 180.05, 0.295, "N"),     # future, excessive, low confidence
        (5, 7, 15, 0, 1, "Car", -0.15, None, "N"),           # wrong case, negative, NULL confidence
        (6, 7, 16, None, 1, None, None, 0.1, "N"),           # no ts: no timeliness; NULL type
    ])
    d = details(quality.check_events(det))
    assert d[1] == "all_checks_passed"
    assert d[2] == "timestamp_lag: 60.0s"
    assert d[3] == "all_checks_passed"
    assert d[4] == "timestamp_future: -5.1s; excessive_speed: 180.1; low_confidence: 0.30"
    assert d[5] == "negative_speed: -0.2; invalid_vehicle_type: Car"
    assert d[6] == "invalid_vehicle_type: ; low_confidence: 0.10"


def test_repeat_rule_first_by_arrival_then_id(spark):
    det = detections(spark, [
        (10, 7, 5, 0, 3, "car", 50.0, 0.9, "N"),
        (9, 7, 5, 0, 2, "car", 55.0, 0.9, "N"),   # earliest arrival: the first occurrence
        (11, 7, 5, 0, 2, "car", 55.0, 0.9, "N"),  # same arrival, higher id: a repeat
        (12, 7, 0, 0, 1, "car", 50.0, 0.9, "N"),  # object 0 is never a repeat
        (13, 7, 0, 0, 1, "car", 50.0, 0.9, "N"),
    ])
    d = details(quality.check_events(det))
    assert d[9] == "all_checks_passed"
    assert d[10] == d[11] == "duplicate_detection: 5"
    assert d[12] == d[13] == "all_checks_passed"


def test_identical_copies_are_separate_occurrences(spark):
    row = (20, 7, 5, 0, 1, "car", 50.0, 0.9, "N")
    out = quality.check_events(detections(spark, [row] * 5).repartition(3)).collect()
    assert len(out) == 5
    assert sorted(r["passed"] for r in out) == [False, False, False, False, True]


def test_dedupe_latest_keeps_null_keys_and_is_idempotent(spark):
    df = spark.createDataFrame(
        [(1, "CAM_1", "car", at(0)), (2, "CAM_1", "car", at(0)), (3, " CAM_1", "car", at(0)),
         (4, None, "car", at(0)), (5, None, "car", at(0))],
        "detection_id long, camera_id string, vehicle_type string, detected_at timestamp")
    once = dedupe_latest(df, staging.DEDUPE_KEYS)
    assert sorted(r[0] for r in once.collect()) == [2, 3, 4, 5]
    assert sorted(r[0] for r in dedupe_latest(once, staging.DEDUPE_KEYS).collect()) == [2, 3, 4, 5]


def test_hourly_mean_rounds_half_away_from_zero(spark):
    rows = [(1, "CAM_1", "car", "10.05", at(0)), (2, "CAM_1", "bus", "10.10", at(1)),
            (3, "CAM_2", "bus", "0.05", at(0)), (4, "CAM_2", "car", "0.05", at(5))]
    df = spark.createDataFrame(rows, "detection_id long, camera_id string, vehicle_type string, s string, detected_at timestamp") \
        .withColumn("speed_kmh", F.col("s").cast("decimal(9,2)"))
    out = {r["camera_id"]: r for r in staging.hourly_traffic(df).collect()}
    assert str(out["CAM_1"]["avg_speed_kmh"]) == "10.1"   # 10.075
    assert str(out["CAM_2"]["avg_speed_kmh"]) == "0.1"    # 0.05
    assert out["CAM_1"]["primary_vehicle_type"] == "bus"  # tie goes to the smallest type
    assert out["CAM_1"]["total_vehicles"] == 2


def test_camera_history_drops_noop_changes(spark):
    ch = spark.createDataFrame([
        (1, "a", 10, None, "active", 5, at(0), at(1)),
        (1, "a", 10, None, "active", 5, at(100), at(101)),    # no change
        (1, "a", 11, None, "active", 5, at(200), at(201)),
        (1, "a", 12, None, "active", 5, at(200), at(300)),    # later record of the same change wins
        (1, "a", 12, None, "Active", 5, at(400), at(401)),    # case counts as a change
    ], schemas.CAMERA_CHANGES)
    h = history.camera_history(ch).orderBy("valid_from").collect()
    assert [(r["road_segment_id"], r["status"]) for r in h] == [(10, "active"), (12, "active"), (12, "Active")]
    assert [r["valid_to"] for r in h[:-1]] == [r["valid_from"] for r in h[1:]]
    assert h[-1]["valid_to"].year == 2100


def test_asof_weather_tolerance_and_ties(spark):
    w = spark.createDataFrame([
        (1, at(0), 5.0, "rain", None), (1, at(0), float("nan"), "snow", None),
        (1, at(7200), None, "fog", None), (1, at(7200), 1.0, "clear", None),
    ], schemas.WEATHER_READINGS).withColumn(
        "temp", F.when(F.isnan("temp"), None).otherwise(F.col("temp")))
    q = spark.createDataFrame([(1, 1, at(0)), (2, 1, at(10800)), (3, 1, at(7199)), (4, 1, at(7200 + 10800.000001)),
                               (5, 2, at(0)), (6, 1, None)], "id long, station_id long, ts timestamp")
    out = {r["id"]: r for r in history.attach_weather_asof(q, w).collect()}
    assert (out[1]["temp"], out[1]["condition"]) == (5.0, "rain")
    assert (out[2]["temp"], out[2]["condition"]) == (1.0, "clear")
    assert out[3]["condition"] == "rain"
    assert out[4]["weather_ts"] is None and out[5]["weather_ts"] is None and out[6]["weather_ts"] is None


def test_histogram_edges(spark):
    s = spark.createDataFrame([(1, at(0), 5.0), (1, at(1), 5.0), (2, at(0), 0.0), (2, at(1), 1.0), (2, at(2), 0.5)],
                              "segment_id long, timestamp timestamp, avg_speed double")
    h = series.speed_histogram(s, bins=4).collect()
    seg1 = sorted((r["bin"], r["lower"], r["upper"], r["count"]) for r in h if r["segment_id"] == 1)
    assert seg1[0][1] == 4.5 and seg1[-1][2] == 5.5 and sum(x[3] for x in seg1) == 2
    seg2 = {r["bin"]: r["count"] for r in h if r["segment_id"] == 2}
    assert seg2 == {1: 1, 2: 0, 3: 1, 4: 1}


def test_proximity_across_bucket_boundary(spark):
    rows = spark.createDataFrame([
        (1, 7, 1, at(59.5), "N", 100), (2, 7, 2, at(60.5), "N", 100),   # 1 s apart across a minute
        (3, 7, 2, at(61.0), "N", 100),                                  # same object as predecessor
        (4, 7, 0, at(62.9), "N", 100),                                  # untracked differs from all
    ], "detection_id long, camera_id long, object_id long, ts timestamp, direction string, segment_id long")
    ev = {r["detection_id"] for r in marts.proximity_events(rows).collect()}
    assert ev == {2, 4}
    counts = {r["ts"]: r["proximity_events_5min"] for r in marts.dangerous_proximity(rows).collect()}
    naive = {k: at(k).replace(tzinfo=None) for k in (120, 360, 420)}
    assert counts[naive[120]] == 2 and counts[naive[360]] == 2 and naive[420] not in counts


def test_merge_partials_example_and_idempotence(spark):
    p = spark.createDataFrame([(1, at(0), 50.0, 10), (1, at(0), 20.0, 30), (1, at(60), None, 4)],
                              "segment_id long, ts timestamp, avg_speed double, intensity long")
    m = marts.merge_partials(p)
    r = {x["ts"].replace(tzinfo=None): x for x in m.collect()}
    t0, t1 = at(0).replace(tzinfo=None), at(60).replace(tzinfo=None)
    assert (r[t0]["avg_speed"], r[t0]["intensity"], r[t0]["congestion_level"]) == (27.5, 40, 2)
    assert r[t1]["avg_speed"] is None and r[t1]["intensity"] == 4
    assert sorted(m.collect()) == sorted(marts.merge_partials(m).collect())


def test_congestion_bands(spark):
    df = spark.createDataFrame([(60.0,), (59.99,), (40.0,), (20.0,), (10.0,), (9.9,), (None,)], "s double")
    assert [r[0] for r in df.select(congestion_level("s")).collect()] == [0, 1, 1, 2, 3, 4, None]
