"""Approximate jobs against exact answers, and the staged payload round trip."""

import math

import pandas as pd
from pyspark.sql import functions as F

from roadpulse.functions.payload import pack_payload, unpack_payload
from roadpulse.operators import frames, history, marts, quality
from roadpulse.sources.tables import Tables


def _rows(spark, data_root, folder="sf0.01"):
    t = Tables(spark, f"{data_root}/{folder}")
    return t, marts.congestion_rows(t.detections(), history.camera_history(t.camera_changes()))


def _rank_ok(values: pd.Series, v: float, p: float, tol_share: float) -> bool:
    n = len(values)
    lo = int((values < v).sum()) + 1
    hi = int((values <= v).sum())
    target = math.ceil(p * n)
    tol = max(1.0, tol_share * n)
    gap = 0 if lo <= target <= hi else min(abs(target - lo), abs(target - hi))
    return hi >= lo and gap <= tol


def test_distinct_vehicles_within_five_percent(spark, data_root):
    _, rows = _rows(spark, data_root)
    est = marts.distinct_vehicles(rows)
    exact = rows.filter(quality.tracked()).groupBy("segment_id", F.to_date("ts").alias("day")).agg(
        F.countDistinct("camera_id", "object_id").alias("exact"))
    j = est.join(exact, ["segment_id", "day"], "full").collect()
    assert j and all(r["exact"] is not None and r["vehicles_est"] is not None for r in j)
    assert all(abs(r["vehicles_est"] - r["exact"]) <= 0.05 * r["exact"] for r in j)


def test_speed_percentiles_ranks(spark, data_root):
    _, rows = _rows(spark, data_root)
    est = marts.speed_percentiles(rows).toPandas()
    vals = rows.filter(F.col("speed").isNotNull()).select(
        "segment_id", F.date_trunc("hour", "ts").alias("hour"), "speed").toPandas()
    groups = {k: g["speed"] for k, g in vals.groupby(["segment_id", "hour"])}
    assert len(groups) == len(est)
    for r in est.itertuples():
        g = groups[(r.segment_id, r.hour)]
        assert r.n == len(g)
        for p, v in ((0.5, r.p50), (0.85, r.p85), (0.95, r.p95)):
            assert _rank_ok(g, v, p, 0.01)


def test_arrival_lag_quantile_ranks(spark, data_root):
    t, _ = _rows(spark, data_root, "odd")
    det = t.detections()
    est = marts.arrival_lag_quantiles(det).toPandas()
    lags = det.filter(F.col("ts").isNotNull()).select(
        "camera_id", ((F.unix_micros("arrival_ts") - F.unix_micros("ts")) / 1e6).alias("lag")).toPandas()
    groups = {k: g["lag"] for k, g in lags.groupby("camera_id")}
    for r in est.itertuples():
        g = groups[r.camera_id]
        assert r.n == len(g)
        assert abs(r.late_share - (g > 60).mean()) < 1e-12 and abs(r.early_share - (g < -5).mean()) < 1e-12
        for p, v in ((0.5, r.p50), (0.99, r.p99), (0.999, r.p999)):
            assert _rank_ok(g, v, p, 0.001)


def test_payload_round_trip(spark, data_root):
    flat = frames.flatten_boxes(Tables(spark, f"{data_root}/odd").frame_boxes())
    packed = flat.select("confidence", "bbox", pack_payload("confidence", "bbox").alias("raw"))
    back = packed.select("confidence", "bbox", unpack_payload("raw").alias("u"))
    bad = back.filter(~(F.col("confidence").eqNullSafe(F.col("u.confidence")) & F.col("bbox").eqNullSafe(F.col("u.bbox"))))
    assert flat.count() > 0 and bad.count() == 0
    assert back.filter(~F.col("u.payload_ok")).count() == 0


def test_unpack_keeps_unreadable_payloads_visible(spark):
    # Made-up payloads for the test: valid, wrong kinds, cut off, not an object, NULL.
    df = spark.createDataFrame([('{"confidence": 0.5, "bbox": [1, 2, 3, 4], "debug": "x"}',),
                                ('{"confidence": "0.5", "bbox": "b"}',), ('{"confidence": 0.',), ("[1]",), (None,)], "raw string")
    out = [tuple(r) for r in df.select(unpack_payload("raw").alias("u")).select("u.*").collect()]
    assert out == [(0.5, [1, 2, 3, 4], True), (None, None, True), (None, None, False), (None, None, False),
                   (None, None, None)]
