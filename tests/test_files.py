"""Files of a table that differ from the rest, and the 30-minute series from CSV."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roadpulse.sources import schemas
from roadpulse.sources.tables import SchemaMismatch, Tables, read_bronze_detections, read_traffic_csv


@pytest.mark.parametrize("at", [0, 3, 6])
def test_one_file_without_a_column_fails_the_read(spark, data_root, tmp_path, at):
    good = spark.read.parquet(f"{data_root}/sf0.001/detections.parquet").limit(50)
    for k in range(7):
        (good.drop("speed") if k == at else good).coalesce(1).write.parquet(str(tmp_path / f"day={k}"))
    with pytest.raises(SchemaMismatch, match="speed"):
        read_bronze_detections(spark, str(tmp_path))
    assert read_bronze_detections(spark, str(tmp_path / f"day={(at + 1) % 7}")).count() == 50


def test_a_retyped_column_in_one_file_fails_the_read(spark, data_root, tmp_path):
    good = spark.read.parquet(f"{data_root}/sf0.001/detections.parquet").limit(50)
    for k in range(3):
        (good.withColumn("camera_id", F.col("camera_id").cast("string")) if k == 1 else good).coalesce(1).write.mode("append").parquet(str(tmp_path))
    with pytest.raises(SchemaMismatch, match="camera_id"):
        read_bronze_detections(spark, str(tmp_path))


ROWS = [  # text made up to be hard to read back
    ["7", "2026-03-16 07:30:00.123456", "2026-03-16", "07:30:00", "0.1", ' "rain", \nor\r\nснег ', "", "-1.5e-7", "", "10", "5", "3", "2"],
    ["7", "2026-03-16 08:00:00", "2026-03-16", "08:00:00", "", "", "2", "12.25", "0.30000000000000004", "1", "1", "0", "0"]]


def csv_text(names, rows):
    quoted = lambda v: '"' + v.replace('"', '""') + '"' if set(v) & set('",\n\r ') else v
    return "\n".join(",".join(map(quoted, r)) for r in [names, *rows]) + "\n"


def test_csv_in_any_column_order(spark, tmp_path):
    names = schemas.TRAFFIC_SERIES.fieldNames()
    (tmp_path / "a.csv").write_text(csv_text(names, ROWS), newline="")
    turned = [dict(zip(names, r)) for r in ROWS[::-1]]
    (tmp_path / "b.csv").write_text(csv_text(["note", *names[::-1]], [["x", *(r[n] for n in names[::-1])] for r in turned]), newline="")
    for path in (tmp_path, tmp_path / "a.csv", tmp_path / "b.csv"):
        df = read_traffic_csv(spark, str(path))
        first, second = df.withColumn("us", F.unix_micros("timestamp") % 1_000_000).orderBy("timestamp").collect()
        assert df.schema == schemas.TRAFFIC_SERIES
        assert (first.segment_id, first.us, first.time, first.avg_speed, first.temperature) == (7, 123456, "07:30:00", 0.1, -1.5e-7)
        assert (first.weather_type, first.weather_code, first.precipitation) == (ROWS[0][5], None, None)
        assert (second.avg_speed, second.weather_type, second.precipitation, second.busses) == (None, None, 0.30000000000000004, 0)


def test_csv_that_lacks_a_column_or_has_bad_numbers_fails(spark, tmp_path):
    names = schemas.TRAFFIC_SERIES.fieldNames()
    (tmp_path / "a.csv").write_text(csv_text(names, ROWS))
    (tmp_path / "b.csv").write_text(csv_text(names[:-1], [r[:-1] for r in ROWS]))
    with pytest.raises(SchemaMismatch, match="busses"):
        read_traffic_csv(spark, str(tmp_path))
    (tmp_path / "c.csv").write_text(csv_text(names, [["seven", *ROWS[0][1:]]]))
    with pytest.raises(PySparkException):
        read_traffic_csv(spark, str(tmp_path / "c.csv")).collect()


def test_backtest_pairs_and_later_rows(spark, data_root):
    from roadpulse.operators import forecast as fc
    from roadpulse.plans import forecasting

    series = Tables(spark, f"{data_root}/sf0.01").traffic_series().persist()
    since = fc.cutoff(series)
    early = fc.model_features(series).where(F.col("timestamp") < since)
    later = series.withColumn("avg_speed", F.when(F.col("timestamp") < since, F.col("avg_speed")).otherwise(F.col("avg_speed") + 500))
    lo, hi = early.agg(F.min("avg_speed"), F.max("avg_speed")).first()
    model = forecasting.fit(early, early.count())
    pairs = fc.backtest(model, later, since)
    speeds = {(r.segment_id, r.timestamp): r.avg_speed for r in later.collect() if r.avg_speed is not None and not math.isnan(r.avg_speed)}
    import datetime as dt
    origins = [(r.segment_id, r.timestamp) for r in fc.model_features(later).where(F.col("timestamp") >= since).collect()]
    want = {(s, t, h): (speeds[s, t], speeds[s, t + dt.timedelta(minutes=h)]) for s, t in origins for h in (30, 60, 120)
            if (s, t + dt.timedelta(minutes=h)) in speeds}
    found = pairs.collect()
    assert {(r.segment_id, r.timestamp, r.horizon_min): (r.current_speed, r.observed_speed) for r in found} == want and len(found) == len(want) > 100
    assert all(lo <= r.prediction <= hi for r in found)
    errors = forecasting.forecast_backtest_job(spark, f"{data_root}/sf0.01").collect()
    assert sum(r.n for r in errors) == len(want)
    assert all(r.mae <= 1.2 * r.persistence_mae for r in errors if r.horizon_min == 30 and r.n >= 1000), errors
