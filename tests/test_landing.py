"""Raw data stays as delivered, tables may be folders of part files, and batches can be processed again."""

import os

from pyspark.sql import functions as F

from roadpulse.functions.payload import unpack_payload
from roadpulse.plans import forecasting, streams
from roadpulse.sources.tables import Tables
from roadpulse.streaming import jobs


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/odd/detections.parquet")
    raw.repartition(3).write.parquet(str(tmp_path / "detections.parquet"))
    os.symlink(f"{data_root}/odd/camera_changes.parquet", tmp_path / "camera_changes.parquet")
    landed = streams.bronze_stream_ingest_job(spark, str(tmp_path))
    assert landed.count() == raw.count() > 0
    assert landed.filter(F.isnan("speed")).count() == raw.filter(F.isnan("speed")).count() > 0
    key = ["segment_id", "ts"]
    by_folder = streams.congestion_stream_drain_job(spark, str(tmp_path)).drop("update_time")
    by_file = streams.congestion_stream_drain_job(spark, f"{data_root}/odd").drop("update_time")
    assert sorted(map(tuple, by_folder.collect()), key=str) == sorted(map(tuple, by_file.collect()), key=str) and by_file.count(), key


def test_payloads_must_be_one_json_object(spark):
    # payloads made up for this test
    texts = ['{"confidence": 0.5, "bbox": [1, 2, 3, 4]}', '{"confidence": 0.5} junk', "{'confidence': 0.5}", '{"confidence": "NaN"}',
             '{"confidence": 1}, {"confidence": 2}', "[1]", "", None, "{}",
             '{"confidence": 0.5}] junk', '{"a": 1, "a": 2, "confidence": 0.25}', '{"confidence": 0.5} ], [ {"a": 1}', "null"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", unpack_payload("t").alias("p")).orderBy("i").collect()
    assert [r.p.payload_ok for r in found] == [True, False, False, True, False, False, False, None, True, False, True, False, False]
    assert [r.p.confidence for r in found] == [0.5] + [None] * 9 + [0.25, None, None]


def test_models_follow_their_rows(spark, data_root, tmp_path):
    series = spark.read.parquet(f"{data_root}/sf0.001/traffic_series.parquet").persist()
    tables = {"same": series.repartition(5), "faster": series.withColumn("avg_speed", F.col("avg_speed") + 100)}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / name / "traffic_series.parquet"))
    version, _ = forecasting.trained(spark, f"{data_root}/sf0.001")
    assert forecasting.trained(spark, str(tmp_path / "same"))[0] == version
    assert forecasting.trained(spark, str(tmp_path / "faster"))[0] != version
