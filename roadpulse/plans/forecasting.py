"""Forecasting jobs: features, split, training, evaluation and forecasts.

Training is the expensive step, so a fitted model is kept per input folder
and parameters for the life of the Python process (as a dashboard caches its
model) and saved under the shared folder with its version name.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import forecast as fc
from roadpulse.operators import series as ops
from roadpulse.plans import gold
from roadpulse.session import new_work_dir, shared_root
from roadpulse.sources.tables import Tables

_MODELS: dict[tuple, tuple[str, PipelineModel]] = {}


def model_version(content: str, trees: int = fc.TREES, seed: int = fc.SEED, depth: int = fc.MAX_DEPTH) -> str:
    """A stable name for the model trained on rows with this content and these parameters."""
    digest = hashlib.sha1(f"{content}|{trees}|{seed}|{depth}".encode()).hexdigest()[:10]
    return f"speed-rf-t{trees}-d{depth}-s{seed}-{digest}"


def features(spark: SparkSession, root: str) -> DataFrame:
    return fc.model_features(Tables(spark, root).traffic_series())


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    return fc.split(features(spark, root))


def training_tasks(n_rows: int) -> int:
    """How many tasks share the rows. Each also sends statistics of all tree nodes, so small ones cost more than they save."""
    return 8 + n_rows // 250_000


def fit(rows: DataFrame, n_rows: int) -> PipelineModel:
    """The forest fitted on rows laid out by their keys, so that neither the files' order nor the partitioning changes the trees."""
    laid = rows.repartition(training_tasks(n_rows), "segment_id", "timestamp").sortWithinPartitions("segment_id", "timestamp").persist()
    model = fc.train(laid)
    laid.unpersist()
    return model


def trained(spark: SparkSession, root: str) -> tuple[str, PipelineModel]:
    """(version, model) fitted on the training split of the series; trained once per process and content."""
    rows = split_rows(spark, root).filter(~F.col("is_test")).drop("is_test")
    content = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)"))).first()
    key = (spark.sparkContext.applicationId, tuple(content))
    if key not in _MODELS:
        model = fit(rows, content[0])
        version = model_version(str(tuple(content)))
        model.write().overwrite().save(f"{shared_root(spark)}/roadpulse-models/{version}")
        _MODELS[key] = (version, model)
    return _MODELS[key]


def model_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The model's ten features and label, incomplete rows dropped."""
    return features(spark, root)


def train_test_split_job(spark: SparkSession, root: str) -> DataFrame:
    """The reproducible 80/20 assignment of model rows."""
    return split_rows(spark, root).select("segment_id", "timestamp", "is_test")


def train_speed_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the trained forest for every model row."""
    _, model = trained(spark, root)
    return model.transform(features(spark, root)).select("segment_id", "timestamp", "prediction")


def regression_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """MAE and R squared on the held-out rows."""
    _, model = trained(spark, root)
    test = split_rows(spark, root).filter("is_test")
    return fc.regression_metrics(model.transform(test))


def feature_importance_job(spark: SparkSession, root: str) -> DataFrame:
    """Impurity importances of the features, smallest first."""
    _, model = trained(spark, root)
    return fc.feature_importance(model, spark)


def current(spark: SparkSession, root: str) -> DataFrame:
    return ops.current_situation(Tables(spark, root).traffic_series())


def what_if_forecast_job(spark: SparkSession, root: str, minutes: int = 60, overrides: dict | None = None) -> DataFrame:
    """Forecast one hour after each segment's latest observation."""
    _, model = trained(spark, root)
    return fc.what_if(model, current(spark, root), minutes, overrides)


def forecast_horizons_job(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts 30, 60 and 120 minutes ahead per segment."""
    _, model = trained(spark, root)
    return fc.horizons(model, current(spark, root))


def describe_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Each horizon forecast against the current speed."""
    _, model = trained(spark, root)
    cur = current(spark, root)
    return fc.describe(fc.horizons(model, cur), cur)


def forecast_mart_job(spark: SparkSession, root: str) -> DataFrame:
    """The forecast mart, written sorted by segment and forecast time and read back."""
    version, model = trained(spark, root)
    mart = fc.forecast_mart(fc.horizons(model, current(spark, root)), version)
    out = new_work_dir(spark, "forecast_mart")
    mart.repartitionByRange("segment_id", "forecast_ts").sortWithinPartitions("segment_id", "forecast_ts") \
        .write.parquet(out)
    return spark.read.parquet(out)


def facts_speed_model_eval_job(spark: SparkSession, root: str) -> DataFrame:
    """Train and score the forest on the 30-minute facts built from detections."""
    facts = gold.traffic_facts(spark, root)
    rows = fc.split(fc.model_features(facts)).persist()
    model = fit(rows.filter(~F.col("is_test")).drop("is_test"), rows.count())
    m = fc.regression_metrics(model.transform(rows.filter("is_test")))
    n_train = rows.filter(~F.col("is_test")).agg(F.count(F.lit(1)).alias("n_train"))
    return n_train.crossJoin(m).select("n_train", "n_test", "mae", "r2")


def forecast_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """How far forecasts made in the last fifth of the series miss, by a model of the four fifths before."""
    series = Tables(spark, root).traffic_series().persist()
    since = fc.cutoff(series)
    rows = fc.model_features(series).where(F.col("timestamp") < since)
    out = new_work_dir(spark, "forecast_backtest")
    fc.backtest(fit(rows, rows.count()), series, since).write.parquet(out)
    series.unpersist()
    return fc.backtest_errors(spark.read.parquet(out))


def speed_forecast_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's panels as one table per segment.

    Current conditions and their traffic status, the 30/60/120-minute forecasts
    with the 60-minute trend, and the held-out accuracy of the model.
    """
    _, model = trained(spark, root)
    cur = current(spark, root)
    desc = fc.describe(fc.horizons(model, cur), cur)
    wide = desc.groupBy("segment_id").pivot("horizon_min", list(fc.HORIZONS)).agg(
        F.first("prediction").alias("forecast"), F.first("trend").alias("trend"))
    status = ops.status_bands(cur).select("segment_id", "status", "color", "recommendation")
    metrics = regression_metrics_job(spark, root)
    panel = cur.join(status, "segment_id").join(wide, "segment_id", "left").crossJoin(metrics)
    return panel.select(
        "segment_id", "timestamp", "avg_speed", "temperature", "precipitation", "intensity_30min",
        "weather_type", "status", "color", "recommendation",
        *[F.col(f"{h}_forecast").alias(f"forecast_{h}min") for h in fc.HORIZONS],
        F.col("60_trend").alias("trend_60min"), "n_test", "mae", "r2")
