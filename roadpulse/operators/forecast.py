"""Short-term speed forecasting with a random forest on the 30-minute series.

The model learns the 30-minute mean speed from calendar, weather and volume
features of the same interval. Training runs on executors through MLlib; only
the fitted model reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.bands import congestion_level, day_of_week, encode_weather, traffic_status

FEATURES = ["hour", "day_of_week", "month", "temperature", "precipitation", "intensity_30min",
            "cars", "trucks", "busses", "weather_encoded"]
CALENDAR = ["hour", "day_of_week", "month"]
HELD = ["temperature", "precipitation", "intensity_30min", "cars", "trucks", "busses"]
LABEL = "avg_speed"
TREES = 100
SEED = 42
MAX_DEPTH = 10
TEST_SHARE = 0.2
HORIZONS = (30, 60, 120)


def calendar_features(ts: Column) -> list[Column]:
    return [F.hour(ts).alias("hour"), day_of_week(ts).alias("day_of_week"), F.month(ts).alias("month")]


def model_features(series: DataFrame) -> DataFrame:
    """The ten features and the label; rows missing any of them (NULL or NaN) are dropped."""
    f = series.select(
        "segment_id", "timestamp", *calendar_features(F.col("timestamp")),
        "temperature", "precipitation", "intensity_30min", "cars", "trucks", "busses",
        encode_weather("weather_type").alias("weather_encoded"), LABEL)
    ok = F.lit(True)
    for c in [*FEATURES, LABEL]:
        ok = ok & F.col(c).isNotNull()
    for c in ("temperature", "precipitation", LABEL):
        ok = ok & ~F.isnan(c)
    return f.filter(ok)


def split(df: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED,
          keys: Sequence[str] = ("segment_id", "timestamp")) -> DataFrame:
    """Add ``is_test`` from a seeded hash of the key, independent of partitioning and row order."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    u = F.pmod(h, F.lit(1_000_000)) / 1_000_000.0
    return df.withColumn("is_test", u < test_share)


def train(rows: DataFrame, trees: int = TREES, seed: int = SEED, max_depth: int = MAX_DEPTH) -> PipelineModel:
    """Fit the random forest on ``rows`` (model_features columns); every feature is tried at each split."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol=LABEL, numTrees=trees, seed=seed,
                                   featureSubsetStrategy="all", maxDepth=max_depth,
                                   maxMemoryInMB=1024, cacheNodeIds=True)  # else each level walks all trees from the root
    return Pipeline(stages=[assembler, forest]).fit(rows)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with a ``prediction``; NULL when any feature is NULL."""
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    tagged = rows.withColumn("_complete", complete)
    full = model.transform(tagged.filter("_complete")).drop("features", "_complete")
    rest = tagged.filter(~F.col("_complete")).drop("_complete").withColumn("prediction", F.lit(None).cast("double"))
    return full.unionByName(rest)


def regression_metrics(pred: DataFrame, label: str = LABEL) -> DataFrame:
    """n_test, mean absolute error and R squared of ``prediction`` against ``label``."""
    m = pred.select(label, "prediction").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(F.col(label) - F.col("prediction"))).alias("mae"),
        F.sum((F.col(label) - F.col("prediction")) ** 2).alias("_sse"),
        F.sum(F.col(label)).alias("_s"), F.sum(F.col(label) ** 2).alias("_s2"))
    sst = F.col("_s2") - F.col("_s") * F.col("_s") / F.col("n_test")
    return m.select("n_test", "mae", (1 - F.try_divide(F.col("_sse"), sst)).alias("r2"))


def feature_importance(model: PipelineModel, spark) -> DataFrame:
    """Impurity importances of the ten features, ranked 1 (smallest) to 10 (largest)."""
    imp = model.stages[-1].featureImportances.toArray().tolist()
    df = spark.createDataFrame([(f, float(v)) for f, v in zip(FEATURES, imp)], "feature string, importance double")
    w = Window.orderBy("importance", "feature")
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def scenario(current: DataFrame, minutes: Column, overrides: Mapping[str, object] | None = None) -> DataFrame:
    """Feature rows moved ``minutes`` ahead of each segment's current row.

    Calendar features follow the forecast time; the other features are the
    override where one is given, else the current value.
    """
    ov = dict(overrides or {})
    ts = F.col("timestamp") + F.make_dt_interval(F.lit(0), F.lit(0), minutes)
    held = []
    for c in HELD:
        held.append((F.lit(ov[c]).cast(current.schema[c].dataType) if c in ov else F.col(c)).alias(c))
    wt = F.lit(ov["weather_type"]) if "weather_type" in ov else F.col("weather_type")
    base = current.withColumn("forecast_ts", ts)
    return base.select("segment_id", "forecast_ts", *calendar_features(F.col("forecast_ts")), *held,
                       encode_weather(wt).alias("weather_encoded"), *[c for c in current.columns if c == "horizon_min"])


def what_if(model: PipelineModel, current: DataFrame, minutes: int = 60,
            overrides: Mapping[str, object] | None = None) -> DataFrame:
    """Forecast ``minutes`` after each segment's current row, with optional what-if overrides."""
    if not 1 <= minutes <= 1440:
        raise ValueError("minutes must lie in 1..1440")
    rows = scenario(current, F.lit(minutes), overrides)
    return predict(model, rows).select("segment_id", "forecast_ts", *FEATURES, "prediction")


def horizons(model: PipelineModel, current: DataFrame, minutes: Sequence[int] = HORIZONS) -> DataFrame:
    """Forecasts for several horizons with current conditions held; one model pass for all."""
    h = F.explode(F.array(*[F.lit(int(m)) for m in minutes])).alias("horizon_min")
    rows = scenario(current.select("*", h), F.col("horizon_min"))
    return predict(model, rows).select("segment_id", "horizon_min", "forecast_ts", "prediction")


def cutoff(series: DataFrame, share: float = 0.8) -> Column:
    """The time by which a share of the series' whole period has passed."""
    first, last = series.agg(F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))).first()
    return F.timestamp_micros(F.lit(None if first is None else first + int((last - first) * share)).cast("long"))


def backtest(model: PipelineModel, series: DataFrame, since: Column, minutes: Sequence[int] = HORIZONS) -> DataFrame:
    """Forecasts from every complete row at or after ``since``, beside the speeds then observed.

    Returns segment_id, timestamp (of the row), horizon_min, prediction,
    current_speed and observed_speed; forecasts without an observation are left
    out.
    """
    complete = model_features(series).where(F.col("timestamp") >= since).select("segment_id", "timestamp")
    origins = series.join(complete, ["segment_id", "timestamp"], "left_semi")
    ahead = F.make_dt_interval(F.lit(0), F.lit(0), F.col("horizon_min"))
    made = horizons(model, origins, minutes).withColumn("timestamp", F.col("forecast_ts") - ahead)
    speeds = series.where(F.col("avg_speed").isNotNull() & ~F.isnan("avg_speed"))
    speed_at = lambda time, name: speeds.select("segment_id", F.col("timestamp").alias(time), F.col("avg_speed").alias(name))
    return (made.join(speed_at("timestamp", "current_speed"), ["segment_id", "timestamp"])
            .join(speed_at("forecast_ts", "observed_speed"), ["segment_id", "forecast_ts"])
            .select("segment_id", "timestamp", "horizon_min", "prediction", "current_speed", "observed_speed"))


def backtest_errors(pairs: DataFrame) -> DataFrame:
    """Per segment and horizon, the mean error of the forecasts and of assuming that speed stays the same."""
    error = lambda guess: F.avg(F.abs(F.col("observed_speed") - F.col(guess)))
    return pairs.groupBy("segment_id", F.col("horizon_min").cast("int").alias("horizon_min")).agg(
        F.count("*").alias("n"), error("prediction").alias("mae"), error("current_speed").alias("persistence_mae"))


def describe(forecasts: DataFrame, current: DataFrame) -> DataFrame:
    """Change against the current speed, its direction and the expected traffic status."""
    cur = current.select("segment_id", F.col("avg_speed").alias("current_speed"))
    j = forecasts.join(cur, "segment_id", "left")
    delta = F.col("prediction") - F.col("current_speed")
    st = traffic_status("prediction")
    return j.select("segment_id", "horizon_min", "prediction", "current_speed", delta.alias("delta"),
                    F.when(delta > 0, "up").when(delta < 0, "down").when(delta == 0, "unchanged").alias("trend"),
                    st["status"].alias("status"), st["color"].alias("color"))


def forecast_mart(forecasts: DataFrame, version: str, update_time: Column | None = None) -> DataFrame:
    """Forecast mart rows: forecast time, speed, congestion level, horizon and model version."""
    return forecasts.select(
        "segment_id", "forecast_ts", F.col("prediction").alias("avg_speed_forecast"),
        congestion_level("prediction").alias("congestion_forecast"),
        F.col("horizon_min").cast("int"), F.lit(version).alias("model_version"),
        (update_time if update_time is not None else F.current_timestamp()).alias("update_time"))
