"""The forest on a planted signal, the split, importances and forecast calendar shifts."""

import datetime as dt
import random

from pyspark.sql import functions as F

from roadpulse.operators import forecast as fc


def planted(spark, n=1500, seed=7):
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        ts = t0 + dt.timedelta(minutes=30 * i)
        inten = rnd.randint(0, 120)
        speed = 90.0 - 0.5 * inten + rnd.gauss(0, 2)
        rows.append((1 + i % 3, ts, rnd.uniform(-5, 15), rnd.uniform(0, 3), inten, inten // 2, inten // 5, 1,
                     rnd.choice(["clear", "cloudy", "rain", "fog"]), speed))
    df = spark.createDataFrame(rows, "segment_id long, timestamp timestamp, temperature double, precipitation double, "
                                     "intensity_30min int, cars int, trucks int, busses int, weather_type string, avg_speed double")
    return fc.model_features(df)


def test_split_is_reproducible_and_near_share(spark):
    f = planted(spark)
    a = {(r[0], r[1]): r[2] for r in fc.split(f).select("segment_id", "timestamp", "is_test").collect()}
    b = {(r[0], r[1]): r[2] for r in fc.split(f.repartition(5).orderBy(F.rand(3))).select("segment_id", "timestamp", "is_test").collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.18 <= share <= 0.22


def test_forest_beats_the_mean_and_importances_sum_to_one(spark):
    rows = fc.split(planted(spark))
    train = rows.filter(~F.col("is_test")).drop("is_test")
    model = fc.train(train, trees=20)
    pred = model.transform(rows.filter("is_test"))
    mean = train.agg(F.avg("avg_speed")).first()[0]
    mae, base = pred.agg(F.avg(F.abs(F.col("avg_speed") - F.col("prediction"))),
                         F.avg(F.abs(F.col("avg_speed") - F.lit(mean)))).first()
    assert mae <= 0.6 * base
    m = fc.regression_metrics(pred).first()
    assert m["r2"] >= 0.5
    imp = fc.feature_importance(model, spark).collect()
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-6
    assert sorted(r["rank"] for r in imp) == list(range(1, 11))
    lo, hi = train.agg(F.min("avg_speed"), F.max("avg_speed")).first()
    p_lo, p_hi = model.transform(rows).agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p_lo and p_hi <= hi


def test_training_time_grows_no_faster_than_the_rows(spark):
    from roadpulse.plans.forecasting import training_tasks
    assert all(n / training_tasks(n) <= 250_000 for n in (1_000, 1_000_000, 5_000_000, 100_000_000))
    model = fc.train(planted(spark, n=300), trees=2)
    assert model.stages[-1].getCacheNodeIds()  # levels below don't walk the trees again


def test_what_if_shifts_only_the_calendar(spark):
    rows = fc.split(planted(spark, n=300))
    model = fc.train(rows.drop("is_test"), trees=5)
    cur = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 22, 23, 30, tzinfo=dt.timezone.utc), 3.0, 0.0, 50, 20, 5, 1, "snow")],
        "segment_id long, timestamp timestamp, temperature double, precipitation double, intensity_30min int, "
        "cars int, trucks int, busses int, weather_type string")
    r = fc.what_if(model, cur, 60, {"weather_type": "rain", "cars": 7}).first()
    assert (r["hour"], r["day_of_week"], r["month"]) == (0, 0, 3)
    assert (r["weather_encoded"], r["cars"], r["intensity_30min"]) == (2, 7, 50)
    assert r["prediction"] is not None
    assert fc.what_if(model, cur, 60).first()["prediction"] is None   # 'snow' has no code


def test_facts_model_evaluation_laws(spark, data_root):
    from roadpulse.plans import forecasting, gold
    root = f"{data_root}/sf0.01"
    r = forecasting.facts_speed_model_eval_job(spark, root).first()
    rows = fc.split(fc.model_features(gold.traffic_facts(spark, root)))
    assert r["n_train"] + r["n_test"] == rows.count()
    train = rows.filter(~F.col("is_test"))
    mean = train.agg(F.avg("avg_speed")).first()[0]
    base = rows.filter("is_test").agg(F.avg(F.abs(F.col("avg_speed") - F.lit(mean)))).first()[0]
    assert r["mae"] <= base
