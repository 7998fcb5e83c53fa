"""Descriptive statistics of the 30-minute speed series, per road segment.

All statistics are grouped by segment, so they are ordinary distributed
aggregates; the exact quantiles of the box plot use Spark's ``percentile``
aggregate per (segment, weather type) group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.bands import day_label, day_of_week, traffic_status

#: Traffic slower than this, in km/h, is dense.
DENSE_BELOW = 40.0

CORRELATION_VARIABLES = ["avg_speed", "temperature", "precipitation", "intensity_30min", "cars",
                         "trucks", "busses", "hour", "day_of_week"]


def speed_by_hour(series: DataFrame) -> DataFrame:
    """Unweighted mean of the 30-minute speeds per segment and UTC hour."""
    return series.groupBy("segment_id", F.hour("timestamp").alias("hour")).agg(
        F.avg("avg_speed").alias("avg_speed"))


def speed_by_weekday(series: DataFrame) -> DataFrame:
    """Mean speed per segment and weekday (Monday 0), labelled by the weekday number."""
    g = series.groupBy("segment_id", day_of_week("timestamp").alias("day_of_week")).agg(
        F.avg("avg_speed").alias("avg_speed"))
    return g.select("segment_id", "day_of_week", day_label("day_of_week").alias("day_label"), "avg_speed")


def speed_histogram(series: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width speed histogram per segment, empty bins included, last bin closed."""
    v = series.filter(F.col("avg_speed").isNotNull())
    rng = v.groupBy("segment_id").agg(F.min("avg_speed").alias("_lo"), F.max("avg_speed").alias("_hi"))
    rng = rng.select("segment_id",
                     F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
                     F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"))
    edges = rng.select("segment_id", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))

    def edge(i):
        # lo + i * (hi - lo) / bins, evaluated in that order.
        return F.col("lo") + (i * (F.col("hi") - F.col("lo"))) / bins

    edges = edges.select("segment_id", "bin", edge(F.col("bin") - 1).alias("lower"),
                         F.when(F.col("bin") == bins, F.col("hi")).otherwise(edge(F.col("bin"))).alias("upper"))
    # Place each value with the same edge arithmetic, then correct by one bin
    # where floating point puts it on the wrong side of an edge.
    j = v.join(rng, "segment_id")
    w = (F.col("hi") - F.col("lo")) / bins
    guess = F.least(F.greatest(F.floor((F.col("avg_speed") - F.col("lo")) / w).cast("int") + 1, F.lit(1)), F.lit(bins))
    j = j.withColumn("_g", guess)
    lower_g = edge(F.col("_g") - 1)
    upper_g = edge(F.col("_g"))
    fixed = (F.when((F.col("_g") > 1) & (F.col("avg_speed") < lower_g), F.col("_g") - 1)
             .when((F.col("_g") < bins) & (F.col("avg_speed") >= upper_g), F.col("_g") + 1)
             .otherwise(F.col("_g")))
    counts = j.select("segment_id", fixed.alias("bin")).groupBy("segment_id", "bin").agg(F.count(F.lit(1)).alias("count"))
    out = edges.join(counts, ["segment_id", "bin"], "left")
    return out.select("segment_id", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def speed_boxplot(series: DataFrame, by: str = "weather_type") -> DataFrame:
    """Quartiles (linear interpolation), 1.5-IQR whiskers and outlier counts per segment and ``by``."""
    v = series.filter(F.col("avg_speed").isNotNull() & F.col(by).isNotNull())
    keys = ["segment_id", by]
    q = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("avg_speed", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    j = v.join(q, keys)
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    w = j.groupBy(*keys).agg(
        F.min(F.when(F.col("avg_speed") >= lo_fence, F.col("avg_speed"))).alias("whisker_low"),
        F.max(F.when(F.col("avg_speed") <= hi_fence, F.col("avg_speed"))).alias("whisker_high"))
    j2 = j.join(w, keys)
    o = j2.groupBy(*keys).agg(F.count_if((F.col("avg_speed") < F.col("whisker_low"))
                                         | (F.col("avg_speed") > F.col("whisker_high"))).alias("outliers"))
    return q.join(w, keys).join(o, keys).select(*keys, "n", "q1", "median", "q3", "whisker_low",
                                                "whisker_high", "outliers")


def correlation_matrix(series: DataFrame, variables: list[str] = CORRELATION_VARIABLES) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered variable pair, per segment.

    One aggregate computes the co-moments of all pairs; a pair with fewer than
    two complete rows or zero variance gives NULL.
    """
    s = series.withColumn("hour", F.hour("timestamp")).withColumn("day_of_week", day_of_week("timestamp"))
    s = s.select("segment_id", *[F.col(v).cast("double").alias(v) for v in variables])
    aggs = []
    for i, x in enumerate(variables):
        for y in variables[i:]:
            both = F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(x) & ~F.isnan(y)
            xv, yv = F.when(both, F.col(x)), F.when(both, F.col(y))
            sxy, sxx, syy = F.regr_sxy(yv, xv), F.regr_sxx(yv, xv), F.regr_syy(yv, xv)
            n = F.regr_count(yv, xv)
            r = F.when((n >= 2) & (sxx > 0) & (syy > 0),
                       F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))
            aggs.append(r.alias(f"{x}__{y}"))
    wide = s.groupBy("segment_id").agg(*aggs)
    pairs = []
    for i, x in enumerate(variables):
        for j, y in enumerate(variables):
            a, b = (x, y) if i <= j else (y, x)
            pairs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"{a}__{b}").alias("corr")))
    return wide.select("segment_id", F.explode(F.array(*pairs)).alias("_p")).select("segment_id", "_p.*")


def dataset_summary(series: DataFrame) -> DataFrame:
    """Size, period, speed spread and mean weather per segment."""
    return series.groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.to_date(F.min("timestamp")).alias("first_date"),
        F.to_date(F.max("timestamp")).alias("last_date"),
        F.avg("avg_speed").alias("speed_mean"),
        F.stddev_samp("avg_speed").alias("speed_std"),
        F.min("avg_speed").alias("speed_min"),
        F.max("avg_speed").alias("speed_max"),
        F.avg("temperature").alias("temperature_mean"),
        F.avg("precipitation").alias("precipitation_mean"),
    )


def weather_shares(series: DataFrame) -> DataFrame:
    """Rows and percentage per weather type; NULL types count in the total only."""
    g = series.groupBy("segment_id", "weather_type").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("segment_id"))
    return g.withColumn("percent", 100.0 * F.col("count") / total) \
        .filter(F.col("weather_type").isNotNull()).select("segment_id", "weather_type", "count", "percent")


def current_situation(series: DataFrame) -> DataFrame:
    """Each segment's row with the greatest timestamp, values unchanged."""
    cols = ["timestamp", "avg_speed", "temperature", "precipitation", "intensity_30min", "cars",
            "trucks", "busses", "weather_type"]
    g = series.groupBy("segment_id").agg(F.max_by(F.struct(*cols), "timestamp").alias("_r"))
    return g.select("segment_id", "_r.*")


def recent_speed_series(series: DataFrame, n: int = 500) -> DataFrame:
    """Per segment the ``n`` newest points, ranked 1 (oldest of them) to n (newest)."""
    w = Window.partitionBy("segment_id").orderBy(F.col("timestamp").desc())
    top = series.select("segment_id", "timestamp", "avg_speed").withColumn("_r", F.row_number().over(w)) \
        .filter(F.col("_r") <= n)
    cnt = F.count(F.lit(1)).over(Window.partitionBy("segment_id"))
    return top.select("segment_id", (cnt - F.col("_r") + 1).cast("int").alias("rank"), "timestamp", "avg_speed")


def congestion_episodes(series: DataFrame, max_speed: float = DENSE_BELOW, interval_s: int = 1800) -> DataFrame:
    """Spells of traffic slower than ``max_speed``, one row each.

    A spell is a run of slow intervals that directly follow each other; a
    missing interval, a faster one or one without a speed ends it.
    """
    in_order = Window.partitionBy("segment_id").orderBy("timestamp")
    slow = F.coalesce(~F.isnan("avg_speed") & (F.col("avg_speed") < max_speed), F.lit(False))
    follows = F.lag("slow").over(in_order) & (
        F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(in_order)) <= interval_s * 1_000_000)
    marked = series.select("segment_id", "timestamp", "avg_speed", "intensity_30min", slow.alias("slow"))
    marked = marked.withColumn("opens", F.when(F.col("slow") & ~F.coalesce(follows, F.lit(False)), F.col("timestamp")))
    placed = marked.withColumn("start_ts", F.max("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).where("slow")
    return placed.groupBy("segment_id", "start_ts").agg(
        (F.max("timestamp") + F.make_dt_interval(secs=F.lit(interval_s))).alias("end_ts"), F.count("*").alias("intervals"),
        F.min("avg_speed").alias("min_speed"), F.avg("avg_speed").alias("mean_speed"), F.sum("intensity_30min").alias("vehicles"))


def status_bands(series: DataFrame) -> DataFrame:
    """Traffic status, colour and advice of every 30-minute speed."""
    st = traffic_status("avg_speed")
    return series.select("segment_id", "timestamp", "avg_speed", st["status"].alias("status"),
                         st["color"].alias("color"), st["recommendation"].alias("recommendation"))
