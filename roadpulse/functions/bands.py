"""Speed bands, weather codes and calendar columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Congestion level bands of the congestion mart: lower speed bounds in km/h for
# levels 0, 1, 2 and 3; anything slower is level 4.
CONGESTION_BANDS = [(60, 0), (40, 1), (20, 2), (10, 3)]

# Traffic status bands shown to road users: lower speed bound in km/h, status,
# display colour and advice. Slower than 20 km/h is a jam.
STATUS_BANDS = [
    (60, "free", "green", "No delays on this segment."),
    (40, "moderate", "orange", "Allow a few extra minutes."),
    (20, "dense", "orange", "Expect slow traffic; another route may be quicker."),
]
JAM_STATUS = ("jam", "red", "Traffic is at a standstill; avoid this segment.")

# Weather types the forecasting model knows, with their numeric codes.
WEATHER_CODES = {"clear": 0, "cloudy": 1, "rain": 2, "fog": 3}

# Vehicle types a detection may carry.
VEHICLE_TYPES = ["car", "truck", "bus", "motorcycle", "bicycle", "person"]

# Short weekday labels, Monday first.
DAY_LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def congestion_level(speed: Column | str) -> Column:
    """Congestion level 0 (free flow) to 4 (standstill) from a mean speed; NULL stays NULL."""
    s = F.col(speed) if isinstance(speed, str) else speed
    expr = F.when(s.isNull(), F.lit(None))
    for lo, level in CONGESTION_BANDS:
        expr = expr.when(s >= lo, F.lit(level))
    return expr.otherwise(F.lit(4)).cast("int")


def traffic_status(speed: Column | str) -> Column:
    """A struct(status, color, recommendation) for a speed; NULL speed gives NULL fields."""
    s = F.col(speed) if isinstance(speed, str) else speed

    def pick(i: int) -> Column:
        expr = F.when(s.isNull(), F.lit(None).cast("string"))
        for lo, *vals in STATUS_BANDS:
            expr = expr.when(s >= lo, F.lit(vals[i]))
        return expr.otherwise(F.lit(JAM_STATUS[i]))

    return F.struct(pick(0).alias("status"), pick(1).alias("color"), pick(2).alias("recommendation"))


def encode_weather(col: Column | str) -> Column:
    """0..3 for exactly clear, cloudy, rain, fog; any other value gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c.isNull(), F.lit(None))
    for name, code in WEATHER_CODES.items():
        expr = expr.when(c == name, F.lit(code))
    return expr.cast("int")


def day_of_week(ts: Column | str) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(F.col(ts) if isinstance(ts, str) else ts)


def day_label(dow: Column | str) -> Column:
    """Short label of a Monday-0 weekday number."""
    d = F.col(dow) if isinstance(dow, str) else dow
    return F.element_at(F.array(*[F.lit(x) for x in DAY_LABELS]), d + 1)


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(c) / step) * step)
