"""Reusable column expressions.

All of these compile to Catalyst expressions, so they stay inside
whole-stage code generation and need no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.config import THRESHOLDS


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, places: int) -> Column:
    """Round half up on the value's shortest decimal form (1.005 -> 1.01).

    Spark's ``round`` on a double already works on the shortest decimal
    representation, which is the rule the reports promise.
    """
    return F.round(col(c), places)


# Rounded means and totals are accumulated as decimals so the reported
# figure does not depend on the order in which partitions are combined.
EXACT_TYPE = "decimal(38,10)"


def exact_sum(c) -> Column:
    """Order-independent sum of a double column."""
    return F.sum(col(c).cast(EXACT_TYPE))


def exact_avg(c) -> Column:
    """Order-independent mean of a double column (non-null values)."""
    return F.avg(col(c).cast(EXACT_TYPE))


def rounded_avg(c, places: int) -> Column:
    """Mean of a double column rounded half up, as a double."""
    return F.round(exact_avg(c), places).cast("double")


def lift_pct(actual, expected) -> Column:
    """(actual - expected) / expected * 100, null unless expected > 0."""
    a, e = col(actual), col(expected)
    return F.when(e > 0, (a - e) / e * F.lit(100.0))


def _band(lift: Column, ups, down, default: str) -> Column:
    expr = None
    for bound, label in ups:
        expr = (F.when(lift >= bound, F.lit(label)) if expr is None
                else expr.when(lift >= bound, F.lit(label)))
    return expr.when(lift <= down[0], F.lit(down[1])).otherwise(F.lit(default))


def weather_lift_band(lift) -> Column:
    """Band of a zone-hour lift against its baseline (null lift is Normal)."""
    return _band(col(lift), THRESHOLDS.weather_bands, THRESHOLDS.weather_decrease, "Normal")


def event_lift_band(lift) -> Column:
    """Band of a game-hour lift against its baseline (null lift is Normal)."""
    return _band(col(lift), THRESHOLDS.event_bands, THRESHOLDS.event_decrease, "Normal")


def anomaly_band(ratio) -> Column:
    """Live band of a (rounded) request-to-baseline ratio."""
    r = col(ratio)
    expr = None
    for bound, label in THRESHOLDS.anomaly_bands:
        expr = F.when(r >= bound, F.lit(label)) if expr is None else expr.when(r >= bound, F.lit(label))
    return (expr.when(r.isNull(), F.lit("No Baseline"))
            .when(r <= THRESHOLDS.anomaly_low, F.lit("Low"))
            .otherwise(F.lit("Normal")))


def day_type(dow) -> Column:
    """'Weekend' for Sunday (1) and Saturday (7), else 'Weekday'."""
    return F.when(col(dow).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def time_of_day(hour) -> Column:
    """Morning 5-10, Midday 11-15, Evening 16-20, else Late Night."""
    h = col(hour)
    return (F.when(h.between(5, 10), F.lit("Morning"))
            .when(h.between(11, 15), F.lit("Midday"))
            .when(h.between(16, 20), F.lit("Evening"))
            .otherwise(F.lit("Late Night")))


def event_phase(lo, hi, start, end) -> Column:
    """Phase of the interval [lo, hi) relative to a game [start, end)."""
    return (F.when(col(hi) <= col(start), F.lit("Pre-event"))
            .when(col(lo) >= col(end), F.lit("Post-event"))
            .otherwise(F.lit("During-event")))


def wall_text(ts) -> Column:
    """A wall-clock time as ``yyyy-MM-dd HH:mm:ss``, whatever the session's time zone."""
    return F.substring(col(ts).cast("string"), 1, 19)


def trip_key(vendor, pickup, dropoff, pu, do, distance, total) -> Column:
    """Lower-case hex SHA-256 of the trip's identifying fields joined by '||'.

    Times are written ``yyyy-MM-dd HH:mm:ss``; numbers as their shortest
    decimal text; null parts are skipped.  Identical records share a key.
    """
    parts = [
        col(vendor).cast("string"),
        wall_text(pickup),
        wall_text(dropoff),
        col(pu).cast("string"),
        col(do).cast("string"),
        col(distance).cast("string"),
        col(total).cast("string"),
    ]
    return F.sha2(F.concat_ws("||", *parts), 256)


def parse_local_wall_clock(text) -> Column:
    """City wall-clock time from an ISO string with an offset or 'Z'.

    The local text before the offset is kept, seconds optional, so
    '2024-01-15T19:30-05:00' gives 19:30.  Unparseable text gives null.
    """
    t = col(text)
    pattern = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"
    day = F.regexp_extract(t, pattern, 1)
    hm = F.regexp_extract(t, pattern, 2)
    sec = F.regexp_extract(t, pattern, 3)
    text_ntz = F.when(day != "", F.concat(day, F.lit(" "), hm, F.when(sec == "", F.lit(":00")).otherwise(sec)))
    return text_ntz.try_cast("timestamp_ntz")


def parse_iso_wall_clock(text) -> Column:
    """Strict 'yyyy-MM-ddTHH:mm:ss[.fraction]' (or a space for T) to wall-clock time.

    Any other text, or null, gives null rather than an error.
    """
    t = col(text)
    ok = t.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$")
    return F.when(ok, F.regexp_replace(t, "T", " ")).try_cast("timestamp_ntz")
