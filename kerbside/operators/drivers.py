"""What drives demand: the effect of weather and nearby games on each zone's hourly pickups.

All factors are fitted together, so the effect of rain is that of rain on a day
like any other, with or without a game. Trips are counted per hour first; from there
on the size depends on zones and dates alone.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside import config
from kerbside.operators.clean import main_station_weather

#: A day has at most one weather factor; an hour may lie in several phases of games.
WEATHER = ("Snow", "Rain", "Cold", "Hot")
PHASES = ("Pre-event", "During-event", "Post-event")
FACTORS = (*WEATHER, *PHASES)


def bits(label, names: tuple[str, ...]):
    """The bit of each factor in ``names`` where the label is its name, else 0."""
    return sum(F.when(F.col(label) == name, F.lit(1 << FACTORS.index(name))).otherwise(F.lit(0)) for name in names)


def demand_drivers(trips: DataFrame, weather: DataFrame, game_hours: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The effect of each factor on a zone's pickups per hour, with the others held equal.

    ``trips`` are filtered trips without zone attributes, ``weather`` the curated weather,
    and ``game_hours`` the hours around games in the zones near them, by
    :func:`kerbside.operators.games.event_buckets`. A zone's hours are all hours of
    the dates with trips anywhere and weather; without pickups they count as 0.
    An ordinary least squares fit has a level for each month, weekday and hour, and
    seven factors. There is one row for each zone and factor; an effect that the data don't
    determine, as of games where there are none, is null.
    """
    zone, day, hour = "pickup_location_id", "pickup_date", "pickup_hour"
    # The joins need keys that aren't null. As all uses of the counts state this alike, and use them
    # whole, Spark reads and shuffles the trips once for all three.
    counts = trips.where(" AND ".join(f"{key} IS NOT NULL" for key in (zone, day, hour))).groupBy(zone, day, hour).agg(F.count(F.lit(1)).alias("trips"))
    zones = counts.groupBy(zone).agg(F.sum("trips").alias("total")).where("total > 0")
    dates = counts.groupBy(day).agg(F.sum("trips").alias("total")).where("total > 0")
    days = main_station_weather(weather).select(F.col("weather_date").alias(day), bits("weather_condition", WEATHER).alias("weather"))
    days = days.join(dates, day, "left_semi")
    games = game_hours.groupBy(F.col("venue_catchment_location_id").cast("int").alias(zone), F.col("bucket_date").alias(day),
                               F.col("bucket_hour").alias(hour)).agg(F.bit_or(bits("event_phase", PHASES)).alias("games"))
    last = config.first_of_next_month(as_of or config.now()).date()
    calendar = zones.select(zone, F.explode(F.sequence(F.lit(config.HISTORY_START.date()), F.lit(last))).alias(day))
    hours = calendar.join(days, day).select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias(hour))
    hours = hours.join(games, [zone, day, hour], "left").join(counts, [zone, day, hour], "left")
    slot = (F.month(day) * 7 + F.dayofweek(day)) * 24 + F.col(hour)
    # At most 2,016 slots a zone, with the few combinations of factors that occur in each.
    alike = hours.groupBy(zone, slot.alias("slot"), F.col("weather").bitwiseOR(F.coalesce("games", F.lit(0))).alias("factors")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum(F.coalesce("trips", F.lit(0))).alias("trips"))
    return alike.groupBy(zone).applyInPandas(
        zone_effects, f"{zone} int, factor string, factor_hours long, effect_trips double, effect_pct double")


def zone_effects(alike: pd.DataFrame) -> pd.DataFrame:
    """The fit of one zone, from the number of its hours and trips in each slot and combination of factors."""
    weight, trips = alike["hours"].to_numpy(float), alike["trips"].to_numpy(float)
    has = (alike["factors"].to_numpy()[:, None] >> np.arange(len(FACTORS)) & 1).astype(float)
    _, slot = np.unique(alike["slot"], return_inverse=True)
    # Within a slot only differences from its mean tell factors apart.
    means = np.stack([np.bincount(slot, weight * column) for column in has.T], 1) / np.bincount(slot, weight)[:, None]
    apart = has - means[slot]
    size = np.sqrt(weight @ apart**2)
    scaled = apart / np.where(size > 1e-9, size, np.inf)
    values, vectors = np.linalg.eigh(scaled.T @ (weight[:, None] * scaled))
    # Directions in which the factors never differ leave all factors in them open.
    seen = values > 1e-9
    known = (np.abs(vectors[:, ~seen]) < 1e-6).all(1)
    effects = vectors[:, seen] @ ((vectors[:, seen].T @ (scaled.T @ trips)) / values[seen]) / np.where(known, size, 1)
    effects = np.where(known, effects, np.nan)
    mean = trips.sum() / weight.sum()
    percent = effects / mean * 100 if mean else np.full(len(FACTORS), np.nan)
    return pd.DataFrame({
        "pickup_location_id": alike["pickup_location_id"].iloc[0], "factor": FACTORS, "factor_hours": (weight @ has).astype(int),
        "effect_trips": pd.array(effects, "Float64"), "effect_pct": pd.array(percent, "Float64")})
