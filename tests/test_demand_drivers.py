"""Effects on hourly demand against a plain regression with a column for every slot."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from kerbside.operators.drivers import FACTORS, demand_drivers

START, DAYS = dt.date(2023, 1, 1), 120
CONDITIONS = ("Clear/Other", "Rain", "Cold", "Snow")


@pytest.fixture(scope="module")
def tables(spark):
    """Zone 1 has games, some of them on wet days; zone 2 has none; no day is hot. 9 March has no weather, and 10 March no trips."""
    rng = np.random.default_rng(5)
    trips, weather, games, hours = [], [], [], []
    for n in range(DAYS):
        day, condition = START + dt.timedelta(n), CONDITIONS[int(rng.integers(4))]
        if day != dt.date(2023, 3, 9):
            weather.append((day, "station", condition))
        game = rng.random() < 0.4
        for hour in range(24):
            phases = [p for p, at in zip(FACTORS[4:], (18, 19, 21)) if game and hour == at]
            games += [(1, day, hour, p) for p in phases]
            for zone in (1, 2):
                count = int(rng.poisson(1 + hour / 10 + 2 * (condition == "Rain") + 3 * len(phases) * (zone == 1))) * (day != dt.date(2023, 3, 10) and hour > 7)
                trips += [(zone, day, hour)] * count
                hours.append((zone, day, hour, condition, phases if zone == 1 else [], count))
    found = pd.DataFrame(hours, columns=["zone", "day", "hour", "condition", "phases", "trips"])
    found = found[~found["day"].isin([dt.date(2023, 3, 9), dt.date(2023, 3, 10)])]
    return (spark.createDataFrame(trips, "pickup_location_id int, pickup_date date, pickup_hour int"),
            spark.createDataFrame(weather, "weather_date date, station_id string, weather_condition string"),
            spark.createDataFrame(games, "venue_catchment_location_id long, bucket_date date, bucket_hour int, event_phase string"), found)


def test_effects_equal_a_plain_regression(tables):
    trips, weather, games, hours = tables
    found = {(r.pickup_location_id, r.factor): r for r in demand_drivers(trips, weather, games, dt.datetime(2023, 12, 1)).collect()}
    assert len(found) == 14
    for zone, rows in hours.groupby("zone"):
        factors = np.array([[f == c or f in p for f in FACTORS] for c, p in zip(rows["condition"], rows["phases"])], float)
        slots = pd.get_dummies([(d.month, d.weekday(), h) for d, h in zip(rows["day"], rows["hour"])]).to_numpy(float)
        want = np.linalg.lstsq(np.hstack([factors, slots]), rows["trips"].to_numpy(float), rcond=None)[0]
        for at, factor in enumerate(FACTORS):
            row = found[zone, factor]
            if factor == "Hot" or (zone == 2 and at > 3):
                assert (row.factor_hours, row.effect_trips, row.effect_pct) == (0, None, None)
                continue
            assert row.effect_trips == pytest.approx(want[at], abs=1e-8)
            assert row.effect_pct == pytest.approx(want[at] / rows["trips"].mean() * 100, abs=1e-6)
            assert row.factor_hours == factors[:, at].sum()


def test_factors_that_always_meet_are_left_open(spark, tables):
    trips, weather, games, _ = tables
    twice = games.unionByName(games.selectExpr("venue_catchment_location_id", "bucket_date", "bucket_hour", "'Post-event' AS event_phase"))
    only = twice.where("event_phase IN ('During-event', 'Post-event') AND bucket_hour = 19")
    found = {r.factor: r.effect_trips for r in demand_drivers(trips, weather, only, dt.datetime(2023, 12, 1)).where("pickup_location_id = 1").collect()}
    assert found["During-event"] is None and found["Post-event"] is None and found["Rain"] is not None


def test_no_trips(tables):
    trips, weather, games, _ = tables
    assert demand_drivers(trips.limit(0), weather, games).count() == 0
