"""Nightly vehicle moves, against every possible assignment of single vehicles."""

import datetime as dt
from itertools import permutations

import numpy as np

from kerbside.operators import moves
from kerbside.plans import jobs

STAGING = "service_date date, location_id int, pickups bigint, dropoffs bigint, vehicles_needed bigint, closing_surplus bigint"
DRIVES = "location_id int, drives array<struct<dropoff_location_id:int,minutes:double>>"


def least_minutes(spare, short, minutes):
    givers, takers = np.repeat(np.arange(len(spare)), spare), np.repeat(np.arange(len(short)), short)
    if len(givers) > len(takers):
        givers, takers, minutes = takers, givers, minutes.T
    return min(sum(minutes[g, t] for g, t in zip(givers, chosen)) for chosen in permutations(takers, len(givers)))


def test_no_assignment_takes_less_driving():
    random = np.random.default_rng(5)
    for _ in range(150):
        spare, short = (random.multinomial(random.integers(1, 7), np.full(n, 1 / n)) for n in random.integers(1, 5, 2))
        minutes = random.integers(1, 9, (len(spare), len(short))).astype(float)
        moved = moves.cheapest_moves(spare, short, minutes)
        assert (moved >= 0).all() and (moved.sum(1) <= spare).all() and (moved.sum(0) <= short).all()
        assert moved.sum() == min(spare.sum(), short.sum())
        assert abs((moved * minutes).sum() - least_minutes(spare, short, minutes)) < 1e-9


def test_nights_without_a_day_before_have_no_plan(spark):
    day = [dt.date(2024, 11, d) for d in (4, 5, 6, 8)]
    staging = spark.createDataFrame([
        (day[0], 1, 0, 3, 0, 3), (day[0], 2, 0, 2, 0, 2), (day[0], 3, 1, 0, 1, -1),
        (day[1], 3, 2, 0, 2, -2), (day[1], 4, 1, 0, 1, -1),
        (day[2], 9, 1, 2, 0, 1), (day[3], 1, 5, 0, 5, -5)], STAGING)
    drives = spark.createDataFrame([(1, [(3, 10.0), (4, 9.0)]), (2, [(3, 4.0), (7, 1.0)]), (3, [(1, 1.0)])], DRIVES)
    got = {r.service_date: (*r[1:5], [tuple(m) for m in r.moves]) for r in moves.plan_vehicle_moves(staging, drives).collect()}
    assert got == {day[1]: (5, 3, 3, 17.0, [(1, 4, 1), (2, 3, 2)]), day[2]: (0, 0, 0, 0.0, [])}
    assert moves.plan_vehicle_moves(staging.limit(0), drives.limit(0)).count() == 0


def test_moves_balance_the_staging_plan(spark, sf0001):
    staging = {}
    for r in jobs.fleet_staging_plan(spark, sf0001).collect():
        staging.setdefault(r.service_date, {})[r.location_id] = r
    plan = {r.service_date: r for r in jobs.plan_vehicle_moves(spark, sf0001).collect()}
    assert set(plan) == {d for d in staging if d - dt.timedelta(days=1) in staging} and plan
    for date, night in plan.items():
        balance = {z: r.vehicles_needed + r.closing_surplus for z, r in staging[date - dt.timedelta(days=1)].items()}
        for z, r in staging[date].items():
            balance[z] = balance.get(z, 0) - r.vehicles_needed
        assert night.vehicles_spare == sum(v for v in balance.values() if v > 0)
        assert night.vehicles_short == -sum(v for v in balance.values() if v < 0)
        assert night.vehicles_moved == min(night.vehicles_spare, night.vehicles_short) == sum(m.vehicles for m in night.moves)
        for m in night.moves:
            assert m.vehicles > 0 and balance[m.from_location_id] >= m.vehicles and balance[m.to_location_id] <= -m.vehicles
            balance[m.from_location_id] -= m.vehicles
            balance[m.to_location_id] += m.vehicles
        assert len({m[:2] for m in night.moves}) == len(night.moves)
