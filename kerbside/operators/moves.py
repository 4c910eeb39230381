"""Nightly vehicle moves from zones with too many vehicles to zones with too few."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A drive that no past trip has made is taken to last as long as the longest valid trip.
UNKNOWN_MINUTES = 240.0
PLAN = ("service_date date, vehicles_spare bigint, vehicles_short bigint, vehicles_moved bigint, driving_minutes double, "
        "moves array<struct<from_location_id:int,to_location_id:int,vehicles:bigint>>")
MOVE = pa.struct([("from_location_id", pa.int32()), ("to_location_id", pa.int32()), ("vehicles", pa.int64())])


def drive_times(trips: DataFrame) -> DataFrame:
    """For each pickup zone the zones that past trips went to, in order, and their mean minutes.

    ``trips`` are filtered, keyed trips without zone attributes; a repeated record is one trip.
    """
    # The same columns as in the staging plan, so that Spark removes repeated records only once.
    once = trips.dropDuplicates(["trip_id"])
    minutes = (F.unix_timestamp("dropoff_ts") - F.unix_timestamp("pickup_ts")) / 60
    pairs = once.groupBy("pickup_location_id", "dropoff_location_id").agg(F.avg(minutes).alias("minutes"))
    drives = F.array_sort(F.collect_list(F.struct("dropoff_location_id", "minutes")))  # at most one for each zone
    return pairs.groupBy(F.col("pickup_location_id").alias("location_id")).agg(drives.alias("drives"))


def nightly_balance(staging: DataFrame) -> DataFrame:
    """Vehicles that each zone has beyond its need at midnight, negative if it lacks some.

    ``staging`` comes from :func:`~kerbside.operators.planning.fleet_staging_plan`.  A zone
    ends a day with what it needed that morning and what the day's trips left there.
    ``closes`` and ``opens`` tell whether the zone has a row for the day before and for the date.
    """
    held, need = F.col("vehicles_needed") + F.col("closing_surplus"), -F.col("vehicles_needed")
    sides = F.array(F.struct(F.date_add("service_date", 1).alias("service_date"), held.alias("vehicles"), F.lit(True).alias("closes")),
                    F.struct(F.col("service_date"), need.alias("vehicles"), F.lit(False).alias("closes")))
    rows = staging.select("location_id", F.explode(sides).alias("side")).select("location_id", "side.*")
    return rows.groupBy("service_date", "location_id").agg(
        F.sum("vehicles").alias("balance"), F.bool_or("closes").alias("closes"), F.bool_or(~F.col("closes")).alias("opens"))


def cheapest_moves(spare: np.ndarray, short: np.ndarray, minutes: np.ndarray) -> np.ndarray:
    """Vehicles to drive between each pair of zones so that the total driving time is least.

    ``minutes`` has a row for each zone with ``spare`` vehicles and a column for each ``short``
    one.  As many vehicles move as can.  Every step sends some by the shortest way that is
    left, which may send earlier ones elsewhere, so the total is least after each step.
    """
    spare, short = spare.copy(), short.copy()
    moved = np.zeros(minutes.shape, np.int64)
    # Minutes beyond the shortest ways so far: never below zero, and zero where vehicles move.
    extra = minutes.astype(float)
    while spare.any() and short.any():
        from_start = np.where(spare > 0, 0.0, np.inf)
        sent_back = np.full(len(spare), -1)
        source = np.where(spare[:, None] > 0, extra, np.inf).argmin(0)
        reach = extra[source, np.arange(len(short))]
        unseen = np.ones(len(short), bool)
        while not short[end := int(np.where(unseen, reach, np.inf).argmin())]:
            # This zone has enough; whoever sends vehicles here could send them elsewhere.
            unseen[end] = False
            for zone in np.flatnonzero((moved[:, end] > 0) & np.isinf(from_start)):
                from_start[zone], sent_back[zone] = reach[end], end
                closer = unseen & (reach[end] + extra[zone] < reach)
                reach[closer], source[closer] = reach[end] + extra[zone, closer], zone
        extra -= np.maximum(reach[end] - from_start, 0)[:, None]
        extra += np.where(unseen, 0, reach[end] - reach)

        start, more, fewer = source[end], [(source[end], end)], []
        while (via := sent_back[start]) >= 0:
            fewer.append((start, via))
            start = source[via]
            more.append((start, via))
        vehicles = min(spare[start], short[end], *(moved[pair] for pair in fewer))
        for pair in more:
            moved[pair] += vehicles
        for pair in fewer:
            moved[pair] -= vehicles
        spare[start] -= vehicles
        short[end] -= vehicles
    return moved


def _plan_night(night: pa.Table) -> pa.Table:
    """The plan of one date from its zones' balances; none if it or the day before has no rows."""
    schema = pa.schema([("service_date", pa.date32()), *[(c, pa.int64()) for c in ("vehicles_spare", "vehicles_short", "vehicles_moved")],
                        ("driving_minutes", pa.float64()), ("moves", pa.list_(MOVE))])
    if not (any(night["closes"].to_pylist()) and any(night["opens"].to_pylist())):
        return schema.empty_table()
    night = night.sort_by("location_id")
    zones, balance = night["location_id"].to_numpy(), night["balance"].to_numpy()
    givers, takers = np.flatnonzero(balance > 0), np.flatnonzero(balance < 0)
    minutes = np.full((len(givers), len(takers)), UNKNOWN_MINUTES)
    for row, giver in enumerate(givers):
        drives = night["drives"][int(giver)].values
        if drives is not None and len(drives):
            to, mean = (drives.field(i).to_numpy() for i in (0, 1))
            place = np.searchsorted(to, zones[takers]).clip(max=len(to) - 1)
            minutes[row] = np.where(to[place] == zones[takers], mean[place], UNKNOWN_MINUTES)
    moved = cheapest_moves(balance[givers], -balance[takers], minutes)
    moves = [{"from_location_id": zones[givers[i]], "to_location_id": zones[takers[j]], "vehicles": moved[i, j]} for i, j in np.argwhere(moved)]
    return pa.Table.from_pylist([{
        "service_date": night["service_date"][0].as_py(), "vehicles_spare": balance[givers].sum(), "vehicles_short": -balance[takers].sum(),
        "vehicles_moved": moved.sum(), "driving_minutes": float((moved * minutes).sum()), "moves": moves}], schema)


def plan_vehicle_moves(staging: DataFrame, drives: DataFrame) -> DataFrame:
    """Which vehicles to drive where at each midnight, with the least driving time.

    One row for each date of the staging plan that follows another one of it, with the
    vehicles that zones can spare, lack and exchange.  ``drives`` comes from
    :func:`drive_times`.  A date's task holds one row for each zone, however many trips there were.
    """
    balance = nightly_balance(staging).join(drives, "location_id", "left")
    # Only zones that give vehicles need to know the ways from there.
    balance = balance.withColumn("drives", F.when(F.col("balance") > 0, F.col("drives")))
    # A night is small but takes a while to plan; with a number of its own Spark doesn't merge the small partitions.
    partitions = int(staging.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return balance.repartition(partitions, "service_date").groupBy("service_date").applyInArrow(_plan_night, PLAN)
