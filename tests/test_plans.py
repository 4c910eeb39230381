"""Plan shape of the heavy jobs: no nested loops or Python, pruned and filtered trip scans."""

import re

import pytest

from kerbside.plans import jobs

HEAVY = ["trips_clean", "hourly_zone_demand", "zone_hour_demand_baseline", "weather_demand_impact",
         "sports_event_demand_trend", "sports_event_od_flows", "demand_vs_baseline", "surge_alerts",
         "top_demand_zones", "event_ops_opportunity"]


def formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.mark.parametrize("name", HEAVY)
def test_no_nested_loops_or_python(spark, sf0001, name):
    plan = formatted(getattr(jobs, name)(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("name", HEAVY)
def test_trip_scans_are_pruned_and_filtered(spark, sf0001, name):
    plan = formatted(getattr(jobs, name)(spark, sf0001))
    blocks = [b for b in plan.split("\n\n") if "taxi_trips.parquet" in b and "Scan parquet" in b]
    for block in blocks:
        schema = re.search(r"ReadSchema: struct<([^>]*)>", block).group(1)
        assert len(schema.split(",")) <= 18, f"{name} reads {schema}"
        if name != "trips_clean":
            assert len(schema.split(",")) <= 9, f"{name} reads {schema}"
        pushed = re.search(r"PushedFilters: \[([^\]]*)\]", block).group(1)
        assert "tpep_pickup_datetime" in pushed and "total_amount" in pushed, pushed


def test_flows_do_not_shuffle_trips(spark, sf0001):
    plan = formatted(jobs.sports_event_od_flows(spark, sf0001))
    tree = plan.split("\n\n")[0]
    # Trips meet the game ranges in broadcast hash joins; the only exchanges
    # are those of the (small) flow aggregate and the game-side lookups.
    assert "SortMergeJoin" not in tree
    assert tree.count("BroadcastHashJoin") >= 4
