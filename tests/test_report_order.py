"""Sorted reports come back in the same order of their sort keys as the SQL states."""

import pytest

from kerbside.plans import duckdb_sql, jobs
from tests.compare import duck

# Report -> the columns its order is defined by (rows tied on them may come in any order).
SORT_KEYS = {
    "schedule_by_team": ("league", "team_name"),
    "schedule_by_year": ("event_year", "league"),
    "zones_by_borough": ("borough", "service_zone"),
    "out_of_range_dates": ("pickup_date",),
    "trips_by_borough": ("trip_count", "pickup_borough"),
    "busiest_zones": ("trip_count", "pickup_zone", "pickup_borough"),
    "weather_profile": ("day_count", "weather_condition"),
    "event_coverage": ("league", "team_name"),
    "event_window_listing": ("event_start_ts_local",),
    "catchment_coverage": ("venue_name",),
    "baseline_by_borough": ("avg_hourly_trip_count",),
    "peak_slots": ("avg_trip_count",),
    "baseline_by_daypart": ("time_of_day", "day_type"),
    "impact_by_condition": ("zone_hour_rows",),
    "trend_by_phase": ("venue_name", "event_phase"),
    "trend_curve": ("venue_name", "relative_hour_from_start"),
    "flow_totals": ("venue_name", "flow_window"),
    "borough_flow_matrix": ("total_trips", "venue_name", "flow_window", "origin_borough", "destination_borough"),
    "top_flows": ("trip_count",),
    "search_zones": ("borough", "zone_name"),
    "zones_in_boroughs": ("borough", "zone_name"),
    "friday_evening_top_zones": ("rank", "pickup_location_id"),
    "yankees_game_surge": ("relative_hour_from_start",),
    "knicks_game_day_od_pairs": ("total_trips", "origin_location_id", "destination_location_id"),
}


@pytest.mark.parametrize("name", sorted(SORT_KEYS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sort_keys_in_order(request, spark, name, folder):
    data = request.getfixturevalue(folder)
    keys = SORT_KEYS[name]
    df = getattr(jobs, name)(spark, data)
    got = [tuple(r[k] for k in keys) for r in df.collect()]
    con = duck(data)
    cur = con.execute(duckdb_sql.all_sql()[name])
    cols = [d[0] for d in cur.description]
    want = [tuple(row[cols.index(k)] for k in keys) for row in cur.fetchall()]
    assert got == want
