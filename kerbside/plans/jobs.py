"""Named analysis jobs over a raw data folder.

:class:`Tables` wires the raw inputs of one folder into every curated,
gold and live table as lazy DataFrames; the module-level functions are the
named jobs, each taking ``(spark, data_dir)`` and returning the DataFrame
the job produces.  Nothing is collected: callers decide whether to show,
write or count the result.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kerbside import config
from kerbside.operators import clean, demand, drivers, games, live, moves, planning
from kerbside.plans import questions, reports, views
from kerbside.sources import feeds, landed
from kerbside.sources.raw import RawTables


class Tables:
    """Every derived table of one raw data folder, built lazily on first use."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 as_of: dt.datetime | None = None,
                 lookback_hours: int = config.LIVE_LOOKBACK_HOURS):
        self.spark = spark
        self.raw = RawTables(spark, data_dir)
        # Pickups after this month are clock faults; live jobs look back from this time.
        self.as_of = as_of or config.now()
        self.lookback_hours = lookback_hours

    @cached_property
    def zones(self) -> DataFrame:
        return clean.clean_zones(self.raw.taxi_zones)

    @cached_property
    def standardized_trips(self) -> DataFrame:
        return clean.standardize_trips(self.raw.taxi_trips)

    @cached_property
    def filtered_trips(self) -> DataFrame:
        """Quality-filtered trips without key or zone columns (for pre-aggregation)."""
        return clean.filter_trips(clean.standardize_trips(self.raw.taxi_trips, keyed=False), self.as_of)

    @cached_property
    def trips_clean(self) -> DataFrame:
        return clean.enrich_trips(clean.filter_trips(self.standardized_trips, self.as_of), self.zones)

    @cached_property
    def weather(self) -> DataFrame:
        return clean.weather_daily(self.raw.weather_obs)

    @cached_property
    def events(self) -> DataFrame:
        return clean.sports_events(self.raw.game_schedule)

    @cached_property
    def catchment(self) -> DataFrame:
        return clean.venue_zone_catchment(self.raw.venue_catchment, self.zones)

    @cached_property
    def hourly_sums(self) -> DataFrame:
        return demand.hourly_sums_before_zones(self.filtered_trips, self.zones)

    @cached_property
    def hourly(self) -> DataFrame:
        return demand.hourly_zone_demand(self.trips_clean, self.hourly_sums)

    @cached_property
    def baseline(self) -> DataFrame:
        return demand.zone_hour_demand_baseline(self.trips_clean, self.hourly_sums)

    @cached_property
    def impact(self) -> DataFrame:
        return demand.weather_demand_impact(self.hourly, self.weather, self.baseline)

    @cached_property
    def trend(self) -> DataFrame:
        return games.sports_event_demand_trend(self.filtered_trips, self.events, self.catchment, self.baseline,
                                               zones=self.zones)

    @cached_property
    def flows(self) -> DataFrame:
        return games.sports_event_od_flows(self.filtered_trips, self.events, self.catchment, zones=self.zones)

    @cached_property
    def requests(self) -> DataFrame:
        return live.type_requests(self.raw.ride_requests)

    @cached_property
    def requests_clean(self) -> DataFrame:
        return live.enrich_requests(self.requests, self.zones)

    @cached_property
    def demand(self) -> DataFrame:
        return live.demand_vs_baseline(self.requests_clean, self.baseline, self.as_of, self.lookback_hours)

    @cached_property
    def alerts(self) -> DataFrame:
        return live.surge_alerts(self.demand, self.events, self.catchment, self.weather)

    @cached_property
    def live_summary(self) -> DataFrame:
        return views.live_zone_summary(views.live_demand(self.demand))


# --- curated tables -------------------------------------------------------

def clean_zones(spark, data_dir):
    """Curated zone dimension."""
    return Tables(spark, data_dir).zones


def trips_clean(spark, data_dir):
    """Curated trips."""
    return Tables(spark, data_dir).trips_clean


def weather_daily(spark, data_dir):
    """Curated weather days per station."""
    return Tables(spark, data_dir).weather


def sports_events(spark, data_dir):
    """Curated analysable home games."""
    return Tables(spark, data_dir).events


def venue_zone_catchment(spark, data_dir):
    """Venue catchment zones with names."""
    return Tables(spark, data_dir).catchment


# --- gold tables ----------------------------------------------------------

def hourly_zone_demand(spark, data_dir):
    """Zone-hour demand."""
    return Tables(spark, data_dir).hourly


def zone_hour_demand_baseline(spark, data_dir):
    """Normal demand per slot and zone."""
    return Tables(spark, data_dir).baseline


def zone_pair_baseline(spark, data_dir):
    """Normal trips between each pair of zones."""
    t = Tables(spark, data_dir)
    return demand.zone_pair_baseline(t.filtered_trips, t.zones)


def event_flow_lift(spark, data_dir):
    """Trips between zones around each team's home games, against normal trips."""
    t = Tables(spark, data_dir)
    pairs = demand.zone_pair_baseline(t.filtered_trips, t.zones)
    return games.event_flow_lift(t.filtered_trips, t.zones, t.events, t.raw.venue_catchment, pairs)


def demand_drivers(spark, data_dir):
    """The effect of weather and nearby games on each zone's hourly pickups."""
    t = Tables(spark, data_dir)
    return drivers.demand_drivers(t.filtered_trips, t.weather, games.event_buckets(games.game_zones(t.events, t.catchment)), t.as_of)


def forecast_zone_demand(spark, data_dir):
    """Expected pickups per zone and hour of the last whole month before the current time."""
    t = Tables(spark, data_dir)
    month = (t.as_of - dt.timedelta(days=1)).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    return planning.forecast_zone_demand(t.filtered_trips, month)


def fleet_staging_plan(spark, data_dir):
    """Vehicles that each zone needs at the start of each day."""
    t = Tables(spark, data_dir)
    return planning.fleet_staging_plan(clean.filter_trips(t.standardized_trips, t.as_of))


def plan_vehicle_moves(spark, data_dir):
    """Vehicles to drive between zones each night, with the least driving time."""
    t = Tables(spark, data_dir)
    trips = clean.filter_trips(t.standardized_trips, t.as_of)
    return moves.plan_vehicle_moves(planning.fleet_staging_plan(trips), moves.drive_times(trips))


def quarantine_trips(spark, data_dir):
    """Raw trips that fail the quality checks, with their reasons."""
    t = Tables(spark, data_dir)
    return clean.rejected_trips(t.raw.taxi_trips, t.as_of)


def weather_demand_impact(spark, data_dir):
    """Zone-hours against baseline with the day's weather."""
    return Tables(spark, data_dir).impact


def sports_event_demand_trend(spark, data_dir):
    """Hourly demand around games."""
    return Tables(spark, data_dir).trend


def sports_event_od_flows(spark, data_dir):
    """Origin-destination flows around games."""
    return Tables(spark, data_dir).flows


# --- live tables ----------------------------------------------------------

def ride_requests_clean(spark, data_dir):
    """Typed and zone-enriched requests (batch form of the streaming job)."""
    return Tables(spark, data_dir).requests_clean


def demand_vs_baseline(spark, data_dir):
    """Live 15-minute demand against the quarter-hour baseline."""
    return Tables(spark, data_dir).demand


def surge_alerts(spark, data_dir):
    """Surging live windows with their explanation."""
    return Tables(spark, data_dir).alerts


# --- serving views --------------------------------------------------------

def executive_kpis(spark, data_dir):
    return views.executive_kpis(Tables(spark, data_dir).trips_clean)


def exec_daily_borough_metrics(spark, data_dir):
    return views.exec_daily_borough_metrics(Tables(spark, data_dir).trips_clean)


def top_demand_zones(spark, data_dir):
    return views.top_demand_zones(Tables(spark, data_dir).trips_clean)


def dow_borough_demand(spark, data_dir):
    return views.dow_borough_demand(Tables(spark, data_dir).trips_clean)


def dow_borough_demand_all_time(spark, data_dir):
    return views.dow_borough_demand_all_time(Tables(spark, data_dir).trips_clean)


def weather_summary(spark, data_dir):
    return views.weather_summary(Tables(spark, data_dir).impact)


def weather_sensitive_zones(spark, data_dir):
    return views.weather_sensitive_zones(Tables(spark, data_dir).impact)


def weather_lift_borough(spark, data_dir):
    return views.weather_lift_borough(Tables(spark, data_dir).impact)


def event_demand_trend_view(spark, data_dir):
    return views.event_demand_trend_view(Tables(spark, data_dir).trend)


def event_od_flows_view(spark, data_dir):
    return views.event_od_flows_view(Tables(spark, data_dir).flows)


def event_ops_opportunity(spark, data_dir):
    t = Tables(spark, data_dir)
    return views.event_ops_opportunity(t.trend, t.flows)


def live_demand(spark, data_dir):
    return views.live_demand(Tables(spark, data_dir).demand)


def live_demand_raw(spark, data_dir):
    return views.live_demand_raw(Tables(spark, data_dir).demand)


def live_zone_summary(spark, data_dir):
    return Tables(spark, data_dir).live_summary


def live_surge_alerts(spark, data_dir):
    return views.live_surge_alerts(Tables(spark, data_dir).alerts)


def dim_month(spark, data_dir):
    return views.dim_month(Tables(spark, data_dir).trips_clean)


def dim_borough(spark, data_dir):
    return views.dim_borough(Tables(spark, data_dir).trips_clean)


def top_demand_zones_all_time(spark, data_dir):
    return views.top_demand_zones_all_time(Tables(spark, data_dir).baseline)


# --- profile and quality reports ----------------------------------------

def schedule_by_team(spark, data_dir):
    return reports.schedule_by_team(Tables(spark, data_dir).raw.game_schedule)


def schedule_by_year(spark, data_dir):
    return reports.schedule_by_year(Tables(spark, data_dir).raw.game_schedule)


def zone_key_check(spark, data_dir):
    return reports.zone_key_check(Tables(spark, data_dir).zones)


def zones_by_borough(spark, data_dir):
    return reports.zones_by_borough(Tables(spark, data_dir).zones)


def trip_retention(spark, data_dir):
    t = Tables(spark, data_dir)
    return reports.trip_retention(t.standardized_trips, t.as_of)


def out_of_range_dates(spark, data_dir):
    t = Tables(spark, data_dir)
    return reports.out_of_range_dates(t.trips_clean, t.as_of)


def trip_time_bounds(spark, data_dir):
    return reports.trip_time_bounds(Tables(spark, data_dir).trips_clean)


def trips_by_borough(spark, data_dir):
    return reports.trips_by_borough(Tables(spark, data_dir).trips_clean)


def busiest_zones(spark, data_dir):
    return reports.busiest_zones(Tables(spark, data_dir).trips_clean)


def unmatched_zones(spark, data_dir):
    return reports.unmatched_zones(Tables(spark, data_dir).trips_clean)


def weather_profile(spark, data_dir):
    return reports.weather_profile(Tables(spark, data_dir).weather)


def event_coverage(spark, data_dir):
    return reports.event_coverage(Tables(spark, data_dir).events)


def event_window_listing(spark, data_dir):
    return reports.event_window_listing(Tables(spark, data_dir).events)


def catchment_coverage(spark, data_dir):
    return reports.catchment_coverage(Tables(spark, data_dir).catchment)


def baseline_by_borough(spark, data_dir):
    return reports.baseline_by_borough(Tables(spark, data_dir).baseline)


def peak_slots(spark, data_dir):
    return reports.peak_slots(Tables(spark, data_dir).baseline)


def baseline_by_daypart(spark, data_dir):
    return reports.baseline_by_daypart(Tables(spark, data_dir).baseline)


def impact_by_condition(spark, data_dir):
    return reports.impact_by_condition(Tables(spark, data_dir).impact)


def trend_by_phase(spark, data_dir):
    return reports.trend_by_phase(Tables(spark, data_dir).trend)


def trend_curve(spark, data_dir):
    return reports.trend_curve(Tables(spark, data_dir).trend)


def flow_totals(spark, data_dir):
    return reports.flow_totals(Tables(spark, data_dir).flows)


def borough_flow_matrix(spark, data_dir):
    return reports.borough_flow_matrix(Tables(spark, data_dir).flows)


def top_flows(spark, data_dir):
    return reports.top_flows(Tables(spark, data_dir).flows)


def search_zones(spark, data_dir):
    return reports.search_zones(Tables(spark, data_dir).zones)


def zones_in_boroughs(spark, data_dir):
    return reports.zones_in_boroughs(Tables(spark, data_dir).zones)


# --- questions ------------------------------------------------------------

def friday_evening_top_zones(spark, data_dir):
    return questions.friday_evening_top_zones(Tables(spark, data_dir).baseline)


def snow_demand_by_borough(spark, data_dir):
    return questions.snow_demand_by_borough(Tables(spark, data_dir).impact)


def yankees_game_surge(spark, data_dir):
    return questions.yankees_game_surge(Tables(spark, data_dir).trend)


def live_demand_in_zone(spark, data_dir):
    return questions.live_demand_in_zone(Tables(spark, data_dir).live_summary)


def zones_above_normal_now(spark, data_dir):
    return questions.zones_above_normal_now(Tables(spark, data_dir).alerts)


def rainy_vs_clear_revenue(spark, data_dir):
    return questions.rainy_vs_clear_revenue(Tables(spark, data_dir).impact)


def knicks_game_day_od_pairs(spark, data_dir):
    return questions.knicks_game_day_od_pairs(Tables(spark, data_dir).flows)


def zone_demand_percentiles(spark, data_dir):
    return questions.zone_demand_percentiles(Tables(spark, data_dir).hourly)


# --- saved feeds ------------------------------------------------------------

def flatten_team_schedule(spark, data_dir):
    return feeds.flatten_team_schedule(Tables(spark, data_dir).raw.feed_payloads, config.now().date())


def flatten_league_schedule(spark, data_dir):
    return feeds.flatten_league_schedule(Tables(spark, data_dir).raw.feed_payloads, config.now().date())


def merge_schedules(spark, data_dir):
    p = Tables(spark, data_dir).raw.feed_payloads
    return feeds.merge_schedules(feeds.flatten_team_schedule(p, config.now().date()),
                                 feeds.flatten_league_schedule(p, config.now().date()))


def publish_game_schedule(spark, data_dir):
    """The 25-field schedule records that a publish of the saved feeds would write."""
    return feeds.schedule_records(spark, merge_schedules(spark, data_dir))


def land_weather_pages(spark, data_dir):
    return feeds.weather_pages(Tables(spark, data_dir).raw.feed_payloads)


def records_per_file(spark, data_dir):
    return landed.records_per_file(Tables(spark, data_dir).raw.ride_requests)


def live_borough_summary(spark, data_dir):
    return questions.live_borough_summary(Tables(spark, data_dir).demand)


def game_day_weather_trend(spark, data_dir):
    t = Tables(spark, data_dir)
    return questions.game_day_weather_trend(t.trend, t.weather)


def airport_pickup_share(spark, data_dir):
    return questions.airport_pickup_share(Tables(spark, data_dir).trips_clean)
