"""Serving views over the curated, gold and live tables.

Each view is a DataFrame function of the tables it reads;
:mod:`kerbside.plans.serving` publishes them in the catalog for SQL clients.
Means and money are rounded half up to 2 places unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.columns import exact_avg, exact_sum, rounded_avg
from kerbside.functions.columns import round_half_up as r

DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


dsum = exact_sum
davg = exact_avg
ravg = rounded_avg


def rd(c, places: int):
    """Half-up rounding of an exact (decimal) value, returned as a double."""
    return F.round(c if not isinstance(c, str) else F.col(c), places).cast("double")


def _year_month(date_col="pickup_date"):
    return F.date_format(F.col(date_col), "yyyy-MM")


def executive_kpis(trips: DataFrame) -> DataFrame:
    """One headline row over all curated trips."""
    return trips.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.countDistinct("pickup_date").alias("active_days"),
        rd(dsum("total_amount"), 2).alias("total_revenue"),
        rd(davg("total_amount"), 2).alias("avg_trip_amount"),
        rd(davg("trip_duration_minutes"), 2).alias("avg_trip_duration_minutes"),
        rd(davg("trip_distance_miles"), 2).alias("avg_trip_distance_miles"),
    ).select(F.lit("Historical sample").alias("metric_scope"), "*")


def exec_daily_borough_metrics(trips: DataFrame) -> DataFrame:
    """Daily totals and per-trip means by pickup borough."""
    g = trips.groupBy("pickup_date", "pickup_borough").agg(
        F.count(F.lit(1)).alias("trip_count"),
        dsum("total_amount").alias("_rev"),
        dsum("trip_distance_miles").alias("_dist"),
        dsum("trip_duration_minutes").alias("_dur"))
    n = F.col("trip_count")
    return g.select(
        "pickup_date", _year_month().alias("year_month"),
        F.year("pickup_date").alias("pickup_year"), F.month("pickup_date").alias("pickup_month"),
        "pickup_borough", "trip_count",
        rd("_rev", 2).alias("total_revenue"), rd("_dist", 2).alias("total_distance_miles"),
        rd("_dur", 2).alias("total_duration_minutes"),
        rd(F.col("_rev") / n, 2).alias("avg_trip_amount"),
        rd(F.col("_dist") / n, 2).alias("avg_trip_distance_miles"),
        rd(F.col("_dur") / n, 2).alias("avg_trip_duration_minutes"))


def top_demand_zones(trips: DataFrame) -> DataFrame:
    """Per month and pickup zone: mean and p90 hourly count and mean trip amount."""
    zone = ("pickup_borough", "pickup_zone", "pickup_location_id")
    hourly = (trips.groupBy("pickup_date", "pickup_hour", *zone)
              .agg(F.count(F.lit(1)).alias("_n"), F.round(davg("total_amount"), 2).alias("_amt"))
              .withColumn("year_month", _year_month()))
    return hourly.groupBy("year_month", *zone).agg(
        ravg("_n", 2).alias("avg_hourly_demand"),
        F.percentile_approx("_n", 0.9, 10000).alias("p90_hourly_demand"),
        rd(F.avg("_amt"), 2).alias("avg_trip_amount"),
    ).select("year_month", "pickup_borough", "pickup_zone", "pickup_location_id",
             "avg_hourly_demand", "p90_hourly_demand", "avg_trip_amount")


def _dow_columns():
    dow = F.col("pickup_day_of_week")
    name = F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), dow)
    sort = F.when(dow == 1, F.lit(7)).otherwise(dow - 1)
    return name.alias("day_of_week_name"), sort.alias("day_of_week_sort")


def _dow_demand(trips: DataFrame, keys) -> DataFrame:
    g = trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_trip_count"),
        F.countDistinct("pickup_date").alias("observed_days"),
        dsum("total_amount").alias("_rev"),
        davg("total_amount").alias("_amt"))
    days = F.col("observed_days")
    return g.select(
        *keys, *_dow_columns(), "total_trip_count", "observed_days",
        r(F.try_divide(F.col("total_trip_count"), days), 2).alias("avg_daily_trip_count"),
        rd(F.try_divide(F.col("_rev"), days), 2).alias("avg_daily_revenue"),
        rd("_amt", 2).alias("avg_trip_amount"))


def dow_borough_demand(trips: DataFrame) -> DataFrame:
    """Per month, pickup borough and weekday: trips, days, per-day figures, mean amount."""
    return _dow_demand(trips.withColumn("year_month", _year_month()),
                       ["year_month", "pickup_borough", "pickup_day_of_week"])


def dow_borough_demand_all_time(trips: DataFrame) -> DataFrame:
    """Per pickup borough and weekday over all time."""
    return _dow_demand(trips, ["pickup_borough", "pickup_day_of_week"])


def _impact_measures():
    return (
        F.count(F.lit(1)).alias("zone_hour_rows"),
        ravg("trip_count", 2).alias("avg_observed_trip_count"),
        ravg("baseline_avg_trip_count", 2).alias("avg_baseline_trip_count"),
        ravg("demand_lift_pct", 2).alias("avg_demand_lift_pct"),
        ravg("avg_trip_duration_minutes", 2).alias("avg_trip_duration_minutes"),
        ravg("avg_speed_mph", 2).alias("avg_speed_mph"),
    )


def weather_summary(impact: DataFrame) -> DataFrame:
    """Per weather condition and pickup borough: rows and unweighted means."""
    return impact.groupBy("weather_condition", "pickup_borough").agg(*_impact_measures())


def weather_lift_borough(impact: DataFrame) -> DataFrame:
    """Weather summary split by month (rows with a date)."""
    return (impact.filter(F.col("pickup_date").isNotNull())
            .withColumn("year_month", _year_month())
            .groupBy("year_month", "pickup_borough", "weather_condition").agg(*_impact_measures()))


def weather_sensitive_zones(impact: DataFrame, min_baseline: float = 20.0) -> DataFrame:
    """Busy zone-hours (baseline >= 20) per condition and zone."""
    return (impact.filter(F.col("baseline_avg_trip_count") >= min_baseline)
            .groupBy("weather_condition", "pickup_borough", "pickup_zone").agg(
                F.count(F.lit(1)).alias("observed_zone_hours"),
                ravg("demand_lift_pct", 2).alias("avg_demand_lift_pct"),
                ravg("trip_count", 2).alias("avg_observed_trip_count"),
                ravg("baseline_avg_trip_count", 2).alias("avg_baseline_trip_count")))


def event_demand_trend_view(trend: DataFrame) -> DataFrame:
    """Serving projection of the game demand trend (21 columns)."""
    return trend.select(
        "event_id", "league", "team_name", "opponent_name", "event_name", "venue_name",
        "venue_borough", "event_start_ts_local", "estimated_event_end_ts_local",
        "bucket_start_ts", "bucket_end_ts", "relative_hour_from_start", "event_phase",
        "venue_catchment_zone", "catchment_type", "pickup_trip_count",
        r("baseline_avg_trip_count", 2).alias("baseline_avg_trip_count"),
        r("demand_lift_pct", 2).alias("demand_lift_pct"), "demand_lift_band",
        r("event_day_avg_hourly_trip_count", 2).alias("event_day_avg_hourly_trip_count"),
        r("event_day_lift_vs_avg_hour_pct", 2).alias("event_day_lift_vs_avg_hour_pct"))


def event_od_flows_view(flows: DataFrame) -> DataFrame:
    """Serving projection of game origin-destination flows (21 columns)."""
    return flows.select(
        "event_id", "league", "team_name", "opponent_name", "event_name", "venue_name",
        "venue_borough", "event_start_ts_local", "estimated_event_end_ts_local",
        "flow_window", "flow_direction", "venue_catchment_zone", "catchment_type",
        "origin_borough", "origin_zone", "destination_borough", "destination_zone", "trip_count",
        r("avg_total_amount", 2).alias("avg_total_amount"),
        r("avg_trip_duration_minutes", 2).alias("avg_trip_duration_minutes"),
        r("avg_trip_distance_miles", 2).alias("avg_trip_distance_miles"))


def event_ops_opportunity(trend: DataFrame, flows: DataFrame) -> DataFrame:
    """Post-game operating opportunity per venue, league and team.

    Flow totals are per venue, so teams sharing a venue show the same venue
    totals; they must not be summed across teams.
    """
    t = (trend.filter((F.col("event_phase") == "Post-event") & (F.col("catchment_type") == "primary"))
         .groupBy("venue_name", "league", "team_name").agg(
             F.sum("pickup_trip_count").alias("post_event_pickups"),
             F.avg("demand_lift_pct").alias("_lift"),
             F.avg("event_day_lift_vs_avg_hour_pct").alias("_day_lift")))
    # Trip-weighted sums over exact decimals of the flow means.
    weight, exact = F.col("trip_count").cast("decimal(11,0)"), "decimal(26,10)"
    f = (flows.filter((F.col("flow_window") == "Post-event outbound") & (F.col("catchment_type") == "primary"))
         .groupBy("venue_name").agg(
             F.sum("trip_count").alias("post_event_outbound_trips"),
             F.sum(weight * F.col("avg_total_amount").cast(exact)).alias("_amt_w"),
             F.sum(weight * F.col("avg_trip_duration_minutes").cast(exact)).alias("_dur_w")))
    trips_nz = F.nullif(F.col("post_event_outbound_trips"), F.lit(0))
    f = f.withColumns({"_amt": F.col("_amt_w") / trips_nz, "_dur": F.col("_dur_w") / trips_nz})
    j = t.join(f, "venue_name", "left")
    lift, trips = F.col("_lift"), F.col("post_event_outbound_trips")
    priority = (F.when((lift >= 50) & (trips >= 100), F.lit("High Priority"))
                .when((lift >= 20) | (trips >= 100), F.lit("Medium Priority"))
                .otherwise(F.lit("Monitor")))
    return j.select(
        "venue_name", "league", "team_name", "post_event_pickups",
        r("_lift", 2).alias("avg_post_event_demand_lift_pct"),
        r("_day_lift", 2).alias("avg_event_day_lift_pct"),
        "post_event_outbound_trips",
        rd("_amt", 2).alias("weighted_avg_trip_amount"),
        rd("_dur", 2).alias("weighted_avg_duration_minutes"),
        rd(F.when(trips_nz.isNotNull(), F.col("_amt_w")), 2).alias("estimated_post_event_revenue"),
        priority.alias("ops_priority"))


def _rounded_ratio_lift():
    return r((F.col("demand_ratio") - F.lit(1)) * F.lit(100), 2).alias("demand_lift_pct")


def live_demand(demand: DataFrame) -> DataFrame:
    """Live window demand with the lift recomputed from the rounded ratio."""
    return demand.select(
        "window_start_ts", "window_end_ts", "pickup_location_id", "pickup_borough", "pickup_zone",
        "live_request_count", "baseline_avg_trip_count", "demand_ratio", _rounded_ratio_lift(), "anomaly_band")


def live_demand_raw(demand: DataFrame) -> DataFrame:
    """Live window demand keeping the lift computed from unrounded values."""
    return demand.select(
        "window_start_ts", "window_end_ts", "pickup_location_id", "pickup_borough", "pickup_zone",
        "live_request_count", "baseline_avg_trip_count", "demand_ratio", "demand_lift_pct", "anomaly_band")


def live_zone_summary(live: DataFrame) -> DataFrame:
    """Per pickup zone over the lookback: summed requests and baseline, ratio, band."""
    g = live.groupBy("pickup_location_id", "pickup_borough", "pickup_zone").agg(
        F.sum("live_request_count").alias("live_request_count"),
        F.sum("baseline_avg_trip_count").alias("baseline_avg_trip_count"),
        F.max("demand_ratio").alias("max_window_demand_ratio"))
    ratio = F.col("live_request_count") / F.nullif(F.col("baseline_avg_trip_count"), F.lit(0.0))
    band = (F.when(ratio >= 2.0, F.lit("High")).when(ratio >= 1.3, F.lit("Medium")).otherwise(F.lit("Normal")))
    return g.select(
        "pickup_location_id", "pickup_borough", "pickup_zone", "live_request_count",
        "baseline_avg_trip_count", r(ratio, 2).alias("demand_ratio"),
        r((ratio - F.lit(1)) * F.lit(100), 2).alias("demand_lift_pct"),
        "max_window_demand_ratio", band.alias("anomaly_band"))


def live_surge_alerts(alerts: DataFrame) -> DataFrame:
    """Surge alerts with the lift recomputed from the rounded ratio."""
    return alerts.select(
        "window_start_ts", "window_end_ts", "pickup_location_id", "pickup_borough", "pickup_zone",
        "live_request_count", "baseline_avg_trip_count", "demand_ratio", _rounded_ratio_lift(),
        "anomaly_band", "related_event_id", "related_event_name", "related_venue_name",
        "event_phase", "weather_condition", "alert_reason")


def dim_month(trips: DataFrame) -> DataFrame:
    """Distinct months of curated trips with year, month and a short label."""
    d = F.col("pickup_date")
    return (trips.filter(d.isNotNull())
            .select(_year_month().alias("year_month"), F.year(d).alias("pickup_year"),
                    F.month(d).alias("pickup_month"), F.date_format(d, "MMM yyyy").alias("month_label"))
            .distinct())


def dim_borough(trips: DataFrame) -> DataFrame:
    """Distinct non-null pickup boroughs."""
    return trips.filter(F.col("pickup_borough").isNotNull()).select("pickup_borough").distinct()


def top_demand_zones_all_time(baseline: DataFrame) -> DataFrame:
    """Per borough and zone across all slots (ids sharing a name merge)."""
    return baseline.groupBy("pickup_borough", "pickup_zone").agg(
        ravg("avg_trip_count", 2).alias("avg_hourly_demand"),
        F.max("p90_trip_count").alias("p90_hourly_demand"),
        ravg("avg_total_amount", 2).alias("avg_total_amount"),
        ravg("avg_trip_duration_minutes", 2).alias("avg_trip_duration_minutes"))
