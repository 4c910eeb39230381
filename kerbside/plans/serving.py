"""Serving views in the catalog, for dashboards and SQL clients.

The views are plain SQL over stored tables, so any later session can read them, and
they show a table's new rows as soon as it is rewritten.  Their rows are
those of the functions of the same names in :mod:`kerbside.plans.views`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.columns import EXACT_TYPE
from kerbside.plans.store import table_name_ok


def total(column: str) -> str:
    return f"sum(CAST({column} AS {EXACT_TYPE}))"


def cents(amount: str) -> str:
    return f"CAST(round({amount}, 2) AS DOUBLE)"


def mean(column: str) -> str:
    """A mean that doesn't depend on the order of rows, to two places."""
    return cents(f"avg(CAST({column} AS {EXACT_TYPE}))")


IMPACT_MEASURES = f"""count(*) AS zone_hour_rows, {mean("trip_count")} AS avg_observed_trip_count, {mean("baseline_avg_trip_count")} AS avg_baseline_trip_count,
       {mean("demand_lift_pct")} AS avg_demand_lift_pct, {mean("avg_trip_duration_minutes")} AS avg_trip_duration_minutes, {mean("avg_speed_mph")} AS avg_speed_mph"""
GAME = """event_id, league, team_name, opponent_name, event_name, venue_name, venue_borough, event_start_ts_local, estimated_event_end_ts_local"""
LIVE_WINDOW = """window_start_ts, window_end_ts, pickup_location_id, pickup_borough, pickup_zone, live_request_count, baseline_avg_trip_count, demand_ratio,
       round((demand_ratio - 1) * 100, 2) AS demand_lift_pct, anomaly_band"""

#: The text of each view; names in braces are stored tables.
VIEWS = {
    "executive_kpis": f"""
SELECT 'Historical sample' AS metric_scope, count(*) AS total_trips, count(DISTINCT pickup_date) AS active_days, {cents(total("total_amount"))} AS total_revenue,
       {mean("total_amount")} AS avg_trip_amount, {mean("trip_duration_minutes")} AS avg_trip_duration_minutes, {mean("trip_distance_miles")} AS avg_trip_distance_miles
FROM {{trips_clean}}""",
    "exec_daily_borough_metrics": f"""
SELECT pickup_date, date_format(pickup_date, 'yyyy-MM') AS year_month, year(pickup_date) AS pickup_year, month(pickup_date) AS pickup_month, pickup_borough, trip_count,
       {cents("revenue")} AS total_revenue, {cents("distance")} AS total_distance_miles, {cents("duration")} AS total_duration_minutes,
       {cents("revenue / trip_count")} AS avg_trip_amount, {cents("distance / trip_count")} AS avg_trip_distance_miles, {cents("duration / trip_count")} AS avg_trip_duration_minutes
FROM (SELECT pickup_date, pickup_borough, count(*) AS trip_count, {total("total_amount")} AS revenue, {total("trip_distance_miles")} AS distance,
             {total("trip_duration_minutes")} AS duration
      FROM {{trips_clean}} GROUP BY pickup_date, pickup_borough)""",
    "top_demand_zones": f"""
SELECT date_format(pickup_date, 'yyyy-MM') AS year_month, pickup_borough, pickup_zone, pickup_location_id, {mean("trips")} AS avg_hourly_demand,
       percentile_approx(trips, 0.9, 10000) AS p90_hourly_demand, {cents("avg(amount)")} AS avg_trip_amount
FROM (SELECT pickup_date, pickup_hour, pickup_borough, pickup_zone, pickup_location_id, count(*) AS trips, round(avg(CAST(total_amount AS {EXACT_TYPE})), 2) AS amount
      FROM {{trips_clean}} GROUP BY pickup_date, pickup_hour, pickup_borough, pickup_zone, pickup_location_id)
GROUP BY date_format(pickup_date, 'yyyy-MM'), pickup_borough, pickup_zone, pickup_location_id""",
    "dow_borough_demand": f"""
SELECT year_month, pickup_borough, pickup_day_of_week,
       element_at(array('Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'), pickup_day_of_week) AS day_of_week_name,
       CASE WHEN pickup_day_of_week = 1 THEN 7 ELSE pickup_day_of_week - 1 END AS day_of_week_sort, total_trip_count, observed_days,
       round(try_divide(total_trip_count, observed_days), 2) AS avg_daily_trip_count, {cents("try_divide(revenue, observed_days)")} AS avg_daily_revenue, avg_trip_amount
FROM (SELECT date_format(pickup_date, 'yyyy-MM') AS year_month, pickup_borough, pickup_day_of_week, count(*) AS total_trip_count,
             count(DISTINCT pickup_date) AS observed_days, {total("total_amount")} AS revenue, {mean("total_amount")} AS avg_trip_amount
      FROM {{trips_clean}} GROUP BY date_format(pickup_date, 'yyyy-MM'), pickup_borough, pickup_day_of_week)""",
    "weather_summary": f"""
SELECT weather_condition, pickup_borough, {IMPACT_MEASURES}
FROM {{weather_demand_impact}} GROUP BY weather_condition, pickup_borough""",
    "weather_sensitive_zones": f"""
SELECT weather_condition, pickup_borough, pickup_zone, count(*) AS observed_zone_hours, {mean("demand_lift_pct")} AS avg_demand_lift_pct,
       {mean("trip_count")} AS avg_observed_trip_count, {mean("baseline_avg_trip_count")} AS avg_baseline_trip_count
FROM {{weather_demand_impact}} WHERE baseline_avg_trip_count >= 20 GROUP BY weather_condition, pickup_borough, pickup_zone""",
    "weather_lift_borough": f"""
SELECT date_format(pickup_date, 'yyyy-MM') AS year_month, pickup_borough, weather_condition, {IMPACT_MEASURES}
FROM {{weather_demand_impact}} WHERE pickup_date IS NOT NULL GROUP BY date_format(pickup_date, 'yyyy-MM'), pickup_borough, weather_condition""",
    "event_demand_trend_view": f"""
SELECT {GAME}, bucket_start_ts, bucket_end_ts, relative_hour_from_start, event_phase, venue_catchment_zone, catchment_type, pickup_trip_count,
       round(baseline_avg_trip_count, 2) AS baseline_avg_trip_count, round(demand_lift_pct, 2) AS demand_lift_pct, demand_lift_band,
       round(event_day_avg_hourly_trip_count, 2) AS event_day_avg_hourly_trip_count, round(event_day_lift_vs_avg_hour_pct, 2) AS event_day_lift_vs_avg_hour_pct
FROM {{sports_event_demand_trend}}""",
    "event_od_flows_view": f"""
SELECT {GAME}, flow_window, flow_direction, venue_catchment_zone, catchment_type, origin_borough, origin_zone, destination_borough, destination_zone, trip_count,
       round(avg_total_amount, 2) AS avg_total_amount, round(avg_trip_duration_minutes, 2) AS avg_trip_duration_minutes,
       round(avg_trip_distance_miles, 2) AS avg_trip_distance_miles
FROM {{sports_event_od_flows}}""",
    "event_ops_opportunity": f"""
SELECT venue_name, league, team_name, post_event_pickups, round(lift, 2) AS avg_post_event_demand_lift_pct, round(day_lift, 2) AS avg_event_day_lift_pct,
       post_event_outbound_trips, {cents("try_divide(amount, post_event_outbound_trips)")} AS weighted_avg_trip_amount,
       {cents("try_divide(duration, post_event_outbound_trips)")} AS weighted_avg_duration_minutes,
       CASE WHEN post_event_outbound_trips <> 0 THEN {cents("amount")} END AS estimated_post_event_revenue,
       CASE WHEN lift >= 50 AND post_event_outbound_trips >= 100 THEN 'High Priority'
            WHEN lift >= 20 OR post_event_outbound_trips >= 100 THEN 'Medium Priority' ELSE 'Monitor' END AS ops_priority
FROM (SELECT venue_name, league, team_name, sum(pickup_trip_count) AS post_event_pickups, avg(demand_lift_pct) AS lift, avg(event_day_lift_vs_avg_hour_pct) AS day_lift
      FROM {{sports_event_demand_trend}} WHERE event_phase = 'Post-event' AND catchment_type = 'primary' GROUP BY venue_name, league, team_name)
LEFT JOIN (SELECT venue_name, sum(trip_count) AS post_event_outbound_trips,
                  sum(CAST(trip_count AS DECIMAL(11, 0)) * CAST(avg_total_amount AS DECIMAL(26, 10))) AS amount,
                  sum(CAST(trip_count AS DECIMAL(11, 0)) * CAST(avg_trip_duration_minutes AS DECIMAL(26, 10))) AS duration
           FROM {{sports_event_od_flows}} WHERE flow_window = 'Post-event outbound' AND catchment_type = 'primary' GROUP BY venue_name) USING (venue_name)""",
    "live_demand": f"""
SELECT {LIVE_WINDOW} FROM {{demand_vs_baseline}}""",
    "live_zone_summary": """
SELECT pickup_location_id, pickup_borough, pickup_zone, live_request_count, baseline_avg_trip_count, round(ratio, 2) AS demand_ratio,
       round((ratio - 1) * 100, 2) AS demand_lift_pct, max_window_demand_ratio,
       CASE WHEN ratio >= 2.0 THEN 'High' WHEN ratio >= 1.3 THEN 'Medium' ELSE 'Normal' END AS anomaly_band
FROM (SELECT *, live_request_count / nullif(baseline_avg_trip_count, 0.0D) AS ratio
      FROM (SELECT pickup_location_id, pickup_borough, pickup_zone, sum(live_request_count) AS live_request_count,
                   sum(baseline_avg_trip_count) AS baseline_avg_trip_count, max(demand_ratio) AS max_window_demand_ratio
            FROM {demand_vs_baseline} GROUP BY pickup_location_id, pickup_borough, pickup_zone))""",
    "live_surge_alerts": f"""
SELECT {LIVE_WINDOW}, related_event_id, related_event_name, related_venue_name, event_phase, weather_condition, alert_reason FROM {{surge_alerts}}""",
    "dim_month": """
SELECT DISTINCT date_format(pickup_date, 'yyyy-MM') AS year_month, year(pickup_date) AS pickup_year, month(pickup_date) AS pickup_month,
       date_format(pickup_date, 'MMM yyyy') AS month_label
FROM {trips_clean} WHERE pickup_date IS NOT NULL""",
    "dim_borough": """
SELECT DISTINCT pickup_borough FROM {trips_clean} WHERE pickup_borough IS NOT NULL""",
}


def publish_serving_views(spark: SparkSession, tables: dict[str, str], database: str) -> DataFrame:
    """Make or replace every serving view in the catalog; returns each view's name and the rows that it now gives.

    ``tables`` has the catalog name of each stored table that the views read. The rows are counted through the views themselves.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table_name_ok(database)}")
    for name, text in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {text.format_map(tables)}")
    counts = [spark.table(f"{database}.{name}").agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("row_count")) for name in VIEWS]
    return reduce(DataFrame.unionAll, counts)
