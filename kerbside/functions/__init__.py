"""Column expressions shared by the jobs (all JVM built-ins, no Python UDFs)."""

from kerbside.functions.columns import (
    anomaly_band,
    day_type,
    event_lift_band,
    event_phase,
    lift_pct,
    parse_iso_wall_clock,
    parse_local_wall_clock,
    round_half_up,
    time_of_day,
    trip_key,
    weather_lift_band,
)
