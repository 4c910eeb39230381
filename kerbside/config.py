"""City constants and default clocks.

Everything city-specific (venues, teams, durations, thresholds, clocks) is
gathered here so that jobs stay pure functions of their inputs.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

# City time zone used to turn schedule instants into wall-clock times.
CITY_TIME_ZONE = "America/New_York"

# Earliest pickup or game start accepted by the curated tables.
HISTORY_START = dt.datetime(2020, 1, 1)

# Zone names that mark an airport zone (exact, case-sensitive).
AIRPORT_ZONE_NAMES = ("JFK Airport", "LaGuardia Airport", "Newark Airport")

# Venue attributes: borough, taxi-zone hint, latitude, longitude.
VENUES = {
    "Madison Square Garden": ("Manhattan", "Midtown / Penn Station / Madison Square Garden", 40.7505, -73.9934),
    "Barclays Center": ("Brooklyn", "Prospect Heights / Atlantic Avenue", 40.6826, -73.9754),
    "Yankee Stadium": ("Bronx", "Yankee Stadium", 40.8296, -73.9262),
    "Citi Field": ("Queens", "Flushing / Willets Point", 40.7571, -73.8458),
}

# Venue catchment seed: venue, taxi zone id, catchment type ('primary' or 'nearby').
VENUE_CATCHMENT = (
    ("Madison Square Garden", 186, "primary"),
    ("Madison Square Garden", 100, "nearby"),
    ("Madison Square Garden", 164, "nearby"),
    ("Madison Square Garden", 246, "nearby"),
    ("Barclays Center", 189, "primary"),
    ("Barclays Center", 97, "nearby"),
    ("Barclays Center", 65, "nearby"),
    ("Barclays Center", 181, "nearby"),
    ("Yankee Stadium", 247, "primary"),
    ("Yankee Stadium", 69, "nearby"),
    ("Yankee Stadium", 119, "nearby"),
    ("Citi Field", 93, "primary"),
    ("Citi Field", 253, "nearby"),
    ("Citi Field", 92, "nearby"),
    ("Citi Field", 173, "nearby"),
)

# Estimated game length in hours per league.
LEAGUE_DURATION_HOURS = {"NBA": 2.5, "NHL": 2.5, "MLB": 3.0}

# Tracked teams: league, team name, home venue, feed team id (baseball only).
TRACKED_TEAMS = (
    ("NBA", "New York Knicks", "Madison Square Garden", None),
    ("NBA", "Brooklyn Nets", "Barclays Center", None),
    ("NHL", "New York Rangers", "Madison Square Garden", None),
    ("MLB", "New York Yankees", "Yankee Stadium", 147),
    ("MLB", "New York Mets", "Citi Field", 121),
)

# Schedule feed labels: event_source and source_url per feed family.
TEAM_FEED_SOURCE = ("espn_site_api", "https://site.api.espn.com/")
LEAGUE_FEED_SOURCE = ("mlb_stats_api", "https://statsapi.mlb.com/api/v1/schedule")

# Hours of demand studied before a game starts and after it ends.
ANALYSIS_BEFORE_HOURS = 4
ANALYSIS_AFTER_HOURS = 4

# Zone-name terms for venue areas (matched lower-case, anywhere in the name).
VENUE_AREA_TERMS = (
    "penn", "madison", "midtown", "chelsea", "prospect", "park slope",
    "downtown brooklyn", "yankee", "highbridge", "flushing", "corona",
    "willets", "queensboro",
)

# Boroughs that hold a tracked venue.
VENUE_BOROUGHS = ("Manhattan", "Brooklyn", "Bronx", "Queens")

# Constant label stored with curated weather rows.
WEATHER_STATION_NAME = "NY CITY CENTRAL PARK, NY US"

# Live scoring: lookback and window length.
LIVE_LOOKBACK_HOURS = 24
LIVE_WINDOW_MINUTES = 15


@dataclass(frozen=True)
class Thresholds:
    """Band thresholds used by the impact, game and live jobs."""

    weather_bands: tuple = ((50, "High Increase"), (15, "Moderate Increase"))
    weather_decrease: tuple = (-30, "Large Decrease")
    event_bands: tuple = ((100, "Very High Increase"), (50, "High Increase"), (20, "Moderate Increase"))
    event_decrease: tuple = (-30, "Decrease")
    anomaly_bands: tuple = ((2.0, "Critical"), (1.5, "High"), (1.2, "Elevated"))
    anomaly_low: float = 0.5
    surge_bands: tuple = ("Elevated", "High", "Critical")
    busy_baseline: float = 20.0


THRESHOLDS = Thresholds()


def now() -> dt.datetime:
    """The clock of every job without one of its own: the wall-clock time in KERBSIDE_AS_OF, to replay a day, or else the current time."""
    replayed = os.environ.get("KERBSIDE_AS_OF")
    return dt.datetime.fromisoformat(replayed) if replayed else dt.datetime.now()


def first_of_next_month(as_of: dt.datetime) -> dt.datetime:
    """Midnight of the first day of the month after ``as_of``."""
    year, month = (as_of.year + 1, 1) if as_of.month == 12 else (as_of.year, as_of.month + 1)
    return dt.datetime(year, month, 1)
