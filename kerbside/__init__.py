"""kerbside: trip-demand analytics on Spark.

The package turns raw metered trips, a zone lookup, daily weather, a game
schedule and live ride requests into curated tables, a "normal demand"
baseline per zone and hour, and reports on how weather, games and live
surges depart from it.  Every job is a DataFrame or Spark SQL plan; the
helpers here only compose them.

Layout:
  config      city constants (venues, teams, thresholds, clocks)
  functions   column expressions shared by many jobs (bands, lifts, keys)
  sources     raw-table readers, file landing streams and feed flatteners
  operators   curated tables, baseline, weather impact, game analyses, live scoring
  plans       serving views, profile reports, questions, batch refresh and table store
  streaming   the always-on live request pipeline
"""

__all__ = ["config"]
