"""Join helpers.

Dimension tables (zones, catchment, weather days, game windows) are small
and fixed-size, but their size is still checked before they are broadcast:
a table that outgrows the bound falls back to a shuffled join, which
Spark's adaptive execution may still turn into a broadcast at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that jobs broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def is_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the table is unexpectedly large; beyond the bound the join is
    left to the planner (sort-merge, or an adaptive broadcast).
    """
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A wall-clock (timestamp without time zone) literal.

    Python datetimes are converted through text so the session or machine
    time zone never shifts them.
    """
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")
