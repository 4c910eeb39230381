"""Follows the request stream and keeps a table of surge episodes up to date.

The number of requests in each zone and quarter-hour is streaming state, so a
trigger reads only new requests.  Every count that changed is handed on as a new
total, never as a difference: a batch that is repeated after a failure writes the
same totals again, and nothing is lost or counted twice.  There is no watermark,
as requests count however late they land; the state has one row for each zone and
quarter-hour, whatever the number of requests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.live import WINDOW_KEYS, count_windows, score_windows
from kerbside.operators.surges import join_episodes, surging_windows
from kerbside.plans.store import TableStore

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class SurgeTracker:
    """Keeps three tables in a store.

    ``request_windows`` holds the requests per zone and quarter-hour, and
    ``daily_surge_episodes`` the episodes within each day; both are kept by day,
    and a trigger renews only days with new requests.  ``surge_episodes`` joins
    the short daily lists across midnight.  ``baseline`` is the stored normal
    demand; a day is scored with the one of its last renewal.
    """

    def __init__(self, store: TableStore, baseline: DataFrame):
        self.store, self.baseline = store, baseline

    def follow(self, requests_clean: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start following a stream of clean requests.

        With ``every``, such as "30 seconds", it goes on; else it ends after all requests
        that are there.  Requests without a readable time are left out.
        """
        # The state outgrows memory long before it outgrows the disk.
        self.store.spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
        counts = count_windows(requests_clean.where("event_ts IS NOT NULL"))
        if not self.store.has("surge_episodes"):  # readers may come before the first request
            self.renew(self.store.spark.createDataFrame([], counts.schema))
        writer = counts.writeStream.outputMode("update").foreachBatch(self.renew)
        writer = writer.option("checkpointLocation", os.path.join(self.store.root, "_checkpoints", "surge_tracker"))
        return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()

    def renew(self, totals: DataFrame, batch: int = 0) -> None:
        """Take in new totals of some windows, and renew the episodes of their days."""
        totals = totals.withColumn("event_day", F.date_format("window_start_ts", "yyyy-MM-dd"))
        # Stored first, as the batch is read more than once below.
        self.store.overwrite("changed_request_windows", totals)
        totals = self.store.read("changed_request_windows")
        days = sorted(row[0] for row in totals.select("event_day").distinct().collect())
        self.store.restore_parts("request_windows", "event_day", totals)
        held = self._days("request_windows", days)
        same = [held[c].eqNullSafe(totals[c]) for c in ("event_day", *WINDOW_KEYS)]
        if days:
            self.store.replace_parts("request_windows", held.join(totals, same, "left_anti").unionByName(totals), "event_day", days,
                                     "Requests per zone and quarter-hour.")
        scored = score_windows(self._days("request_windows", days).drop("event_day"), self.baseline)
        parts = surging_windows(scored).withColumn("event_day", F.date_format("episode_start_ts", "yyyy-MM-dd"))
        self.store.replace_parts("daily_surge_episodes", join_episodes(parts, "event_day"), "event_day", days, "Surge episodes within each day.")
        episodes = join_episodes(self.store.read("daily_surge_episodes").drop("event_day"))
        self.store.overwrite("surge_episodes", episodes, "Surging quarter-hours of each zone, joined into episodes.")

    def _days(self, name: str, days: list[str]) -> DataFrame:
        return self.store.read(name).where(F.col("event_day").isin(*days))

    def episodes(self) -> DataFrame:
        """The episodes of all requests taken in so far."""
        return self.store.read("surge_episodes")
