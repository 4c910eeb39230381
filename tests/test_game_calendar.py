"""Schedule responses carried through to the curated games; all responses are made up."""

import json
import os

import pytest

from kerbside.plans.batch import refresh_game_calendar
from kerbside.plans.store import EmptyPublishError, TableStore

FIELDS = "arrival bigint, feed string, team string, season int, page int, payload string"


def response(arrival, games):
    events = [{"id": i, "date": date, "competitions": [{"date": date, "venue": {"fullName": "Madison Square Garden"}, "competitors": [
        {"homeAway": "home", "team": {"displayName": "New York Knicks"}}, {"homeAway": "away", "team": {"displayName": "Visitors"}}]}]} for i, date in games]
    return arrival, "nba", "New York Knicks", 2024, None, json.dumps({"events": events})


def test_moved_games_move_and_empty_responses_change_nothing(spark, scratch_dir):
    store, published = TableStore(spark, os.path.join(scratch_dir, "tables")), os.path.join(scratch_dir, "published", "games")

    def run(*responses):
        refresh_game_calendar(spark, spark.createDataFrame(responses, FIELDS), published, store)
        assert spark.read.json(published).count() == store.read("raw_game_schedule").count()
        return {r.event_id: (str(r.event_start_ts_local), str(r.analysis_window_end_ts)) for r in store.read("sports_events").collect()}

    first = response(1, [("a", "2024-11-02T00:30Z"), ("b", "2024-11-04T00:30Z")])
    want = {"nba_a": ("2024-11-01 20:30:00", "2024-11-02 03:00:00"), "nba_b": ("2024-11-03 19:30:00", "2024-11-04 02:00:00")}
    assert run(first) == want and run(first) == want
    moved = want | {"nba_a": ("2024-11-05 19:00:00", "2024-11-06 01:30:00")}
    assert run(first, response(2, [("a", "2024-11-06T00:00Z")])) == moved
    with pytest.raises(EmptyPublishError):
        run(response(3, []))
    assert {r.event_id for r in spark.read.json(published).collect()} == {r.event_id for r in store.read("sports_events").collect()} == set(moved)
    # A game that no response has any more leaves the file and both tables.
    assert run(response(4, [("b", "2024-11-04T00:30Z")])) == {"nba_b": want["nba_b"]}
