"""Schedule and weather payload flattening, merging and checked publishing.

The payloads below are made up for the test.
"""

import hashlib
import json
import os

import pytest

from kerbside.plans.store import EmptyPublishError, latest_version, publish_checked

COLS = "arrival bigint, feed string, team string, season int, page int, payload string"


def team_payload():
    return json.dumps({"events": [
        {"id": "1", "date": "2024-01-16T00:30Z", "competitions": [{
            "venue": {"fullName": "madison square garden arena"},
            "competitors": [{"homeAway": "home", "team": {"displayName": "New York Knicks"}},
                            {"homeAway": "away", "team": {"displayName": "Visitors"}}]}]},
        {"date": "2024-07-16T00:30Z", "competitions": [{
            "competitors": [{"homeAway": "home", "team": {"displayName": "New York Knicks"}}]}]},
        {"id": "3", "date": "2024-02-01T00:00Z", "competitions": [{
            "competitors": [{"homeAway": "home", "team": {"displayName": "Other Team"}}]}]},
        {"id": "4", "date": "2024-02-02T00:00Z", "competitions": []},
        {"id": "5", "date": "2024-02-03T00:00Z", "competitions": [{
            "competitors": [{"homeAway": "away", "team": {"displayName": "New York Knicks"}}]}]},
    ]})


def league_payload(pk_time):
    return json.dumps({"dates": [{"date": "2024-04-01", "games": [
        {"gamePk": 10, "gameDate": pk_time, "venue": {"name": "Yankee Stadium"},
         "teams": {"home": {"team": {"id": 147, "name": "New York Yankees"}},
                   "away": {"team": {"id": 1, "name": "Rivals"}}}},
        {"gamePk": 11, "venue": {"name": "Yankee Stadium"},
         "teams": {"home": {"team": {"id": 147}}, "away": {"team": {"name": "Rivals"}}}},
        {"gamePk": 12, "gameDate": "2024-04-03T17:05:00Z", "venue": {"name": "Elsewhere"},
         "teams": {"home": {"team": {}}, "away": {"team": {"name": "New York Yankees"}}}},
    ]}]})


def test_publish_refuses_empty(spark, scratch_dir):
    root = os.path.join(scratch_dir, "published")
    with pytest.raises(EmptyPublishError):
        publish_checked(spark.createDataFrame([], "a int"), root)
    assert latest_version(spark, root) is None
    path = publish_checked(spark.createDataFrame([(1,)], "a int"), root)
    assert latest_version(spark, root) == path and spark.read.json(path).count() == 1
