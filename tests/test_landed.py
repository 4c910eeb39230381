"""Landed-file reports and the configured catchment seed."""

import os

from kerbside.sources import landed
from kerbside.sources.raw import read_table


def test_records_per_landed_file(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing", "dt=2024-12-31")
    os.makedirs(folder)
    for name, n in (("producer-001-1000.jsonl", 3), ("producer-002-1010.jsonl", 1)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("".join('{"request_id": "r%d"}\n' % i for i in range(n)))
    got = {r.file_name: r.record_count for r in landed.records_per_landed_file(spark, folder).collect()}
    assert got == {"producer-001-1000.jsonl": 3, "producer-002-1010.jsonl": 1}


def test_records_per_file_from_the_landing_column(spark):
    df = spark.createDataFrame([("ride_requests/dt=2024-12-01/producer-001-0000.jsonl",)] * 2
                               + [("elsewhere.jsonl",)], "landing_file string")
    got = {r.landing_file: (r.file_name, r.dt, r.record_count) for r in landed.records_per_file(df).collect()}
    assert got == {"ride_requests/dt=2024-12-01/producer-001-0000.jsonl": ("producer-001-0000.jsonl", "2024-12-01", 2),
                   "elsewhere.jsonl": ("elsewhere.jsonl", None, 1)}


def test_catchment_seed_matches_the_landed_list(spark, sf001):
    seed = sorted(tuple(r) for r in landed.catchment_seed(spark).collect())
    given = sorted(tuple(r) for r in read_table(spark, sf001, "venue_catchment")
                   .select("venue_name", "location_id", "catchment_type").collect())
    assert seed == given
