"""Every job with reference SQL returns the same rows as that SQL (sf0.01 and odd data)."""

import pytest

from kerbside.plans import duckdb_sql, jobs
from tests.compare import assert_same_rows, duck

# Jobs built from the raw folder alone; the stored-table and streaming runs
# are compared with their SQL by the checks that land files first.
SQL = {name: sql for name, sql in duckdb_sql.all_sql().items() if hasattr(jobs, name)}

# Jobs whose order is part of their result (beyond ties).
ORDERED = {"busiest_zones", "trips_by_borough", "top_flows", "borough_flow_matrix", "friday_evening_top_zones",
           "knicks_game_day_od_pairs", "peak_slots"}


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    got = df.collect()
    con = duck(sf001)
    want = con.execute(SQL[name]).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    assert_same_rows(got, want, cols, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    got = df.collect()
    want = duck(odd).execute(SQL[name]).fetchall()
    assert_same_rows(got, want, df.columns, ordered=name in ORDERED)
