"""Versioned table store, snapshot reload and serving-view registration."""

import os

import pyarrow.dataset as ds
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from kerbside.plans import serving, views
from kerbside.plans.jobs import Tables
from kerbside.plans.store import TableStore, list_versions
from tests.compare import assert_same_rows


def test_overwrite_keeps_old_versions_and_repoints(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    store.overwrite("t", spark.createDataFrame([(1,), (2,)], "a int"), comment="first")
    store.overwrite("t", spark.createDataFrame([(3,)], "a int"))
    assert [r.a for r in store.read("t").collect()] == [3]
    assert len(list_versions(spark, store.path("t"))) == 2


def test_parts_are_written_without_sorting_rows(spark, scratch_dir, monkeypatch):
    key, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(key)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *args: seen.append(int(spark.conf.get(key))) or write(*args))
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    parts = [str(i) for i in range(24)]
    store.replace_parts("t", spark.range(240).select("id", (F.col("id") % 24).cast("string").alias("part")), "part", parts)
    # A task that may keep a file open for each part has no need to sort by part.
    assert seen and min(seen) >= len(parts) and spark.conf.get(key) == before
    assert sorted((r.id, r.part) for r in store.read("t").collect()) == [(i, str(i % 24)) for i in range(240)]


def test_parts_are_stored_small(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    store.replace_parts("t", spark.range(9).select("id", F.lit("a").alias("part")), "part", ["a"])
    files = ds.dataset([f.removeprefix("file://").removeprefix("file:") for f in store.read("t").inputFiles()]).get_fragments()
    assert {f.metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_published_views_equal_their_jobs_and_follow_their_tables(spark, sf0001, scratch_dir):
    t = Tables(spark, sf0001)
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    sources = {"trips_clean": t.trips_clean, "weather_demand_impact": t.impact, "sports_event_demand_trend": t.trend,
               "sports_event_od_flows": t.flows, "demand_vs_baseline": t.demand, "surge_alerts": t.alerts}
    for name, df in sources.items():
        store.overwrite(name, df)
    names = {name: store.qualified(name) for name in sources}
    first = {r.view_name: r.row_count for r in serving.publish_serving_views(spark, names, store.database).collect()}
    assert first == {r.view_name: r.row_count for r in serving.publish_serving_views(spark, names, store.database).collect()}
    later = spark.newSession()
    stored = {name: store.read(name) for name in sources}
    inputs = {"live_zone_summary": [views.live_demand(stored["demand_vs_baseline"])], "event_ops_opportunity": [stored["sports_event_demand_trend"], stored["sports_event_od_flows"]]}
    assert len(first) == 15
    for name, text in serving.VIEWS.items():
        args = inputs.get(name) or [df for table, df in stored.items() if "{" + table + "}" in text]
        want, got = getattr(views, name)(*args), later.table(f"{store.database}.{name}")
        assert got.dtypes == want.dtypes, name
        got = got.collect()
        assert len(got) == first[name]
        assert_same_rows(got, want.collect(), want.columns)
    store.overwrite("trips_clean", stored["trips_clean"].where("pickup_borough = 'Queens'"))
    assert [r[0] for r in spark.newSession().table(f"{store.database}.dim_borough").collect()] == ["Queens"]
