"""Changes between two versions of a table, on rows made up for the test."""

import os
from collections import Counter

from kerbside.plans.store import TableStore
from kerbside.plans.table_changes import apply_changes, stored_changes, table_changes


def rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_changes_turn_the_old_version_into_the_new(spark):
    old = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (3, "c", 3.0), (3, "c", 3.0), (None, "n", 0.0), (7, "same", 7.0)], "id int, name string, x double")
    new = spark.createDataFrame([(1, "a", 1.5), (3, "c", 3.0), (None, "m", 0.0), (4, "d", None), (4, "d", None), (7, "same", 7.0)], "id int, name string, x double")
    changes = table_changes(old, new, ["id"])
    assert rows(changes, "id", "name", "x", "_change", "_copies") == Counter([
        (1, "a", 1.0, "changed_from", 1), (1, "a", 1.5, "changed_to", 1), (2, "b", None, "removed", 1), (3, "c", 3.0, "removed", 1),
        (None, "n", 0.0, "changed_from", 1), (None, "m", 0.0, "changed_to", 1), (4, "d", None, "added", 2)])
    assert rows(apply_changes(old, changes), *new.columns) == rows(new, *new.columns)
    for before, after in ((old, old), (old.limit(0), new), (old, new.limit(0))):
        assert rows(apply_changes(before, table_changes(before, after, ["id", "name"])), *new.columns) == rows(after, *new.columns)


def test_a_new_column_is_null_in_the_old_version(spark):
    old, new = spark.createDataFrame([(1,), (2,)], "id int"), spark.createDataFrame([(1, None), (2, "b")], "id int, note string")
    changes = table_changes(old, new, ["id"])
    assert rows(changes, "id", "note", "_change") == Counter([(2, None, "changed_from"), (2, "b", "changed_to")])
    assert rows(apply_changes(old, changes), "id", "note") == rows(new, "id", "note")


def test_only_parts_with_new_files_are_read(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    months = spark.createDataFrame([(1, "2024-01"), (2, "2024-02"), (3, "2024-03")], "id int, month string")
    store.replace_parts("t", months, "month", ["2024-01", "2024-02", "2024-03"])
    first = store.versions("t")[-1]
    later = spark.createDataFrame([(2, "2024-02"), (9, "2024-02"), (4, "2024-04")], "id int, month string")
    store.replace_parts("t", later, "month", ["2024-02", "2024-03", "2024-04"])
    changes = stored_changes(store, "t", ["id"], first, by="month")
    assert rows(changes, "id", "month", "_change") == Counter([(9, "2024-02", "added"), (3, "2024-03", "removed"), (4, "2024-04", "added")])
    assert not any("month=2024-01" in path for path in changes.inputFiles())
    assert rows(apply_changes(months, changes), "id", "month") == rows(store.read("t"), "id", "month")
    assert stored_changes(store, "t", ["id"], store.versions("t")[-1], by="month").isEmpty()


def test_versions_of_a_table_written_whole(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    for last in (3, 5):
        store.overwrite("t", spark.range(last))
    assert rows(stored_changes(store, "t", ["id"], store.versions("t")[0]), "id", "_change") == Counter([(3, "added"), (4, "added")])
