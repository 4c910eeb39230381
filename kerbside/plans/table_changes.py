"""What changed between two versions of a table, and how to bring a copy up to date with it.

Stored tables keep their old versions, so a later job, an audit or a copy elsewhere
needs only the rows that came, went or changed since the version it last saw.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.plans.store import TableStore

#: Columns that a list of changes has beside those of the table.
CHANGE, COPIES = "_change", "_copies"


def table_changes(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Rows that only one of two versions has, or has more often.

    ``_change`` is ``removed`` or ``added`` if only one version's differing rows have the
    row's ``key``, else ``changed_from`` for the old row and ``changed_to`` for the new one.
    ``_copies`` tells how often the row went or came.  Nulls equal each other, also in the
    key, and a key may repeat.  A column that one version lacks is null there.
    """
    sides = [df.withColumn(COPIES, F.lit(sign).cast("long")) for df, sign in ((old, -1), (new, 1))]
    both = sides[1].unionByName(sides[0], allowMissingColumns=True)
    columns = [c for c in both.columns if c != COPIES]
    # Equal rows cancel out before anything is compared by key.
    differing = both.groupBy(*columns).agg(F.sum(COPIES).alias(COPIES)).where(F.col(COPIES) != 0)
    keys = differing.groupBy(*[F.col(c).alias(f"_key_{i}") for i, c in enumerate(key)]).agg(
        (F.bool_or(F.col(COPIES) < 0) & F.bool_or(F.col(COPIES) > 0)).alias("_on_both_sides"))
    same_key = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_key_{i}")) for i, c in enumerate(key)])
    came = F.col(COPIES) > 0
    change = (F.when(F.col("_on_both_sides"), F.when(came, "changed_to").otherwise("changed_from"))
              .otherwise(F.when(came, "added").otherwise("removed")))
    return differing.join(keys, same_key).select(*columns, change.alias(CHANGE), F.abs(COPIES).alias(COPIES))


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The new version of a table, from the old one and :func:`table_changes`."""
    came = F.col(CHANGE).isin("added", "changed_to")
    signed = changes.withColumn(COPIES, F.when(came, F.col(COPIES)).otherwise(-F.col(COPIES))).drop(CHANGE)
    both = signed.unionByName(old.withColumn(COPIES, F.lit(1).cast("long")), allowMissingColumns=True)
    columns = [c for c in both.columns if c != COPIES]
    rows = both.groupBy(*columns).agg(F.sum(COPIES).alias(COPIES)).where(F.col(COPIES) > 0)
    return rows.withColumn(COPIES, F.explode(F.sequence(F.lit(1).cast("long"), COPIES))).select(*columns)


def stored_changes(store: TableStore, name: str, key: list[str], since: str, until: str | None = None, by: str | None = None,
                   ignore: Sequence[str] = ()) -> DataFrame:
    """:func:`table_changes` between two versions of a stored table, the newest without ``until``.

    For a table written in parts, ``by`` is the column that tells them apart.  Parts whose
    files are the same in both versions are not read.  Columns in ``ignore``, such as load
    times, are left out, so that a row that was merely loaded again counts as unchanged.
    """
    spark, until = store.spark, until or store.versions(name)[-1]
    if by is None:
        return table_changes(*(spark.read.parquet(f"{store.path(name)}/{version}").drop(*ignore) for version in (since, until)), key)
    old, new = (store.part_folders(name, by, version) for version in (since, until))
    columns = store.read(name).drop(by).schema

    def read(folders: dict[str, str], others: dict[str, str]) -> DataFrame:
        differing = [folder for part, folder in folders.items() if others.get(part) != folder]
        rows = spark.read.schema(columns).parquet(*differing) if differing else spark.createDataFrame([], columns)
        part = F.regexp_extract("_metadata.file_path", f"/{by}=([^/]*)/[^/]*$", 1) if differing else F.lit("")
        return rows.select("*", part.alias(by)).drop(*ignore)

    return table_changes(read(old, new), read(new, old), key)
