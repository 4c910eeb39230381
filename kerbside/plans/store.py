"""Versioned table store and checked publishing.

Every write goes to a fresh version folder under the table's root and the
catalog entry is then pointed at it, so readers never see a half-written
table and a failed run leaves the previous version in place.  Nothing is
deleted: old versions are left for the operator's retention policy.

The root is a shared location (for example the cluster's checkpoint or
warehouse folder); it is always passed in, never guessed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside.session import MB, temporary_settings

#: Files that a task keeps open while it writes a table in parts. Only a task with more parts sorts its rows.
OPEN_FILES = 100
#: Row groups of tables in parts. A task reads whole groups, so this bounds what it must hold to sort them.
ROW_GROUP_BYTES = 8 * MB


def new_version() -> str:
    """A sortable, unique version folder name."""
    return "v-" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def make_folder(spark: SparkSession, path: str) -> str:
    """The path, with a folder there if there was none."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)
    return path


def promote(spark: SparkSession, staging: str, target: str) -> str:
    """Move a finished folder to its place in one rename."""
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not promote {staging}")
    return target


def list_versions(spark: SparkSession, root: str) -> list:
    """Published version folders under ``root``, oldest first."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
    return sorted(n for n in names if n.startswith("v-"))


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest published version under ``root`` (None if none)."""
    versions = list_versions(spark, root)
    return os.path.join(root, versions[-1]) if versions else None


def write_in_folders(df: DataFrame, path: str, *by: str, mode: str = "errorifexists", **options) -> None:
    """Write Parquet files in a folder for each value of the columns ``by``.

    Rows go straight to the file of their folder, so a task needs no memory to sort them,
    however many there are.
    """
    with temporary_settings(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)}):
        df.write.mode(mode).options(**options).partitionBy(*by).parquet(path)


def table_name_ok(name: str) -> str:
    if not name.replace("_", "").replace(".", "").isalnum():
        raise ValueError(f"bad table name {name!r}")
    return name


class TableStore:
    """Parquet tables under one root, each write a new version registered in the catalog."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root
        # Without a database of its own choice, a store gets one for its root,
        # so that stores never meet in a table name.
        self.database = table_name_ok(database or "store_" + hashlib.sha256(root.encode()).hexdigest()[:12])
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def path(self, name: str) -> str:
        return os.path.join(self.root, table_name_ok(name))

    def overwrite(self, name: str, df: DataFrame, comment: str | None = None,
                  partition_by: tuple = ()) -> str:
        """Write ``df`` as the new version of ``name`` and point the catalog at it."""
        target = os.path.join(self.path(name), new_version())
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        self.register(name, target, comment)
        return target

    def register(self, name: str, location: str, comment: str | None = None, schema: StructType | None = None,
                 nested: bool = False) -> None:
        """Point the external Parquet table ``name`` at ``location`` (created if missing).

        An existing table is re-pointed with ``ALTER TABLE ... SET LOCATION``,
        a single catalog update, so readers see either version whole.  If the
        columns changed, the entry is made anew; the files of an external table
        stay where they are.  A location without files needs a ``schema``; ``nested``
        also reads the files in its subfolders.
        """
        q = self.qualified(table_name_ok(name))
        text = f"'{comment.replace(chr(39), chr(39) * 2)}'" if comment else None
        exists = self.spark.catalog.tableExists(q)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        columns = reader.parquet(location).dtypes
        if exists and self.spark.table(q).dtypes == columns:
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {q}")
            if text:
                self.spark.sql(f"COMMENT ON TABLE {q} IS {text}")
            return
        if exists:
            self.spark.sql(f"DROP TABLE {q}")
        declared = f"({', '.join(f'`{c}` {kind}' for c, kind in columns)}) " if schema else ""
        options = "OPTIONS (recursiveFileLookup 'true') " if nested else ""
        self.spark.sql(f"CREATE TABLE {q} {declared}USING parquet {options}LOCATION '{location}'" + (f" COMMENT {text}" if text else ""))

    def replace_parts(self, name: str, df: DataFrame, by: str, parts: list[str], comment: str | None = None) -> None:
        """Write some parts of a table anew; a part is the rows with one value of the text column ``by``.

        ``df`` holds the new rows of all ``parts``.  Each part is switched to its new
        folder by one catalog update, and a part without rows becomes empty.  The
        other parts keep their files, and the old files of the replaced ones stay too.
        """
        self.restore_parts(name, by, df)
        version = os.path.join(self.path(name), new_version())
        write_in_folders(df, version, by, compression="zstd", **{"parquet.block.size": ROW_GROUP_BYTES})
        self._point_parts(name, by, {part: make_folder(self.spark, f"{version}/{by}={part}") for part in parts})
        if comment:
            self.spark.sql(f"COMMENT ON TABLE {self.qualified(name)} IS '{comment.replace(chr(39), chr(39) * 2)}'")

    def restore_parts(self, name: str, by: str, like: DataFrame) -> None:
        """Make the catalog entry of a table in parts if there is none, over the newest files of each part."""
        q = self.qualified(table_name_ok(name))
        if self.spark.catalog.tableExists(q):
            return
        columns = ", ".join(f"`{c}` {kind}" for c, kind in like.dtypes if c != by)
        root = make_folder(self.spark, os.path.join(self.path(name), "parts"))
        self.spark.sql(f"CREATE TABLE {q} ({columns}, `{by}` string) USING parquet PARTITIONED BY (`{by}`) LOCATION '{root}'")
        self._point_parts(name, by, self.part_folders(name, by))

    def versions(self, name: str) -> list[str]:
        """The finished versions of a table, oldest first."""
        done = []
        for version in list_versions(self.spark, self.path(name)):
            fs, mark = _fs(self.spark, os.path.join(self.path(name), version, "_SUCCESS"))
            if fs.exists(mark):
                done.append(version)
        return done

    def part_folders(self, name: str, by: str, until: str | None = None) -> dict[str, str]:
        """The folder of each part of a table, as of the version ``until`` (the newest without it)."""
        found = {}
        for version in self.versions(name):
            if until is None or version <= until:
                fs, folder = _fs(self.spark, os.path.join(self.path(name), version))
                names = [status.getPath().getName() for status in fs.listStatus(folder)]
                found |= {n.partition("=")[2]: f"{folder.toString()}/{n}" for n in names if n.startswith(f"{by}=")}
        return found

    def _point_parts(self, name: str, by: str, folders: dict[str, str]) -> None:
        q = self.qualified(name)
        for part, folder in folders.items():
            self.spark.sql(f"ALTER TABLE {q} ADD IF NOT EXISTS PARTITION (`{by}` = '{part}') LOCATION '{folder}'")
            self.spark.sql(f"ALTER TABLE {q} PARTITION (`{by}` = '{part}') SET LOCATION '{folder}'")
        self.spark.sql(f"REFRESH TABLE {q}")

    def parts(self, name: str) -> set[str]:
        """The values that a table in parts has a folder for."""
        return {row[0].partition("=")[2] for row in self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect()}

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """Current version of ``name``."""
        return self.spark.read.table(self.qualified(name))


class EmptyPublishError(RuntimeError):
    """Raised when a publish would replace a file with no rows."""


def publish_in_place(df: DataFrame, target: str) -> str:
    """Replace the JSON Lines at the path ``target`` by the rows of ``df``, unless there are none.

    The rows are written beside it and read back first.  The old file then moves to a
    version folder beside the target, and the new one to the target; should that fail,
    the old one moves back.  Readers always take the one path.
    """
    spark, beside = df.sparkSession, f"{target.rstrip('/')}-versions"
    staged = publish_checked(df, os.path.join(beside, "new"))
    fs, path = _fs(spark, target)
    old = os.path.join(beside, "old", new_version())
    if fs.exists(path):
        promote(spark, target, old)
    try:
        return promote(spark, staged, target)
    except Exception:
        if fs.exists(_fs(spark, old)[1]):
            promote(spark, old, target)
        raise


def publish_checked(df: DataFrame, root: str, fmt: str = "json") -> str:
    """Stage ``df`` as JSON Lines, read it back, refuse an empty result, then promote.

    The staged folder is renamed to a new version under ``root``; readers
    take the latest version, so the previously published file stays valid
    until the new one is complete.
    """
    spark = df.sparkSession
    version = new_version()
    staging = os.path.join(root, "_staging", version)
    df.coalesce(1).write.mode("errorifexists").format(fmt).save(staging)
    if spark.read.format(fmt).load(staging).isEmpty():
        raise EmptyPublishError(f"refusing to publish an empty result from {staging}")
    return promote(spark, staging, os.path.join(root, version))
