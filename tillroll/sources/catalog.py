"""Tables and views of a run, kept in a shared warehouse folder.

A table is *replaced* by writing a new version folder and pointing the catalog
entry at it: readers never see a half-written table, a job may read the previous
version of the table it is replacing, and nothing that an earlier run wrote is
deleted. The newest version folder holding Spark's ``_SUCCESS`` marker is the
current one, so a new session (or a restart after a stop) finds it again.

The warehouse folder defaults to a subfolder of the session's
``spark.checkpoint.dir``, the shared folder the cluster names for lineage cuts.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_DATABASE = "tillroll"
PART_OF = "_PART_OF"  # marker of a version written together with others: its folder, then its columns


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        found = spark.sparkContext.getCheckpointDir()
        root = found if found else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for checkpoints and tables"
        )
    return root.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def glob_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the folders matching a glob pattern, in one listing call."""
    fs, hpath = _fs(spark, pattern)
    found = fs.globStatus(hpath)
    if found is None:
        return []
    return sorted(str(st.getPath().toUri().getPath()) for st in found if st.isDirectory())


def list_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the entries (files or folders) directly under ``path``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return set()
    return {st.getPath().getName() for st in fs.listStatus(hpath)}


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (created new, never overwriting)."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def new_version() -> str:
    return f"v{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"


class Warehouse:
    """A folder of versioned Parquet tables registered in a catalog database.

    Unless named, the database belongs to the folder, so two warehouses in one session
    never read each other's tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, database: str | None = None):
        self.spark = spark
        self.root = (root or f"{checkpoint_root(spark)}/tillroll_warehouse").rstrip("/")
        self.database = database or f"{DEFAULT_DATABASE}_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_catalog'")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_version(self, name: str) -> str | None:
        for version in reversed(list_dirs(self.spark, self.table_dir(name))):
            if path_exists(self.spark, f"{self.table_dir(name)}/{version}/_SUCCESS"):
                return version
        return None

    def _location(self, name: str, version: str) -> tuple[str, list[str] | None]:
        """Folder holding a version's files, which may be part of a shared write, and its columns."""
        folder = f"{self.table_dir(name)}/{version}"
        part = read_marker(self.spark, f"{folder}/{PART_OF}")
        if part is None:
            return folder, None
        location, *columns = part.splitlines()
        return location, columns or None

    def _register(self, name: str, location: str, columns: list[str] | None = None, partitioned: bool = False) -> None:
        """Point the catalog entry at ``location``; an entry of the same columns never vanishes."""
        table = self.qualified(name)
        new = self.spark.read.parquet(location)
        if columns:
            new = new.select(*columns)
        if not partitioned and self.spark.catalog.tableExists(f"{self.database}.{name}"):
            known = self.spark.table(table)
            if known.schema == new.schema and "PARTITIONED" not in self.spark.sql(f"SHOW CREATE TABLE {table}").first()[0]:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
                self.spark.catalog.refreshTable(table)
                return
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new.schema)
        self.spark.sql(f"CREATE TABLE {table} {f'({shape})' if columns else ''} USING parquet LOCATION '{location}'")

    def replace_table(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Materialise ``df`` as the new version of table ``name`` and return a scan of it."""
        location = f"{self.table_dir(name)}/{new_version()}"
        writer = df.write.format("parquet")
        if partition_by:
            # One file per partition value rather than one per task and value;
            # adaptive execution splits a value too large for one task.
            writer = df.hint("rebalance", *partition_by).write.format("parquet").partitionBy(*partition_by)
        writer.save(location)
        self._register(name, location, partitioned=bool(partition_by))
        if partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(name)}")
        return self.spark.table(self.qualified(name))

    def replace_tables_by(
        self, df: DataFrame, column: str, names: dict[str, str], columns: dict[str, list[str]] | None = None
    ) -> dict[str, DataFrame]:
        """Write ``df`` once, split by the values of ``column``, as one table per value.

        ``names`` maps each value to its table name; every table is a new version
        whose folder is that value's partition of the single write. ``columns`` names
        the columns that a value's table has, all when it is left out.
        """
        location = f"{self.table_dir('_split')}/{new_version()}"
        # With a file open per value, tasks need not hold and sort their rows first.
        writers = "spark.sql.maxConcurrentOutputFileWriters"
        before = self.spark.conf.get(writers)
        self.spark.conf.set(writers, len(names))
        try:
            df.write.format("parquet").partitionBy(column).save(location)
        finally:
            self.spark.conf.set(writers, before)
        out = {}
        for value, name in names.items():
            part = f"{location}/{column}={value}"
            if not path_exists(self.spark, part):
                empty = self.spark.createDataFrame([], df.drop(column).schema)
                empty.write.format("parquet").save(part)
            version = f"{self.table_dir(name)}/{new_version()}"
            kept = (columns or {}).get(value)
            write_marker(self.spark, f"{version}/{PART_OF}", "\n".join([part, *(kept or [])]))
            write_marker(self.spark, f"{version}/_SUCCESS", "")
            self._register(name, part, kept)
            out[value] = self.spark.table(self.qualified(name))
        return out

    def table(self, name: str) -> DataFrame:
        """The current version of a table, registering it if this session has not yet."""
        if not self.spark.catalog.tableExists(f"{self.database}.{name}"):
            version = self.current_version(name)
            if version is None:
                raise LookupError(f"table {name} has no committed version under {self.root}")
            self._register(name, *self._location(name, version))
        return self.spark.table(self.qualified(name))

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}") or self.current_version(name) is not None

    def publish_view(self, name: str, select_sql: str) -> DataFrame:
        """Name a query over warehouse tables; reading it later follows table reloads.

        The view stores its SQL text, which is resolved against the catalog each
        time the view is read, so it always sees the current version of its tables.
        """
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {select_sql}")
        return self.spark.table(self.qualified(name))
