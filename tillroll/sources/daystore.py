"""Append-only Parquet datasets partitioned by a key, where a key's rows can be replaced.

Rows are written under ``<key>=K/version=V``. Writing key K again adds a new
version of K; readers take the newest *completed* version of each key, so a
rewrite replaces the key's rows while other keys and every earlier version stay
untouched. Nothing is deleted. A version completes when its marker file exists,
which is written after Spark commits the data, so a job that stops half way
leaves nothing visible and a rerun simply writes a fresh version.

Choosing the current versions uses the folder listing only, so reading scans
exactly the current files with no shuffle. ``DayPartitionedStore`` is the common
case of a date key (landing day, invoice date).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.catalog import glob_dirs, list_dirs, list_names, new_version, write_marker

VERSION_COL = "version"


def key_text(value) -> str:
    """A key value as it appears in a partition folder name."""
    return value.isoformat() if isinstance(value, (dt.date, dt.datetime)) else str(value)


class KeyedVersionStore:
    def __init__(self, spark: SparkSession, root: str, key_col: str, key_type: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key_col = key_col
        self.key_type = key_type

    def _marker(self, version: str) -> str:
        return f"{self.root}/_versions/{version}"

    def write_keys(self, df: DataFrame, tag: str | None = None) -> str:
        """Add a new version of every key present in ``df`` (which holds the key column).

        ``tag`` (such as a zero-padded batch id) prefixes the version name, so that
        readers can ask for the state as it was before a given tag.
        """
        version = f"{tag}_{new_version()}" if tag else new_version()
        # Rebalancing on the key gives each key one file per write (not one per
        # task and key); adaptive execution still splits a key too large for one task.
        out = df.hint("rebalance", self.key_col).withColumn(VERSION_COL, F.lit(version))
        out.write.mode("append").partitionBy(self.key_col, VERSION_COL).parquet(self.root)
        write_marker(self.spark, self._marker(version), version)
        return version

    def versions(self) -> list[str]:
        """Names of all completed versions, oldest first."""
        return sorted(list_names(self.spark, f"{self.root}/_versions"))

    def _version_dirs(self, keys: list | None) -> list[tuple[str, str]]:
        """(key folder, version folder) pairs: of every key from one glob, or of the
        given keys from one listing each, so a reader of a few keys never lists the
        whole store."""
        if keys is None:
            pattern = f"{self.root}/{self.key_col}=*/{VERSION_COL}=*"
            return [tuple(p.rstrip("/").split("/")[-2:]) for p in glob_dirs(self.spark, pattern)]
        pairs = []
        for key_dir in sorted({f"{self.key_col}={key_text(k)}" for k in keys}):
            pairs.extend((key_dir, v) for v in list_dirs(self.spark, f"{self.root}/{key_dir}"))
        return pairs

    def current(self, before: str | None = None, keys: list | None = None) -> dict[str, str]:
        """Newest completed version folder per key folder (of versions named below
        ``before`` when given; of the given keys only when given)."""
        done = list_names(self.spark, f"{self.root}/_versions")
        found: dict[str, str] = {}
        for key_dir, version_dir in self._version_dirs(keys):
            if not version_dir.startswith(f"{VERSION_COL}="):
                continue
            version = version_dir.split("=", 1)[1]
            if version not in done or (before is not None and version >= before):
                continue
            if version_dir > found.get(key_dir, ""):
                found[key_dir] = version_dir
        return found

    def read(self, keys: list | None = None, schema: str | None = None, before: str | None = None) -> DataFrame:
        """Current rows (optionally of some keys only, or as before a tag), without versions."""
        paths = [f"{self.root}/{k}/{v}" for k, v in sorted(self.current(before, keys).items())]
        if not paths:
            if schema is None:
                raise LookupError(f"no completed data under {self.root}")
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.option("basePath", self.root).parquet(*paths).drop(VERSION_COL)
        return df.withColumn(self.key_col, F.col(self.key_col).cast(self.key_type))


class DayPartitionedStore(KeyedVersionStore):
    def __init__(self, spark: SparkSession, root: str, day_col: str = "ingestion_dt"):
        super().__init__(spark, root, day_col, "date")
        self.day_col = day_col

    def write_days(self, df: DataFrame) -> str:
        return self.write_keys(df)

    def days(self) -> list[dt.date]:
        return sorted(dt.date.fromisoformat(d.split("=", 1)[1]) for d in self.current())
