"""An append-only Parquet dataset of segments, one per stream batch, partitioned by a key.

Each micro-batch appends one segment, laid out as ``segment=S/<key>=K``. A segment
counts once its commit marker (named after the batch id and the attempt) exists;
the marker lists the key folders the segment holds, so readers open exactly the
(segment, key) folders they need and never list the whole store, whose size grows
with every batch. A replayed batch reuses a committed segment of its id; if two
attempts of one batch both committed, the first by name is the one that counts,
for every reader, so a replay neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.catalog import list_dirs, list_names, new_version, read_marker, write_marker
from tillroll.sources.daystore import key_text

SEGMENT_COL = "segment"


class SegmentStore:
    def __init__(self, spark: SparkSession, root: str, key_col: str, key_type: str = "date"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key_col = key_col
        self.key_type = key_type
        self._key_dirs: dict[str, list[str]] = {}

    def _marker(self, segment: str) -> str:
        return f"{self.root}/_segments/{segment}"

    def _committed(self) -> dict[str, str]:
        """Committed segment per batch id: of several committed attempts, the first by name."""
        chosen: dict[str, str] = {}
        for name in sorted(list_names(self.spark, f"{self.root}/_segments")):
            batch = name.split("_", 1)[0]
            chosen.setdefault(batch, name)
        return chosen

    def segment_of(self, batch_id: int) -> str | None:
        return self._committed().get(f"{batch_id:012d}")

    def committed(self, batch_id: int) -> bool:
        return self.segment_of(batch_id) is not None

    def append(self, df: DataFrame, batch_id: int, gather: bool = True) -> str:
        """Append ``df`` as the segment of ``batch_id`` unless that batch already committed.

        Rows that lie together by key already need no ``gather``, which moves them all.
        """
        existing = self.segment_of(batch_id)
        if existing is not None:
            return existing
        segment = f"{batch_id:012d}_{new_version()}"
        # One file per key and segment rather than one per task and key; adaptive
        # execution still splits a key too large for one task.
        rows = df.hint("rebalance", self.key_col) if gather else df
        rows.write.mode("append").parquet(
            f"{self.root}/{SEGMENT_COL}={segment}", partitionBy=self.key_col
        )
        key_dirs = list_dirs(self.spark, f"{self.root}/{SEGMENT_COL}={segment}")
        write_marker(self.spark, self._marker(segment), "\n".join(d for d in key_dirs if "=" in d))
        return self.segment_of(batch_id) or segment

    def segments(self) -> list[str]:
        return sorted(self._committed().values())

    def key_dirs(self, segment: str) -> list[str]:
        """The key folders of a committed segment, from its marker (read once, never changes)."""
        if segment not in self._key_dirs:
            text = read_marker(self.spark, self._marker(segment))
            if text is None:
                raise LookupError(f"segment {segment} of {self.root} is not committed")
            self._key_dirs[segment] = [line for line in text.splitlines() if line]
        return self._key_dirs[segment]

    def read(
        self, keys: list | None = None, segments: list[str] | None = None, schema: str | None = None
    ) -> DataFrame:
        """Rows of committed segments (or of the given ones), optionally of some keys only.

        ``schema`` (without the key column's partition folder type) gives the
        empty result when no folder matches.
        """
        chosen = self.segments() if segments is None else segments
        wanted = None if keys is None else {f"{self.key_col}={key_text(k)}" for k in keys}
        paths = [
            f"{self.root}/{SEGMENT_COL}={segment}/{key_dir}"
            for segment in chosen
            for key_dir in self.key_dirs(segment)
            if wanted is None or key_dir in wanted
        ]
        if not paths:
            if schema is None:
                raise LookupError(f"no committed rows under {self.root} for the requested keys")
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.option("basePath", self.root).parquet(*paths).drop(SEGMENT_COL)
        return df.withColumn(self.key_col, F.col(self.key_col).cast(self.key_type))
