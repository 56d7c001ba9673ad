"""A keyed table that a stream keeps current, and that stays fast to read.

Every micro-batch adds the new state of the keys it changed.  ``merge`` folds this history into one
row per key.  The merged table counts from the moment its marker appears, which is one small file, so
readers see either the old table and its history or the new one, and both hold the same rows.  A
merge that is cut short leaves files without a marker, which nobody reads.

Layout: ``changes/batch_id=N`` with each batch's rows, ``merged/<name>`` with merged tables, and
``versions/<N>``, the marker that names the table merged up to batch N.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framesight.storage import storage_of, write_file
from framesight.streaming.sinks import BATCH_COL, write_batch


class LiveTable:
    """The table at ``path`` with one row per ``key``; ``schema`` is DDL text without the batch."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: str):
        self.spark, self.path, self.key, self.schema = spark, path, key, schema
        self.made: list[str] = []  # folders of this run; others are never removed
        self.superseded: list[str] = []
        for folder in ("changes", "versions"):
            storage, inner = storage_of(f"{path}/{folder}")
            storage.create_dir(inner, recursive=True)

    def version(self) -> tuple[int, str | None]:
        """The last batch that the current merged table holds, and its folder; (-1, None) before the first merge."""
        storage, inner = storage_of(f"{self.path}/versions")
        names = [f.base_name for f in storage.get_file_info(fs.FileSelector(inner)) if f.base_name.isdigit()]
        if not names:
            return -1, None
        with storage.open_input_stream(f"{inner}/{max(names)}") as f:
            return int(max(names)), f.read().decode()

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's new rows; a batch that runs again replaces its earlier attempt."""
        write_batch(rows, f"{self.path}/changes", batch_id)
        self.made.append(f"{self.path}/changes/{BATCH_COL}={batch_id}")

    def _states(self, before: int | None = None) -> DataFrame:
        """The merged table and all later changes, with the batch of each row."""
        upto, folder = self.version()
        changes = self.spark.read.schema(f"{self.schema}, {BATCH_COL} BIGINT").parquet(f"{self.path}/changes").filter(F.col(BATCH_COL) > upto)
        if before is not None:
            changes = changes.filter(F.col(BATCH_COL) < before)
        if folder:
            merged = self.spark.read.schema(self.schema).parquet(folder)
            changes = changes.unionByName(merged.withColumn(BATCH_COL, F.lit(upto).cast("bigint")))
        return changes

    def read(self, before: int | None = None) -> DataFrame:
        """Each key's newest row, optionally as it was before a batch that isn't merged yet."""
        states = self._states(before)
        row = F.struct(*[c for c in states.columns if c != BATCH_COL])
        return states.groupBy(*self.key).agg(F.max_by(row, BATCH_COL).alias("_row")).select("_row.*")

    def merge(self) -> None:
        """Fold all changes so far into a new merged table and switch readers to it.

        What an earlier merge superseded is removed first, as far as this object wrote it; a reader
        that started before that merge has had until now to finish.
        """
        self.clean()
        upto, folder = self.version()
        last = self._states().agg(F.max(BATCH_COL)).first()[0]
        if last is None or last <= upto:
            return
        new = f"{self.path}/merged/{last:012d}-{uuid.uuid4().hex[:12]}"
        self.read(before=last + 1).write.parquet(new)
        self.made.append(new)
        write_file(f"{self.path}/versions/{last:012d}", new.encode())
        batches = {f"{self.path}/changes/{BATCH_COL}={n}" for n in range(upto + 1, last + 1)}
        self.superseded = [p for p in self.made if p in batches or p == folder]

    def clean(self) -> None:
        """Remove the history that the last merge superseded and that this object wrote itself."""
        for old in dict.fromkeys(self.superseded):
            storage, inner = storage_of(old)
            if storage.get_file_info(inner).type == fs.FileType.Directory:
                storage.delete_dir(inner)
        self.made = [p for p in self.made if p not in self.superseded]
        self.superseded = []
