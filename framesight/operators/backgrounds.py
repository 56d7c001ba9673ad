"""What a camera usually sees: the median picture of many frames."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framesight.operators.image import gray_abs_diff_sum, gray_bytes

# Frames are cut into about STRIPS strips of consecutive pixels, so that a busy camera's frames are
# shared by as many tasks; a strip has 256 counters for each of at most LONGEST pixels.
STRIPS, SHORTEST, LONGEST = 32, 256, 16_384
_STACKED = 256


class _Median:
    """Lower median per pixel; few values are stacked, more are counted by level."""

    def __init__(self):
        self.n, self.stack, self.counts = 0, [], None

    def add(self, values: np.ndarray) -> None:
        self.n += len(values)
        self.stack.append(values)
        if sum(map(len, self.stack)) > _STACKED:
            self._count()

    def _count(self) -> None:
        values = np.concatenate(self.stack)
        if self.counts is None:
            self.counts = np.zeros(256 * values.shape[1], np.int64)
        at = np.arange(0, len(self.counts), 256)
        for row in values:
            self.counts[at + row] += 1
        self.stack = []

    def result(self) -> bytes:
        middle = (self.n - 1) // 2
        if self.counts is None:
            return np.partition(np.concatenate(self.stack), middle, 0)[middle].tobytes()
        if self.stack:
            self._count()
        return (self.counts.reshape(-1, 256).cumsum(1) > middle).argmax(1).astype(np.uint8).tobytes()


def median_pictures(frames: DataFrame, by: list[str]) -> DataFrame:
    """Columns ``by``, rows, cols, n_frames and background for every group of frames of one size.

    ``background`` holds each pixel's lower median gray level over the group.  Only strips of gray
    pixels are shuffled, and a task holds one strip's counters, however many frames there are.
    """
    group = [*dict.fromkeys([*by, "rows", "cols"])]
    size = F.col("rows").cast("bigint") * F.col("cols")
    length = F.greatest(F.lit(SHORTEST), F.least(F.lit(LONGEST), F.ceil(size / STRIPS))).cast("int")
    gray = frames.select(*group, length.alias("length"), gray_bytes(*[F.col(c) for c in ("pixels", "rows", "cols", "type")]).alias("gray"))
    cut = F.transform(F.sequence(F.lit(0), F.floor((F.octet_length("gray") - 1) / F.col("length")).cast("int")),
                      lambda k: F.substring(F.col("gray"), k * F.col("length") + 1, F.col("length")))
    strips = gray.select(*group, F.posexplode(cut).alias("strip", "values"))
    key = [*group, "strip"]

    def medians(batches):
        now, median, done = None, None, []

        def close():
            done.append((*now, median.n, median.result()))

        for batch in batches:
            names = list(zip(*(batch.column(c).to_pylist() for c in key)))
            values = batch.column("values")
            starts = [k for k in range(len(names)) if k == 0 or names[k] != names[k - 1]] + [len(names)]
            for start, end in zip(starts[:-1], starts[1:]):
                if names[start] != now:
                    if median:
                        close()
                    now, median = names[start], _Median()
                median.add(np.frombuffer(b"".join(values.slice(start, end - start).to_pylist()), np.uint8).reshape(end - start, -1))
            yield record(done)
            done.clear()
        if median:
            close()
            yield record(done)

    fields = {f.name: f.dataType for f in strips.schema.fields}
    schema = ", ".join(f"`{c}` {fields[c].simpleString()}" for c in key) + ", n_frames bigint, median binary"

    def record(rows):
        from pyspark.sql.pandas.types import to_arrow_type
        types = [*(to_arrow_type(fields[c]) for c in key), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], [*key, "n_frames", "median"])

    # Latin-1 gives every byte a character, so that strips can be joined as text.
    parts = F.transform(F.array_sort(F.collect_list(F.struct("strip", "median"))), lambda s: F.decode(s["median"], "ISO-8859-1"))
    return (strips.repartition(*key).sortWithinPartitions(*key).mapInArrow(medians, schema)
            .groupBy(*group).agg(F.first("n_frames").alias("n_frames"), F.encode(F.array_join(parts, ""), "ISO-8859-1").alias("background")))


def view_changes(frames: DataFrame) -> DataFrame:
    """Each camera's background of every UTC day and size, and how far it is from the one before.

    Columns: camera_id, day, rows, cols, n_frames, background, previous_day (the latest earlier day with a
    background of that size) and change, the mean difference of their gray levels.
    """
    days = median_pictures(frames.filter("camera_id is not null").withColumn("day", F.to_date("frame_ts")), ["camera_id", "day"])
    before = F.lag(F.struct("day", "background")).over(Window.partitionBy("camera_id", "rows", "cols").orderBy("day"))
    size, gray = [F.col("rows"), F.col("cols")], F.lit(0)
    return (days.withColumn("before", before)
            .withColumn("apart", gray_abs_diff_sum(F.col("background"), *size, gray, F.col("before.background"), *size, gray))
            .select("camera_id", "day", "rows", "cols", "n_frames", "background", F.col("before.day").alias("previous_day"),
                    (F.col("apart") / (F.col("rows").cast("bigint") * F.col("cols"))).alias("change")))
