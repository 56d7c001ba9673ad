"""User-supplied per-frame functions and actions, for batch and streaming frames."""

from __future__ import annotations

from typing import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framesight.operators.image import frame_arrays

_OUT = T.StructType([T.StructField("rows", T.IntegerType()), T.StructField("cols", T.IntegerType()),
                     T.StructField("pixels", T.BinaryType())])
_OUT_PA = pa.struct([("rows", pa.int32()), ("cols", pa.int32()), ("pixels", pa.binary())])


def map_frames(frames: DataFrame, fn: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Replace each frame's pixels by ``fn(image)``.

    ``image`` is a (rows, cols) or (rows, cols, channels) uint8 array in B, G, R(, A)
    order; ``fn`` returns an array with the same channel count (its size may
    change).  Runs in Arrow batches on executors; works on streams as well.
    """
    @F.arrow_udf(_OUT)
    def apply(pixels: pa.Array, rows: pa.Array, cols: pa.Array, types: pa.Array) -> pa.Array:
        out = []
        for im in frame_arrays(pixels, rows, cols, types):
            if im is None:
                out.append(None)
                continue
            res = np.asarray(fn(im), dtype=np.uint8)
            out.append(dict(rows=int(res.shape[0]), cols=int(res.shape[1]),
                            pixels=np.ascontiguousarray(res).tobytes()))
        return pa.array(out, type=_OUT_PA)

    m = frames.withColumn("_m", apply(F.col("pixels"), F.col("rows"), F.col("cols"), F.col("type")))
    return (m.withColumn("rows", F.col("_m.rows")).withColumn("cols", F.col("_m.cols"))
            .withColumn("pixels", F.col("_m.pixels")).drop("_m"))


def for_each_frame(frames: DataFrame, action: Callable, batch_id: int | None = None) -> None:
    """Run ``action(rows, part)`` once per partition of decoded frames.

    ``rows`` iterates the partition's frames.  ``part`` is a text that names the partition and, on
    streams, its micro-batch.  An action should be idempotent per part: a retried task or batch calls
    it again with the same rows.
    """
    batch = "" if batch_id is None else f"{batch_id:09d}-"

    def run(it):
        action(it, f"{batch}{TaskContext.get().partitionId():05d}")

    frames.foreachPartition(run)


def for_each_frame_stream(frames: DataFrame, action: Callable, checkpoint: str, trigger=None):
    """Streaming variant: the action runs for every micro-batch's frames."""
    w = frames.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: for_each_frame(batch, action, batch_id))
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
