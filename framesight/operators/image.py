"""Per-frame image operators: grayscale, equalization, histograms, brightness,
the image-row column and frame differencing.

Pixels cross to Python once per operator call, in Arrow batches, and NumPy
works on one frame at a time; everything around them stays in the JVM.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framesight.functions import pixels as P


def frame_arrays(pixels: pa.Array, rows: pa.Array, cols: pa.Array, types: pa.Array):
    """Each frame as a read-only view of the batch's own memory, None where it can't be read."""
    for px, r, c, t in zip(pixels, rows.to_pylist(), cols.to_pylist(), types.to_pylist()):
        if not px.is_valid or r is None or c is None or t not in P.CHANNELS:
            yield None
        else:
            yield P.as_image(px.as_buffer(), r, c, t)


@F.arrow_udf(T.BinaryType())
def gray_bytes(pixels: pa.Array, rows: pa.Array, cols: pa.Array, types: pa.Array) -> pa.Array:
    """Row-major 8-bit gray bytes of a frame."""
    return pa.array([None if im is None else P.to_gray(im).tobytes()
                     for im in frame_arrays(pixels, rows, cols, types)], type=pa.binary())


@F.arrow_udf(T.BinaryType())
def equalized_bytes(pixels: pa.Array, rows: pa.Array, cols: pa.Array, types: pa.Array) -> pa.Array:
    """Row-major bytes of the equalized gray frame."""
    return pa.array([None if im is None else P.equalize(P.to_gray(im)).tobytes()
                     for im in frame_arrays(pixels, rows, cols, types)], type=pa.binary())


@F.arrow_udf(T.ArrayType(T.LongType()))
def gray_histogram(pixels: pa.Array, rows: pa.Array, cols: pa.Array, types: pa.Array) -> pa.Array:
    """256 counts of gray levels of a frame."""
    return pa.array([None if im is None else P.histogram(P.to_gray(im)).tolist()
                     for im in frame_arrays(pixels, rows, cols, types)], type=pa.list_(pa.int64()))


@F.arrow_udf(T.LongType())
def gray_sum(pixels: pa.Array, rows: pa.Array, cols: pa.Array, types: pa.Array) -> pa.Array:
    """Sum of the gray levels of a frame (mean brightness = sum / pixels)."""
    return pa.array([None if im is None else int(P.to_gray(im).sum(dtype=np.int64))
                     for im in frame_arrays(pixels, rows, cols, types)], type=pa.int64())


@F.arrow_udf(T.LongType())
def gray_abs_diff_sum(pixels: pa.Array, rows: pa.Array, cols: pa.Array, types: pa.Array,
                      prev_pixels: pa.Array, prev_rows: pa.Array, prev_cols: pa.Array,
                      prev_types: pa.Array) -> pa.Array:
    """Σ|gray − previous gray| when both frames have the same size, else NULL."""
    out = []
    for a, b in zip(frame_arrays(pixels, rows, cols, types),
                    frame_arrays(prev_pixels, prev_rows, prev_cols, prev_types)):
        if a is None or b is None or a.shape[:2] != b.shape[:2]:
            out.append(None)
        else:
            d = np.abs(P.to_gray(a).astype(np.int32) - P.to_gray(b).astype(np.int32))
            out.append(int(d.sum(dtype=np.int64)))
    return pa.array(out, type=pa.int64())


@F.arrow_udf(T.BinaryType())
def drop_alpha(pixels: pa.Array, rows: pa.Array, cols: pa.Array, types: pa.Array) -> pa.Array:
    """BGR bytes of a BGRA frame (other frames unchanged)."""
    out = []
    for im in frame_arrays(pixels, rows, cols, types):
        if im is None:
            out.append(None)
        elif im.ndim == 3 and im.shape[2] == 4:
            out.append(np.ascontiguousarray(im[..., :3]).tobytes())
        else:
            out.append(im.tobytes())
    return pa.array(out, type=pa.binary())


def _args(df_cols=("pixels", "rows", "cols", "type")) -> list[Column]:
    return [F.col(c) for c in df_cols]


def with_gray(frames: DataFrame, name: str = "gray") -> DataFrame:
    return frames.withColumn(name, gray_bytes(*_args()))


def with_equalized(frames: DataFrame, name: str = "equalized") -> DataFrame:
    return frames.withColumn(name, equalized_bytes(*_args()))


def grayscale(frames: DataFrame) -> DataFrame:
    """partition, offset, rows, cols, gray."""
    return frames.select("partition", "offset", "rows", "cols",
                         gray_bytes(*_args()).alias("gray"))


def equalize(frames: DataFrame) -> DataFrame:
    """partition, offset, rows, cols, equalized."""
    return frames.select("partition", "offset", "rows", "cols",
                         equalized_bytes(*_args()).alias("equalized"))


def level_counts(frames: DataFrame) -> DataFrame:
    """One row per frame and gray level present: partition, offset, level, n."""
    h = frames.select("partition", "offset", gray_histogram(*_args()).alias("h"))
    return (h.select("partition", "offset", F.posexplode("h").alias("level", "n"))
            .filter(F.col("n") > 0)
            .select("partition", "offset", F.col("level").cast("int"), "n"))


def with_brightness(frames: DataFrame, name: str = "brightness") -> DataFrame:
    """Mean gray level of each frame, as DOUBLE."""
    return frames.withColumn(
        name, gray_sum(*_args()) / (F.col("rows").cast("bigint") * F.col("cols")))


def image_column(frames: DataFrame) -> DataFrame:
    """Spark's image-row struct: gray for one channel, otherwise BGR."""
    bgra = F.col("type") == 24
    img = F.struct(
        F.format_string("frames/%d/%d", "partition", "offset").alias("origin"),
        F.col("rows").alias("height"), F.col("cols").alias("width"),
        F.when(F.col("type") == 0, 1).otherwise(3).alias("nChannels"),
        F.when(F.col("type") == 0, 0).otherwise(16).alias("mode"),
        F.when(bgra, drop_alpha(*_args())).otherwise(F.col("pixels")).alias("data"),
    )
    return frames.select("partition", "offset", img.alias("image"))
