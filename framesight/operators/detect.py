"""Face detection on frames: candidates, grouping, faces, counts and derived outputs.

The model is a small cascade broadcast to executors.  Grayscale, equalization,
the multi-scale search and grouping run in one Arrow UDF per frame, so pixels
cross to Python once; everything after that (exploding faces, counting,
joining) is built-in Spark.  The UDFs are marked non-deterministic so a filter
on their result does not run the search twice; filter frames before detecting.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framesight import schemas
from framesight.functions import cascade as C
from framesight.functions import pixels as P
from framesight.operators.image import frame_arrays


@dataclass(frozen=True)
class DetectorSettings:
    """Search and grouping parameters (scale step, grouping strictness, box limits)."""
    scale_factor: float = 1.1
    min_neighbors: int = 2
    min_size: tuple = (30, 30)
    max_size: tuple | None = None

    def for_model(self, model: C.Cascade) -> "DetectorSettings":
        """The same settings with the minimum size raised to the model window."""
        return DetectorSettings(self.scale_factor, self.min_neighbors,
                                (max(self.min_size[0], model.win_w),
                                 max(self.min_size[1], model.win_h)), self.max_size)


DEFAULT = DetectorSettings()
SEARCHED_PIXELS = 1 << 22


def smallest_box(win_w: int, win_h: int, settings: DetectorSettings = DEFAULT) -> tuple[int, int]:
    """Width and height of the smallest window that the search tries."""
    for i in count():
        scale = settings.scale_factor ** i
        width, height = round(win_w * scale), round(win_h * scale)
        if width >= settings.min_size[0] and height >= settings.min_size[1]:
            return width, height

_FACE_PA = pa.struct([("x", pa.int32()), ("y", pa.int32()), ("width", pa.int32()),
                      ("height", pa.int32()), ("neighbors", pa.int32())])
_BOX_PA = pa.struct([("x", pa.int32()), ("y", pa.int32()), ("width", pa.int32()),
                     ("height", pa.int32())])


def _equalized(im):
    return P.equalize(P.to_gray(im))


def _searched(frames, models: list[C.Cascade], s: DetectorSettings):
    """Each frame with its candidate boxes for every model, or None twice; SEARCHED_PIXELS are searched at a time."""
    frames = iter(frames)
    while True:
        part, size = [], 0
        for im in frames:
            part.append(im)
            size += 0 if im is None else im.shape[0] * im.shape[1]
            if size >= SEARCHED_PIXELS:
                break
        if not part:
            return
        found = iter(C.scan_frames([_equalized(im) for im in part if im is not None], models, s.scale_factor, s.min_size, s.max_size))
        for im in part:
            yield im, None if im is None else next(found)


def _face_dicts(faces):
    return [dict(x=f[0], y=f[1], width=f[2], height=f[3], neighbors=f[4]) for f in faces]


def _broadcast(spark: SparkSession, value):
    return spark.sparkContext.broadcast(value)


def faces_udf(spark: SparkSession, model: C.Cascade, settings: DetectorSettings = DEFAULT):
    """UDF (pixels, rows, cols, type) → array of faces (x, y, width, height, neighbors)."""
    bc = _broadcast(spark, (model, settings))

    @F.arrow_udf(schemas.FACES)
    def detect(pixels: pa.Array, rows: pa.Array, cols: pa.Array, types: pa.Array) -> pa.Array:
        m, s = bc.value
        out = []
        for im, found in _searched(frame_arrays(pixels, rows, cols, types), [m], s):
            if im is None:
                out.append(None)
                continue
            out.append(_face_dicts(C.group(found[0], s.min_neighbors, im.shape[1], im.shape[0])))
        return pa.array(out, type=pa.list_(_FACE_PA))

    return detect.asNondeterministic()


_ANNOTATED = T.StructType([T.StructField("faces", schemas.FACES),
                           T.StructField("annotated", T.BinaryType())])
_ANNOTATED_PA = pa.struct([("faces", pa.list_(_FACE_PA)), ("annotated", pa.binary())])


def faces_and_annotation_udf(spark: SparkSession, model: C.Cascade,
                             settings: DetectorSettings = DEFAULT):
    """UDF (pixels, rows, cols, type) → struct(faces, annotated): detection and the
    drawn frame from one pass of the pixels through Python."""
    bc = _broadcast(spark, (model, settings))

    @F.arrow_udf(_ANNOTATED)
    def detect_and_draw(pixels: pa.Array, rows: pa.Array, cols: pa.Array,
                        types: pa.Array) -> pa.Array:
        m, s = bc.value
        out = []
        for im, found in _searched(frame_arrays(pixels, rows, cols, types), [m], s):
            if im is None:
                out.append(None)
                continue
            faces = C.group(found[0], s.min_neighbors, im.shape[1], im.shape[0])
            drawn = P.annotate(im, [f[:4] for f in faces]) if faces else im
            out.append(dict(faces=_face_dicts(faces), annotated=drawn.tobytes()))
        return pa.array(out, type=_ANNOTATED_PA)

    return detect_and_draw.asNondeterministic()


def with_faces_and_annotation(frames: DataFrame, spark: SparkSession, model: C.Cascade,
                              settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Add ``faces`` and ``annotated`` (the frame with faces drawn) in one pass."""
    r = frames.withColumn("_fa", faces_and_annotation_udf(spark, model, settings)(
        F.col("pixels"), F.col("rows"), F.col("cols"), F.col("type")))
    return (r.withColumn("faces", F.col("_fa.faces"))
            .withColumn("annotated", F.col("_fa.annotated")).drop("_fa"))


_REDACTED_PA = pa.struct([("face_count", pa.int32()), ("redacted", pa.binary()), ("error", pa.string())])


def redaction_udf(spark: SparkSession, model: C.Cascade, settings: DetectorSettings = DEFAULT):
    """UDF (pixels, rows, cols, type) → struct(face_count, redacted, error).

    ``redacted`` is the frame with every face blackened.  A frame whose search fails has an error and
    no pixels, and doesn't stop the job.
    """
    bc = _broadcast(spark, (model, settings))

    def redact(im):
        m, s = bc.value
        found = C.group(C.scan(_equalized(im), m, s.scale_factor, s.min_size, s.max_size), s.min_neighbors, im.shape[1], im.shape[0])
        return dict(face_count=len(found), redacted=P.blacken(im, [f[:4] for f in found]).tobytes(), error=None)

    @F.arrow_udf("face_count int, redacted binary, error string")
    def checked(pixels: pa.Array, rows: pa.Array, cols: pa.Array, types: pa.Array) -> pa.Array:
        out = []
        for im in frame_arrays(pixels, rows, cols, types):
            try:
                out.append(None if im is None else redact(im))
            except Exception as e:  # whatever went wrong, this frame must not be released
                out.append(dict(face_count=None, redacted=None, error=f"{type(e).__name__}: {e}"))
        return pa.array(out, type=_REDACTED_PA)

    return checked.asNondeterministic()


def candidates_udf(spark: SparkSession, model: C.Cascade, settings: DetectorSettings = DEFAULT):
    """UDF (pixels, rows, cols, type) → every window passing all stages, before grouping."""
    bc = _broadcast(spark, (model, settings))

    @F.arrow_udf(schemas.BOXES)
    def candidates(pixels: pa.Array, rows: pa.Array, cols: pa.Array, types: pa.Array) -> pa.Array:
        m, s = bc.value
        out = []
        for im, found in _searched(frame_arrays(pixels, rows, cols, types), [m], s):
            out.append(None if im is None else [dict(x=a, y=b, width=w, height=h) for a, b, w, h in found[0].tolist()])
        return pa.array(out, type=pa.list_(_BOX_PA))

    return candidates.asNondeterministic()


def group_counts_udf(levels: list[int]):
    """UDF (candidates, rows, cols) → face count per grouping strictness level."""
    levels = [int(v) for v in levels]
    t = pa.struct([("min_neighbors", pa.int32()), ("face_count", pa.int32())])
    rt = T.ArrayType(T.StructType([T.StructField("min_neighbors", T.IntegerType()),
                                   T.StructField("face_count", T.IntegerType())]))

    @F.arrow_udf(rt)
    def counts(cands: pa.Array, rows: pa.Array, cols: pa.Array) -> pa.Array:
        out = []
        for cs, r, c in zip(cands.to_pylist(), rows.to_pylist(), cols.to_pylist()):
            if cs is None:
                out.append(None)
                continue
            arr = np.array([[b["x"], b["y"], b["width"], b["height"]] for b in cs],
                           dtype=np.int64).reshape(-1, 4)
            out.append([dict(min_neighbors=k, face_count=len(C.group(arr, k, c, r)))
                        for k in levels])
        return pa.array(out, type=pa.list_(t))

    return counts.asNondeterministic()


def model_counts_udf(spark: SparkSession, models: dict, settings: DetectorSettings = DEFAULT):
    """UDF (pixels, rows, cols, type) → face count for each model, from one decode per frame."""
    paths = sorted(models)
    bc = _broadcast(spark, ([(p, models[p]) for p in paths], settings))
    t = pa.struct([("path", pa.string()), ("face_count", pa.int32())])
    rt = T.ArrayType(T.StructType([T.StructField("path", T.StringType()),
                                   T.StructField("face_count", T.IntegerType())]))

    @F.arrow_udf(rt)
    def counts(pixels: pa.Array, rows: pa.Array, cols: pa.Array, types: pa.Array) -> pa.Array:
        ms, s = bc.value
        out = []
        # No box is smaller than its model's window, so one minimum size serves all models.
        for im, found in _searched(frame_arrays(pixels, rows, cols, types), [m for _, m in ms], s):
            if im is None:
                out.append(None)
                continue
            out.append([dict(path=p, face_count=len(C.group(c, s.min_neighbors, im.shape[1], im.shape[0])))
                        for (p, _), c in zip(ms, found)])
        return pa.array(out, type=pa.list_(t))

    return counts.asNondeterministic()


@F.arrow_udf(T.BinaryType())
def annotate_bytes(pixels: pa.Array, rows: pa.Array, cols: pa.Array, types: pa.Array,
                   faces: pa.Array) -> pa.Array:
    """Frame bytes with a magenta outline around every face; alpha kept."""
    out = []
    for im, fs in zip(frame_arrays(pixels, rows, cols, types), faces.to_pylist()):
        if im is None:
            out.append(None)
        elif not fs:
            out.append(im.tobytes())
        else:
            boxes = [(f["x"], f["y"], f["width"], f["height"]) for f in fs]
            out.append(P.annotate(im, boxes).tobytes())
    return pa.array(out, type=pa.binary())


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def crop_bytes(pixels: pa.Array, rows: pa.Array, cols: pa.Array, types: pa.Array,
               faces: pa.Array) -> pa.Array:
    """For each face, the bytes of the equalized gray frame inside its box."""
    out = []
    for im, fs in zip(frame_arrays(pixels, rows, cols, types), faces.to_pylist()):
        if im is None or fs is None:
            out.append(None)
        elif not fs:
            out.append([])
        else:
            eq = _equalized(im)
            out.append([P.crop(eq, f["x"], f["y"], f["width"], f["height"]) for f in fs])
    return pa.array(out, type=pa.list_(pa.binary()))


def _pix() -> list[Column]:
    return [F.col("pixels"), F.col("rows"), F.col("cols"), F.col("type")]


def with_faces(frames: DataFrame, spark: SparkSession, model: C.Cascade,
               settings: DetectorSettings = DEFAULT, name: str = "faces") -> DataFrame:
    """Add the array of faces found in each frame."""
    return frames.withColumn(name, faces_udf(spark, model, settings)(*_pix()))


def with_candidates(frames: DataFrame, spark: SparkSession, model: C.Cascade,
                    settings: DetectorSettings = DEFAULT, name: str = "candidates") -> DataFrame:
    return frames.withColumn(name, candidates_udf(spark, model, settings)(*_pix()))


def explode_faces(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per face with its 0-based index in (x, y, width, height) order."""
    keep = keep if keep is not None else ["camera_id", "partition", "offset", "frame_ts"]
    return (df.select(*keep, F.posexplode("faces").alias("face_idx", "f"))
            .select(*keep, F.col("face_idx").cast("int"),
                    "f.x", "f.y", "f.width", "f.height", "f.neighbors"))


def face_counts(df: DataFrame) -> DataFrame:
    """camera_id, partition, offset, frame_ts, face_count (0 when none)."""
    return df.select("camera_id", "partition", "offset", "frame_ts",
                     F.size("faces").cast("int").alias("face_count"))


def ellipses(faces: DataFrame) -> DataFrame:
    """Centre and half-axes of the ellipse drawn around each face box."""
    w = F.col("width").cast("decimal(12,1)")
    h = F.col("height").cast("decimal(12,1)")
    return faces.select(
        "partition", "offset", "face_idx",
        (F.col("x") + w / 2).cast("double").alias("center_x"),
        (F.col("y") + h / 2).cast("double").alias("center_y"),
        (w / 2).cast("double").alias("half_w"),
        (h / 2).cast("double").alias("half_h"),
    )


def annotate(df: DataFrame) -> DataFrame:
    """Frames with faces drawn: partition, offset, rows, cols, type, annotated."""
    return df.select("partition", "offset", "rows", "cols", "type",
                     annotate_bytes(*_pix(), F.col("faces")).alias("annotated"))


def crops(df: DataFrame) -> DataFrame:
    """One row per face with the equalized gray bytes inside its box."""
    c = df.select("camera_id", "partition", "offset", "faces",
                  crop_bytes(*_pix(), F.col("faces")).alias("crops"))
    return (c.select("camera_id", "partition", "offset",
                     F.posexplode(F.arrays_zip("faces", "crops")).alias("face_idx", "z"))
            .select("camera_id", "partition", "offset", F.col("face_idx").cast("int"),
                    F.col("z.faces.width").alias("width"), F.col("z.faces.height").alias("height"),
                    F.col("z.crops").alias("crop")))
