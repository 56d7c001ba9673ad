"""Shared building blocks of the named jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from framesight.functions import cascade as C
from framesight.operators import decode as D
from framesight.operators import detect as X
from framesight.session import ensure_utc, materialize
from framesight.sources import read_cascade_files, read_messages
from framesight.sources.models import load_cascade

DEFAULT_MODEL = "models/pattern20_v1.xml"


def checked(spark: SparkSession, root: str, reduce: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Every distinct record of ``frame_messages`` with its typed envelope and reason."""
    ensure_utc(spark)
    return D.check_records(read_messages(spark, root), reduce=reduce)


def frames(spark: SparkSession, root: str) -> DataFrame:
    """Valid frames of ``frame_messages``."""
    return D.valid_frames(checked(spark, root))


def reduced_frames(spark: SparkSession, root: str, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What a row-wise step makes of the valid frames of ``frame_messages``; pixels it drops are never shuffled."""
    return checked(spark, root, lambda c: reduce(D.valid_frames(c)))


def model(spark: SparkSession, root: str, path: str = DEFAULT_MODEL) -> C.Cascade:
    return load_cascade(spark, read_cascade_files(spark, root), path)


def detected(spark: SparkSession, root: str, path: str = DEFAULT_MODEL,
             settings: X.DetectorSettings = X.DEFAULT, frames_df: DataFrame | None = None) -> DataFrame:
    """Valid frames with their ``faces`` array."""
    f = frames_df if frames_df is not None else frames(spark, root)
    return X.with_faces(f, spark, model(spark, root, path), settings)


def face_counts(spark: SparkSession, root: str) -> DataFrame:
    return X.face_counts(detected(spark, root))


def face_table(spark: SparkSession, root: str, path: str = DEFAULT_MODEL) -> DataFrame:
    """Frames with their faces but without pixels, written once to the shared
    checkpoint folder; for jobs whose plans read detections more than once."""
    d = detected(spark, root, path).select("camera_id", "partition", "offset", "frame_ts",
                                           "rows", "cols", "faces")
    return materialize(d)
