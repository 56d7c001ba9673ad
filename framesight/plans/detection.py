"""Jobs that find faces in frames and report on them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framesight.functions.envelope import camera_from_origin
from framesight.operators import decode as D
from framesight.operators import detect as X
from framesight.operators import image as I
from framesight.operators import tables as TB
from framesight.operators import tiles as TL
from framesight.operators.ordered import runs, top_k_per_group, with_previous
from framesight.operators.tracks import face_tracks as _tracks
from framesight.plans.common import (DEFAULT_MODEL, checked, detected, face_counts, face_table,
                                     frames, model, reduced_frames)
from framesight.sources import read_cameras, read_cascade_files, read_images, read_messages
from framesight.session import ensure_utc, has_few_splits, new_work_dir, task_count
from framesight.sources import models as M
from framesight.sources.tables import read_table


def model_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per cascade stump of every usable model file."""
    return M.model_table(read_cascade_files(spark, root))


def model_refusals(spark: SparkSession, root: str) -> DataFrame:
    """Model files that cannot be used, with the reason."""
    return M.model_refusals(read_cascade_files(spark, root))


def face_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Every window that passes all cascade stages, before grouping."""
    f = X.with_candidates(frames(spark, root), spark, model(spark, root))
    return (f.select("partition", "offset", F.explode("candidates").alias("c"))
            .select("partition", "offset", "c.x", "c.y", "c.width", "c.height"))


def face_detect(spark: SparkSession, root: str) -> DataFrame:
    """One row per face found in a valid frame."""
    return X.explode_faces(detected(spark, root))


def face_count(spark: SparkSession, root: str) -> DataFrame:
    """Faces in every valid frame, zero included."""
    return face_counts(spark, root)


def frames_with_faces(spark: SparkSession, root: str) -> DataFrame:
    """Valid frames in which at least one face was found."""
    return face_counts(spark, root).filter(F.col("face_count") > 0)


def face_ellipses(spark: SparkSession, root: str) -> DataFrame:
    """Centre and half-axes of the ellipse around every face."""
    return X.ellipses(X.explode_faces(detected(spark, root)))


def frame_annotate(spark: SparkSession, root: str) -> DataFrame:
    """Every valid frame with a magenta ellipse drawn around each face."""
    a = X.with_faces_and_annotation(frames(spark, root), spark, model(spark, root))
    return a.select("partition", "offset", "rows", "cols", "type", "annotated")


def face_crops(spark: SparkSession, root: str) -> DataFrame:
    """Every face cut out of the equalized gray frame."""
    return X.crops(detected(spark, root))


def detect_min_neighbors_sweep(spark: SparkSession, root: str,
                               levels=(0, 2, 8, 12)) -> DataFrame:
    """Faces per frame at several grouping strictness levels; the window search runs once."""
    f = X.with_candidates(frames(spark, root), spark, model(spark, root))
    g = f.select("partition", "offset",
                 X.group_counts_udf(list(levels))(F.col("candidates"), F.col("rows"),
                                                  F.col("cols")).alias("g"))
    return (g.select("partition", "offset", F.explode("g").alias("s"))
            .select("partition", "offset", F.col("s.min_neighbors").alias("min_neighbors"),
                    F.col("s.face_count").alias("face_count")))


def detect_per_model(spark: SparkSession, root: str) -> DataFrame:
    """Faces per frame for every usable model file; each frame is decoded once."""
    cascades = M.collect_cascades(M.model_table(read_cascade_files(spark, root)))
    f = frames(spark, root)
    c = f.select("partition", "offset",
                 X.model_counts_udf(spark, cascades)(F.col("pixels"), F.col("rows"), F.col("cols"),
                                                     F.col("type")).alias("m"))
    return (c.select("partition", "offset", F.explode("m").alias("r"))
            .select(F.col("r.path").alias("path"), "partition", "offset",
                    F.col("r.face_count").alias("face_count")))


def detect_balanced_by_camera(spark: SparkSession, root: str,
                              tasks: int | None = None) -> DataFrame:
    """Faces per frame with frames spread evenly over ``tasks`` tasks.

    Records are hash-partitioned on (topic, partition, offset) into exactly
    ``tasks`` partitions before detection, so a camera that sends a large
    share of frames is spread over all tasks like any other.
    """
    msgs = read_messages(spark, root)
    n = tasks or task_count(msgs)
    f = D.valid_frames(D.check_records(msgs, partitions=n))
    return X.explode_faces(detected(spark, root, frames_df=f))


def image_frames_as_frames(images: DataFrame, partitions: int | None = None) -> DataFrame:
    """Readable image rows as frames, spread over tasks by origin."""
    readable = images.filter(F.col("height") > 0)
    if partitions and has_few_splits(images):
        readable = readable.repartition(partitions, "origin")
    return readable.select("origin", camera_from_origin(F.col("origin")).alias("camera_id"),
                           F.col("height").alias("rows"), F.col("width").alias("cols"),
                           F.col("mode").alias("type"), F.col("data").alias("pixels"))


def image_face_count(spark: SparkSession, root: str) -> DataFrame:
    """Faces in every readable snapshot of an image collection."""
    images = read_images(spark, root)
    f = image_frames_as_frames(images, task_count(images))
    d = X.with_faces(f, spark, model(spark, root))
    return d.select("origin", "camera_id",
                    F.coalesce(F.size("faces"), F.lit(0)).cast("int").alias("face_count"))


def tiled_frame_faces(spark: SparkSession, root: str) -> DataFrame:
    """Faces in very large frames that arrive in tiles, each frame searched by several tasks; bad tiles are quarantined.

    A frame that isn't covered whole has no faces but the number of its missing pixels.
    """
    messages = read_table(spark, root, "tile_messages")
    rejected = D.rejected_records(D.check_records(messages, tiles=True))
    TB.write_quarantine(rejected, os.path.join(new_work_dir(spark, "tiles"), "quarantine"))
    tiles = D.check_records(messages, tiles=True, reduce=lambda c: c.filter("reason IS NULL").select(*D.RECORD_KEY, *TL.FRAME, "x", "y", "tile_rows", "tile_cols", "pixels"))
    return TL.find_faces(tiles, model(spark, root))


# Reports over detections

def faces_per_camera(spark: SparkSession, root: str) -> DataFrame:
    """Frames, frames with faces, total and largest face count per camera."""
    fc = face_counts(spark, root)
    return (fc.groupBy("camera_id")
            .agg(F.count(F.lit(1)).alias("frames"),
                 F.count_if(F.col("face_count") > 0).alias("frames_with_faces"),
                 F.sum("face_count").cast("bigint").alias("total_faces"),
                 F.max("face_count").alias("max_faces")))


def faces_per_site_daily(spark: SparkSession, root: str) -> DataFrame:
    """Cameras, frames and faces per site and UTC day (registry joined by camera id)."""
    fc = face_counts(spark, root)
    cams = read_cameras(spark, root).select(F.col("camera_id").alias("_cid"), "site")
    j = fc.join(cams, fc["camera_id"] == cams["_cid"], "left")
    return (j.groupBy("site", F.to_date("frame_ts").alias("day"))
            .agg(F.count_distinct("camera_id").alias("cameras"),
                 F.count(F.lit(1)).alias("frames"),
                 F.sum("face_count").cast("bigint").alias("total_faces")))


def busiest_frames(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Each camera's ``k`` frames with the most faces."""
    fc = face_counts(spark, root).filter((F.col("face_count") > 0) & F.col("camera_id").isNotNull())
    order = [F.col("face_count").desc(), F.col("frame_ts").asc(), F.col("partition").asc(),
             F.col("offset").asc()]
    top = top_k_per_group(fc, ["camera_id"], order, k, salt_cols=["partition", "offset"])
    return top.select("camera_id", "rank", "partition", "offset", "frame_ts", "face_count")


def top_cameras_daily(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` cameras with the most faces on each UTC day."""
    fc = face_counts(spark, root).filter(F.col("camera_id").isNotNull())
    daily = (fc.groupBy(F.to_date("frame_ts").alias("day"), "camera_id")
             .agg(F.sum("face_count").cast("bigint").alias("total_faces")))
    top = top_k_per_group(daily, ["day"], [F.col("total_faces").desc(), F.col("camera_id").asc()],
                          k, salt_cols=["camera_id"])
    return top.select("day", "rank", "camera_id", "total_faces")


def face_count_changes(spark: SparkSession, root: str) -> DataFrame:
    """Frames whose face count differs from the camera's previous frame."""
    fc = X.face_counts(face_table(spark, root)).filter(F.col("camera_id").isNotNull())
    p = with_previous(fc, ["camera_id"], ["frame_ts", "partition", "offset"], ["face_count"],
                      ts="frame_ts")
    return (p.filter(F.col("prev_face_count").isNotNull()
                     & (F.col("prev_face_count") != F.col("face_count")))
            .select("camera_id", "partition", "offset", "frame_ts",
                    F.col("prev_face_count").alias("prev_count"), "face_count"))


def face_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Faces per camera in 8-pixel width buckets."""
    f = X.explode_faces(detected(spark, root))
    return (f.groupBy("camera_id", (F.floor(F.col("width") / 8) * 8).cast("int").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_faces")))


def face_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Faces per camera on a grid of 16-pixel cells of the face centre."""
    f = X.explode_faces(detected(spark, root)).filter(F.col("camera_id").isNotNull())
    cx = F.floor((F.col("x") + F.floor(F.col("width") / 2)) / 16).cast("int")
    cy = F.floor((F.col("y") + F.floor(F.col("height") / 2)) / 16).cast("int")
    return (f.groupBy("camera_id", cx.alias("cell_x"), cy.alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("n_faces")))


def faces_by_local_hour(spark: SparkSession, root: str) -> DataFrame:
    """Frames and faces per site and local hour of day in each camera's time zone."""
    fc = face_counts(spark, root)
    cams = read_cameras(spark, root).filter(F.col("tz").isNotNull()).select("camera_id", "site", "tz")
    j = fc.join(cams, "camera_id")
    hour = F.hour(F.from_utc_timestamp("frame_ts", F.col("tz"))).alias("local_hour")
    return (j.groupBy("site", hour)
            .agg(F.count(F.lit(1)).alias("frames"),
                 F.sum("face_count").cast("bigint").alias("total_faces")))


def face_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Faces linked across a camera's consecutive frames into tracks."""
    return _tracks(face_table(spark, root))


def motion_frames(spark: SparkSession, root: str, threshold: float = 8.0) -> DataFrame:
    """Mean absolute gray difference of each frame from the camera's previous frame."""
    f = frames(spark, root).filter(F.col("camera_id").isNotNull())
    g = f.select("camera_id", "partition", "offset", "frame_ts", "rows", "cols",
                 I.gray_bytes(F.col("pixels"), F.col("rows"), F.col("cols"), F.col("type"))
                 .alias("gray"))
    p = with_previous(g.persist(), ["camera_id"], ["frame_ts", "partition", "offset"],
                      ["gray", "rows", "cols"], ts="frame_ts")
    p = p.filter(F.col("prev_rows").isNotNull())
    zero = F.lit(0)
    diff = I.gray_abs_diff_sum(F.col("gray"), F.col("rows"), F.col("cols"), zero,
                               F.col("prev_gray"), F.col("prev_rows"), F.col("prev_cols"), zero)
    mad = diff / (F.col("rows").cast("bigint") * F.col("cols"))
    return (p.select("camera_id", "partition", "offset", "frame_ts", mad.alias("mad"))
            .withColumn("moving", F.col("mad") > threshold))


def frozen_feed_runs(spark: SparkSession, root: str, min_frames: int = 3) -> DataFrame:
    """Runs of at least ``min_frames`` consecutive identical pictures from one camera."""
    f = (reduced_frames(spark, root, lambda f: f.filter(F.col("camera_id").isNotNull())
                        .select(*D.RECORD_KEY, "camera_id", "frame_ts", "rows", "cols", "type",
                                F.sha2("pixels", 256).alias("digest")))
         .dropDuplicates(["camera_id", "frame_ts", "rows", "cols", "type", "digest"]))
    r = runs(f, ["camera_id"], "frame_ts", ["rows", "cols", "type", "digest"])
    return (r.filter(F.col("n_rows") >= min_frames)
            .select("camera_id", "run_start", "run_end", F.col("n_rows").alias("n_frames")))


def model_drift_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per usable model file and UTC day: frames, faces found and faces per thousand
    frames, to spot a model that stops matching what the cameras see."""
    cascades = M.collect_cascades(M.model_table(read_cascade_files(spark, root)))
    f = frames(spark, root)
    c = f.select(F.to_date("frame_ts").alias("day"),
                 X.model_counts_udf(spark, cascades)(F.col("pixels"), F.col("rows"), F.col("cols"),
                                                     F.col("type")).alias("m"))
    per = c.select("day", F.explode("m").alias("r")).select("day", "r.path", "r.face_count")
    return (per.groupBy("path", "day")
            .agg(F.count(F.lit(1)).alias("frames"),
                 F.sum("face_count").cast("bigint").alias("faces"))
            .withColumn("faces_per_1000_frames", F.col("faces") * 1000.0 / F.col("frames")))


def face_dwell_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per site and UTC day: face tracks that began then, and their total and median duration.

    Cameras that the registry doesn't list share a null site."""
    seconds = (F.unix_micros("track_end") - F.unix_micros("track_start")) / 1e6
    tracks = face_tracks(spark, root).select("camera_id", F.to_date("track_start").alias("day"), seconds.alias("seconds"))
    sites = read_cameras(spark, root).select("camera_id", "site")
    return (tracks.join(sites, "camera_id", "left").groupBy("site", "day")
            .agg(F.count("*").alias("tracks"), F.sum("seconds").alias("total_seconds"), F.median("seconds").alias("median_seconds")))


def undetectable_frames(spark: SparkSession, root: str) -> DataFrame:
    """Cameras whose frames are too small for a model to find any face in, per usable model file.

    ``frames`` counts all valid frames of the camera in both message tables, ``below_window`` those
    smaller than the model's window and ``undetectable`` those smaller than the smallest box searched.
    """
    ensure_utc(spark)
    records = read_table(spark, root, "frame_messages").unionByName(read_table(spark, root, "substream_messages"))
    sizes = (D.check_records(records, reduce=lambda c: D.valid_frames(c).select(*D.RECORD_KEY, "camera_id", "rows", "cols"))
             .groupBy("camera_id", "rows", "cols").agg(F.count("*").alias("n")))
    windows = M.model_table(read_cascade_files(spark, root)).select("path", "win_w", "win_h").distinct().collect()
    boxes = F.array(*[F.struct(*map(F.lit, (*w, *X.smallest_box(w["win_w"], w["win_h"])))) for w in windows])
    m = sizes.select("*", F.inline(boxes.cast("array<struct<path string, win_w int, win_h int, box_w int, box_h int>>")))
    return (m.groupBy("camera_id", "path")
            .agg(F.sum("n").alias("frames"),
                 F.sum(F.when(F.expr("rows < win_h OR cols < win_w"), F.col("n")).otherwise(0)).alias("below_window"),
                 F.sum(F.when(F.expr("rows < box_h OR cols < box_w"), F.col("n")).otherwise(0)).alias("undetectable"))
            .filter("undetectable > 0"))
