"""Jobs that publish frames, build tables, and work with image collections and patches."""

from __future__ import annotations

import json
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framesight.functions.envelope import camera_from_origin, epoch_ms_from_origin
from framesight.operators import decode as D
from framesight.operators import detect as X
from framesight.operators import patches as PT
from framesight.operators import publish as PB
from framesight.operators import release as R
from framesight.operators.clips import face_clips as clips_of
from framesight.operators.export import write_pngs
from framesight.operators import tables as TB
from framesight.operators.keyframes import key_frames
from framesight.operators.frames import for_each_frame as _for_each, map_frames as _map
from framesight.plans.common import DEFAULT_MODEL, checked, detected, frames, model, reduced_frames
from framesight.session import ensure_utc, materialize, new_work_dir
from framesight.sources import read_cascade_files, read_images, read_patches
from framesight.sources import models as M
from framesight.sources.tables import read_table
from framesight.storage import write_file


def _published(records: DataFrame, servers: str | None) -> DataFrame:
    """``records``, sent to their topic first, compressed, if Kafka servers are given."""
    if servers:
        records = materialize(records)  # what is returned is what was sent
        PB.write_to_kafka(records, servers, compression="gzip")
    return records


def publish_frames(spark: SparkSession, root: str, servers: str | None = None) -> DataFrame:
    """Snapshot files as frame records for the topic ``frames``: one envelope per readable image."""
    ensure_utc(spark)
    return _published(PB.image_records(read_images(spark, root), "frames"), servers)


def republish_clean_frames(spark: SparkSession, root: str, servers: str | None = None) -> DataFrame:
    """Decoded frames re-encoded as canonical envelopes for the topic ``frames_clean``."""
    return _published(PB.frame_records(frames(spark, root), "frames_clean"), servers)


def publish_annotated(spark: SparkSession, root: str, servers: str | None = None) -> DataFrame:
    """Annotated frames as canonical envelopes for the topic ``frames_annotated``."""
    a = X.with_faces_and_annotation(frames(spark, root), spark, model(spark, root))
    return _published(PB.frame_records(a, "frames_annotated", F.col("annotated")), servers)


def messages_to_frames_table(spark: SparkSession, root: str) -> DataFrame:
    """Decode the topic into a frames table partitioned by capture date and camera,
    with rejects in a quarantine table; returns the table's contents."""
    base = new_work_dir(spark, "frames-table")
    # Two passes over the topic rather than a stored copy of it: the quarantine
    # pass needs no pixels, so its shuffle carries only record metadata.
    TB.write_frames_table(D.valid_frames(checked(spark, root)), os.path.join(base, "frames"))
    TB.write_quarantine(D.rejected_records(checked(spark, root)), os.path.join(base, "quarantine"))
    return TB.read_frames_table(spark, os.path.join(base, "frames"))


def images_to_frames_table(spark: SparkSession, root: str) -> DataFrame:
    """Load snapshot images into a frames table; unreadable files go to a rejects table."""
    ensure_utc(spark)
    base = new_work_dir(spark, "image-frames-table")
    images = read_images(spark, root)
    TB.write_image_frames_table(TB.image_frames(images), os.path.join(base, "frames"))
    TB.unreadable_images(images).write.mode("overwrite").parquet(os.path.join(base, "rejects"))
    return TB.read_image_frames_table(spark, os.path.join(base, "frames"))


def multi_camera_merge(spark: SparkSession, root: str) -> DataFrame:
    """Frames from the topic and from snapshot files in one table, each with its camera."""
    t = frames(spark, root).select(
        F.lit("topic").alias("source"),
        F.format_string("%d/%d", "partition", "offset").alias("source_ref"),
        "camera_id", "frame_ts", "rows", "cols", "type", "pixels")
    f = TB.image_frames(read_images(spark, root)).select(
        F.lit("files").alias("source"), F.col("origin").alias("source_ref"),
        "camera_id", "frame_ts", "rows", "cols", "type", "pixels")
    return t.unionByName(f)


def detections_merge(spark: SparkSession, root: str, day: str = "2026-05-06",
                     first_model: str = "models/pattern20_strict.xml",
                     new_model: str = DEFAULT_MODEL) -> DataFrame:
    """Fill a detections table with one model, then re-detect one day's frames with
    another and merge them in by frame; returns the table's face rows."""
    path = os.path.join(new_work_dir(spark, "detections"), "table")
    TB.write_detections(detected(spark, root, first_model), path, first_model)
    day_frames = reduced_frames(spark, root, lambda f: f.filter(F.to_date("frame_ts") == F.lit(day).cast("date")))
    TB.merge_detections(spark, path, detected(spark, root, new_model, frames_df=day_frames),
                        new_model)
    return TB.read_detections(spark, path)


def duplicate_images(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot files holding byte-for-byte the same picture under different names.

    Pictures are compared by size, mode and SHA-256 of the bytes, computed where
    the data is read, so only digests and names are shuffled.
    """
    im = read_images(spark, root).filter(F.col("height") > 0)
    g = (im.groupBy("height", "width", "mode", F.length("data").alias("n"),
                    F.sha2("data", 256).alias("digest"))
         .agg(F.count(F.lit(1)).alias("n_copies"),
              F.array_sort(F.collect_list("origin")).alias("origins")))
    return (g.filter(F.col("n_copies") >= 2)
            .select(F.col("origins")[0].alias("first_origin"), "n_copies", "origins"))


def archive_topic_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Camera-milliseconds counted differently in the topic and in the snapshot archive."""
    t = (frames(spark, root).filter(F.col("camera_id").isNotNull())
         .groupBy("camera_id", F.unix_millis("frame_ts").alias("epoch_ms"))
         .agg(F.count(F.lit(1)).alias("in_topic")))
    im = read_images(spark, root).filter(F.col("height") > 0)
    a = (im.groupBy(camera_from_origin(F.col("origin")).alias("camera_id"),
                    epoch_ms_from_origin(F.col("origin")).alias("epoch_ms"))
         .agg(F.count(F.lit(1)).alias("in_archive")))
    j = t.join(a, ["camera_id", "epoch_ms"], "full_outer")
    return (j.select("camera_id", "epoch_ms", F.coalesce("in_topic", F.lit(0)).alias("in_topic"),
                     F.coalesce("in_archive", F.lit(0)).alias("in_archive"))
            .filter(F.col("in_topic") != F.col("in_archive")))


def _mirror(img: np.ndarray) -> np.ndarray:
    """Example per-frame function: mirror the picture left to right."""
    return np.ascontiguousarray(img[:, ::-1])


def release_redacted_frames(spark: SparkSession, root: str) -> DataFrame:
    """Frames of both streams for outsiders, every face blackened; frames that couldn't be searched are held back."""
    ensure_utc(spark)
    out = os.path.join(new_work_dir(spark, "release"), "frames")
    records = read_table(spark, root, "frame_messages").unionByName(read_table(spark, root, "substream_messages"))
    R.write_release(R.redact_frames(records, model(spark, root)), out)
    return R.read_release(spark, out)


def archive_keyframes(spark: SparkSession, root: str, threshold: float = 8.0) -> DataFrame:
    """Save a frame as PNG only when it shows something new compared with the camera's last one saved."""
    out = new_work_dir(spark, "key-frames")
    kept = materialize(key_frames(frames(spark, root), threshold))
    write_pngs(frames(spark, root).join(kept.select(*D.RECORD_KEY), D.RECORD_KEY, "left_semi"), f"{out}/png", annotate=False).write.parquet(f"{out}/manifest")
    return kept.select("camera_id", "partition", "offset", "frame_ts", "difference", "n_skipped")


def face_clips(spark: SparkSession, root: str) -> DataFrame:
    """Footage from five seconds before to five seconds after faces are seen, cut into clips.

    Each clip is a folder of PNGs named by frame number; ``index`` has an entry for each clip.
    """
    out = new_work_dir(spark, "face-clips")
    counted = detected(spark, root).select(*D.RECORD_KEY, "camera_id", "frame_ts", "rows", "cols", "type",
                                           F.sha2("pixels", 256).alias("digest"), F.size("faces").cast("int").alias("face_count"))
    clips = materialize(clips_of(materialize(counted)))
    folder = F.concat(F.lit("camera="), F.url_encode("camera_id"), F.lit("/"), F.date_format("clip_start", "yyyy-MM-dd'T'HH-mm-ss.SSSSSS"))
    clips = clips.withColumn("folder", folder)
    pictures = frames(spark, root).join(clips.select(*D.RECORD_KEY, F.format_string("%s/%08d.png", "folder", "frame_no").alias("path")), D.RECORD_KEY)
    write_pngs(pictures, f"{out}/clips", annotate=False).write.parquet(f"{out}/manifest")
    (clips.groupBy("camera_id", "clip_start", "folder")
     .agg(F.max("frame_ts").alias("clip_end"), F.count("*").alias("frames"), F.max("face_count").alias("most_faces"))
     .write.parquet(f"{out}/index"))
    return clips.select("camera_id", "clip_start", "frame_no", "partition", "offset", "frame_ts", "face_count")


def map_frames(spark: SparkSession, root: str) -> DataFrame:
    """Apply a per-frame function (here: mirror left to right) to every valid frame."""
    return _map(frames(spark, root), _mirror).select("camera_id", "partition", "offset",
                                                     "frame_ts", "rows", "cols", "type", "pixels")


def for_each_frame(spark: SparkSession, root: str) -> DataFrame:
    """Run an action once per decoded frame (here: record a notification line per
    frame in a shared folder) and return what the action recorded."""
    out = new_work_dir(spark, "frame-notices")
    _for_each(frames(spark, root), notice_writer(out))
    return spark.read.schema("camera_id STRING, partition INT, offset BIGINT, rows INT, "
                             "cols INT, type INT, n_bytes BIGINT").json(out)


def notice_writer(folder: str):
    """A per-partition action writing one JSON line per frame to its own file.

    The file is named by the part of the work, so a retried task rewrites the
    same file instead of adding lines.
    """
    def action(rows, part):
        lines = [json.dumps(dict(camera_id=r["camera_id"], partition=r["partition"], offset=r["offset"],
                                 rows=r["rows"], cols=r["cols"], type=r["type"], n_bytes=len(r["pixels"]))) + "\n"
                 for r in rows]
        write_file(f"{folder}/part-{part}.json", "".join(lines).encode())
    return action


def patch_detector_scores(spark: SparkSession, root: str) -> DataFrame:
    """Whether the detector calls each labelled patch a face (any window passing)."""
    settings = X.DetectorSettings(min_size=(20, 20))
    m = {DEFAULT_MODEL: model(spark, root)}
    p = PT.patch_predictions(spark, read_patches(spark, root), m, settings)
    return p.select("patch_id", "predicted")


def detector_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision and recall of every usable model on labelled patches."""
    cascades = M.collect_cascades(M.model_table(read_cascade_files(spark, root)))
    labelled = read_patches(spark, root).filter(F.col("label").isNotNull())
    p = PT.patch_predictions(spark, labelled, cascades, X.DEFAULT, min_size_is_window=True)
    return PT.confusion(p.withColumn("predicted", F.coalesce("predicted", F.lit(0))))


def patch_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical patches labelled both face and not face."""
    return PT.label_conflicts(read_patches(spark, root))


MODEL_ROW_SCHEMA = ("stage INT, stage_threshold DOUBLE, stump INT, "
                    "rects ARRAY<STRUCT<x: INT, y: INT, w: INT, h: INT, weight: DOUBLE>>, "
                    "threshold DOUBLE, left_value DOUBLE, right_value DOUBLE")


def training_split(patches: DataFrame):
    """24×24 labelled patches: training rows (patch_id mod 5 ≠ 0) and held-out rows."""
    lab = patches.filter((F.col("width") == 24) & (F.col("height") == 24) & F.col("label").isNotNull())
    return lab.filter(F.col("patch_id") % 5 != 0), lab.filter(F.col("patch_id") % 5 == 0)


def train_boosted_stumps(spark: SparkSession, root: str, rounds: int = 20) -> DataFrame:
    """Train a one-stage boosted cascade of Haar-like stumps on the labelled patches,
    write it as a cascade file the detector loads, and return its stump rows."""
    from framesight.operators import training as TR
    train_rows, _ = training_split(read_patches(spark, root))
    stumps = TR.train(train_rows, rounds=rounds)
    out = new_work_dir(spark, "trained-model")
    write_file(f"{out}/trained24.xml", TR.cascade_xml(stumps).encode())
    return spark.createDataFrame(TR.model_rows(stumps), MODEL_ROW_SCHEMA)
