"""Streaming jobs over frame records.

Every job takes a streaming DataFrame shaped like Spark's Kafka source (see
``framesight.sources.kafka_stream`` or ``read_message_stream``), de-duplicates
redelivered records with streaming state, decodes with the same operators as
the batch jobs, and writes through exactly-once sinks with a checkpoint.  Each
returns its ``StreamingQuery`` objects; ``run_until_done`` waits for them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from framesight.functions import cascade as C
from framesight.operators import decode as D
from framesight.operators import detect as X
from framesight.operators.export import write_pngs
from framesight.operators.tables import camera_folder
from framesight.streaming import sinks
from framesight.streaming import state as S
from framesight.streaming.live_table import LiveTable


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, output_mode: str = "append"):
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    return w.trigger(**(trigger or {"processingTime": "1 second"}))


def run_until_done(*queries) -> None:
    """Wait for queries started with an ``availableNow`` trigger; re-raise failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def decoded(messages: DataFrame, dedupe_within: str | None = None) -> DataFrame:
    """Distinct records of a stream, checked (one row per record, reason NULL when valid)."""
    return D.check_records(D.dedupe_records(messages, within=dedupe_within), dedupe=False)


def _kept(batch: DataFrame) -> DataFrame:
    """A micro-batch's checked records, stored for the steps that read them; pixels are not stored a second time as text."""
    return D.check_records(batch, dedupe=False).drop("data", "kinds").persist()


def face_counts_stream(messages: DataFrame, model: C.Cascade, out: str, checkpoint: str,
                       trigger: dict | None = None, settings: X.DetectorSettings = X.DEFAULT,
                       dedupe_within: str | None = None):
    """Faces in every valid frame, appended once per frame to a Parquet table."""
    spark = messages.sparkSession
    f = D.valid_frames(decoded(messages, dedupe_within))
    counts = X.face_counts(X.with_faces(f, spark, model, settings))
    return _writer(counts, checkpoint, trigger).format("parquet").start(out)


def detections_stream(messages: DataFrame, model: C.Cascade, out: str, checkpoint: str,
                      trigger: dict | None = None, settings: X.DetectorSettings = X.DEFAULT,
                      dedupe_within: str | None = None):
    """One row per face appended to a durable detections table (exactly once)."""
    spark = messages.sparkSession
    f = D.valid_frames(decoded(messages, dedupe_within))
    faces = X.explode_faces(X.with_faces(f, spark, model, settings))
    return _writer(faces, checkpoint, trigger).format("parquet").start(out)


def frames_ingest_stream(messages: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None, dedupe_within: str | None = None):
    """Decode the stream into a frames table partitioned by capture date and camera,
    and a quarantine table of rejects; each record lands in one of them, once."""
    frames_path, quarantine_path = os.path.join(out, "frames"), os.path.join(out, "quarantine")

    def batch(df: DataFrame, batch_id: int) -> None:
        c = _kept(df)
        try:
            f = D.valid_frames(c).select(*D.FRAME_COLUMNS, F.to_date("frame_ts").alias("capture_date"),
                                         camera_folder(F.col("camera_id")).alias("camera_folder"))
            # Ranges keep a camera's day together, but a busy one is shared among tasks.
            f = f.repartitionByRange("capture_date", "camera_folder", "partition", "offset")
            sinks.write_batch(f, frames_path, batch_id, ["capture_date", "camera_folder"])
            sinks.write_batch(D.rejected_records(c), quarantine_path, batch_id, ["reason"])
        finally:
            c.unpersist()

    return (_writer(D.dedupe_records(messages, within=dedupe_within), checkpoint, trigger)
            .foreachBatch(batch).start())


def _archive_stream(messages: DataFrame, model: C.Cascade, out: str, checkpoint: str,
                    annotate: bool, trigger: dict | None, settings: X.DetectorSettings):
    spark = messages.sparkSession
    png_root = os.path.join(out, "png")
    manifest, quarantine = os.path.join(out, "manifest"), os.path.join(out, "quarantine")
    bc_model = (model, settings)

    def batch(df: DataFrame, batch_id: int) -> None:
        c = _kept(df)
        try:
            sinks.write_batch(D.rejected_records(c), quarantine, batch_id, ["reason"])
            f = D.valid_frames(c)
            if annotate:
                d = X.with_faces(f, spark, bc_model[0], bc_model[1])
                written = write_pngs(d, png_root, annotate=True)
            else:
                written = write_pngs(f, png_root, annotate=False, keep_pixels=True)
                written = X.with_faces(written, spark, bc_model[0], bc_model[1]).drop("pixels")
            rows = written.select("camera_id", "partition", "offset", "frame_ts",
                                  F.size("faces").cast("int").alias("face_count"), "path",
                                  "n_bytes")
            sinks.write_batch(rows, manifest, batch_id)
        finally:
            c.unpersist()

    return _writer(D.dedupe_records(messages), checkpoint, trigger).foreachBatch(batch).start()


def detect_and_archive_stream(messages: DataFrame, model: C.Cascade, out: str, checkpoint: str,
                              trigger: dict | None = None, console: bool = True,
                              settings: X.DetectorSettings = X.DEFAULT):
    """Quarantine bad records, detect faces, archive every valid frame annotated as
    PNG, and keep a manifest; optionally print the envelope fields to the console."""
    queries = [_archive_stream(messages, model, out, checkpoint, True, trigger, settings)]
    if console:
        queries.append(console_envelopes(messages, checkpoint + "-console", trigger))
    return queries


def archive_raw_then_detect_stream(messages: DataFrame, model: C.Cascade, out: str,
                                   checkpoint: str, trigger: dict | None = None,
                                   settings: X.DetectorSettings = X.DEFAULT):
    """Archive every valid frame unchanged as PNG first, then count its faces."""
    return _archive_stream(messages, model, out, checkpoint, False, trigger, settings)


def received_frames_stream(messages: DataFrame, model: C.Cascade, out: str, checkpoint: str,
                           trigger: dict | None = None, settings: X.DetectorSettings = X.DEFAULT):
    """Save an annotated PNG of every valid frame, and keep the frames with their face counts in ``out``/frames."""
    def batch(df: DataFrame, batch_id: int) -> None:
        frames = D.valid_frames(D.check_records(df, dedupe=False))
        found = X.with_faces(frames, df.sparkSession, model, settings)
        saved = write_pngs(found, os.path.join(out, "png"), annotate=True, keep_pixels=True)
        sinks.write_batch(saved.withColumn("face_count", F.size("faces").cast("int")).drop("faces"), os.path.join(out, "frames"), batch_id)

    return _writer(D.dedupe_records(messages), checkpoint, trigger).foreachBatch(batch).start()


def console_envelopes(messages: DataFrame, checkpoint: str, trigger: dict | None = None,
                      width: int = 20):
    """Print the five envelope fields of every record, from the tasks that read them.

    No record goes through the driver, and ``data`` is cut to ``width`` characters first.
    """
    c = D.check_records(messages, dedupe=False).select(
        "partition", "offset", F.col("frame_ts").alias("timestamp"), "rows", "cols", "type",
        F.left("data", F.lit(width)).alias("data"))
    return _writer(c, checkpoint, trigger).foreach(print).start()


def late_frames_stream(messages: DataFrame, out: str, checkpoint: str,
                       trigger: dict | None = None, late_seconds: int = 60):
    """Valid frames that reached the topic more than ``late_seconds`` after capture."""
    f = D.valid_frames(decoded(messages))
    delay = F.unix_micros("record_ts") - F.unix_micros("frame_ts")
    late = (f.select("camera_id", "partition", "offset", "frame_ts", "record_ts",
                     F.floor(delay / 1000).alias("delay_ms"), delay.alias("delay_us"))
            .filter(F.col("delay_us") > late_seconds * 1_000_000).drop("delay_us"))
    return _writer(late, checkpoint, trigger).format("parquet").start(out)


def camera_status_stream(messages: DataFrame, cameras: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None):
    """Valid frames from cameras unknown to the registry, switched off, or retired."""
    f = D.valid_frames(decoded(messages)).select("camera_id", "partition", "offset", "frame_ts")
    reg = cameras.select(F.col("camera_id").alias("_cid"), "enabled", "retired_at")
    j = f.join(reg, f["camera_id"] == reg["_cid"], "left")
    status = (F.when(F.col("camera_id").isNull() | F.col("_cid").isNull(), "unknown")
              .when(~F.col("enabled"), "disabled")
              .when(F.col("retired_at").isNotNull() & (F.col("frame_ts") >= F.col("retired_at")),
                    "retired"))
    alerts = (j.select("camera_id", "partition", "offset", "frame_ts", status.alias("status"))
              .filter(F.col("status").isNotNull()))
    return _writer(alerts, checkpoint, trigger).format("parquet").start(out)


def _changelog(df: DataFrame, out: str, checkpoint: str, trigger: dict | None):
    """Update-mode aggregation written as a changelog (see ``sinks.read_latest``)."""
    return (_writer(df, checkpoint, trigger, "update")
            .foreachBatch(lambda b, i: sinks.write_batch(b, out, i)).start())


def occupancy_windows(messages: DataFrame, model: C.Cascade, width: str = "5 minutes",
                      settings: X.DetectorSettings = X.DEFAULT) -> DataFrame:
    """Frames and faces per camera in windows of capture time."""
    spark = messages.sparkSession
    fc = X.face_counts(X.with_faces(D.valid_frames(decoded(messages)), spark, model, settings))
    return (fc.filter(F.col("camera_id").isNotNull())
            .groupBy("camera_id", F.window("frame_ts", width).alias("w"))
            .agg(F.count(F.lit(1)).alias("frames"),
                 F.count_if(F.col("face_count") > 0).alias("frames_with_faces"),
                 F.max("face_count").alias("max_faces"),
                 F.sum("face_count").cast("bigint").alias("total_faces"))
            .select("camera_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "frames", "frames_with_faces",
                    "max_faces", "total_faces"))


def occupancy_windows_stream(messages: DataFrame, model: C.Cascade, out: str, checkpoint: str,
                             trigger: dict | None = None, width: str = "5 minutes",
                             settings: X.DetectorSettings = X.DEFAULT):
    """Face occupancy per camera in windows of capture time, kept current as late frames arrive."""
    return _changelog(occupancy_windows(messages, model, width, settings), out, checkpoint, trigger)


def live_table_stream(changes: DataFrame, table: LiveTable, checkpoint: str, trigger: dict | None = None,
                      merge_every: int = 100):
    """Keep ``table`` current with the rows that an aggregation updates, merging its history as the stream runs."""
    def batch(df: DataFrame, batch_id: int) -> None:
        table.add(df, batch_id)
        if batch_id % merge_every == merge_every - 1:
            table.merge()

    return _writer(changes, checkpoint, trigger, "update").foreachBatch(batch).start()


WALL_SCHEMA = ("camera_id STRING, partition INT, offset BIGINT, frame_ts TIMESTAMP, rows INT, cols INT, type INT, "
               "face_count INT, annotated BINARY")


def camera_wall_stream(messages: DataFrame, model: C.Cascade, wall: LiveTable, checkpoint: str,
                       trigger: dict | None = None, merge_every: int = 100, settings: X.DetectorSettings = X.DEFAULT):
    """Keep each camera's newest frame, faces marked, in ``wall`` (key camera_id, WALL_SCHEMA).

    Newest means latest by capture time, then partition and offset.  The wall itself is the state: a
    batch's newest frame of a camera is searched for faces only if it is newer than the one shown, so
    neither a late frame nor a restart brings back an older one, and records sent twice do no harm.
    """
    place = F.struct("frame_ts", "partition", "offset")

    def batch(df: DataFrame, batch_id: int) -> None:
        frames = D.valid_frames(D.check_records(df, dedupe=False)).filter("camera_id is not null")
        newest = (frames.groupBy("camera_id").agg(F.max_by(F.struct("partition", "offset", "frame_ts", "rows", "cols", "type", "pixels"), place).alias("f"))
                  .select("camera_id", "f.*"))
        shown = wall.read(before=batch_id).select("camera_id", place.alias("shown"))
        winners = newest.join(shown, "camera_id", "left").filter(F.col("shown").isNull() | (place > F.col("shown"))).drop("shown")
        marked = X.with_faces_and_annotation(winners, df.sparkSession, model, settings)
        wall.add(marked.select("camera_id", "partition", "offset", "frame_ts", "rows", "cols", "type",
                               F.size("faces").cast("int").alias("face_count"), "annotated"), batch_id)
        if batch_id % merge_every == merge_every - 1:
            wall.merge()

    return _writer(messages, checkpoint, trigger).foreachBatch(batch).start()


def hourly_rates_stream(messages: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None, width: str = "1 hour",
                        slide: str = "15 minutes"):
    """Frames per camera in sliding windows of capture time, with frames per second."""
    f = D.valid_frames(decoded(messages)).filter(F.col("camera_id").isNotNull())
    agg = (f.groupBy("camera_id", F.window("frame_ts", width, slide).alias("w"))
           .agg(F.count(F.lit(1)).alias("frames"))
           .select("camera_id", F.col("w.start").alias("window_start"),
                   F.col("w.end").alias("window_end"), "frames",
                   (F.col("frames") / F.lit(3600.0).cast("double")).alias("frames_per_second")))
    return _changelog(agg, out, checkpoint, trigger)


def reject_rates_stream(messages: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None, width: str = "10 minutes"):
    """Rejected records per reason in windows of arrival time, with distinct cameras."""
    r = D.rejected_records(decoded(messages))
    agg = (r.groupBy("reason", F.window("record_ts", width).alias("w"))
           .agg(F.count(F.lit(1)).alias("n_rejects"),
                F.size(F.collect_set("camera_id")).cast("bigint").alias("n_cameras"))
           .select("reason", F.col("w.start").alias("window_start"),
                   F.col("w.end").alias("window_end"), "n_rejects", "n_cameras"))
    return _changelog(agg, out, checkpoint, trigger)


OCCUPANCY_SCHEMA = ("camera_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, frames BIGINT, "
                    "frames_with_faces BIGINT, max_faces INT, total_faces BIGINT")
RATE_SCHEMA = ("camera_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, frames BIGINT, "
               "frames_per_second DOUBLE")
REJECT_SCHEMA = ("reason STRING, window_start TIMESTAMP, window_end TIMESTAMP, n_rejects BIGINT, "
                 "n_cameras BIGINT")
GAP_SCHEMA = "camera_id STRING, gap_start TIMESTAMP, gap_end TIMESTAMP, gap_seconds DOUBLE, deleted BOOLEAN"
SESSION_SCHEMA = ("camera_id STRING, session_start TIMESTAMP, session_end TIMESTAMP, "
                  "n_frames BIGINT, max_faces INT, deleted BOOLEAN")
RESENT_SCHEMA = "partition INT, offset BIGINT, camera_id STRING, record_ts TIMESTAMP, deleted BOOLEAN"


def feed_gaps_stream(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                     gap_seconds: float = 300.0):
    """Silences longer than ``gap_seconds`` between a camera's consecutive frames.

    Per-camera state holds the first and last frame time and the open gaps; a
    late frame inside a gap splits it.  Only timestamps reach the state.
    """
    f = (D.valid_frames(decoded(messages)).filter(F.col("camera_id").isNotNull())
         .select("camera_id", "frame_ts"))
    g = f.groupBy("camera_id").applyInPandasWithState(
        lambda k, it, st: S.gaps_update(k, it, st, gap_seconds), GAP_SCHEMA, S.STATE_SCHEMA,
        "append", GroupStateTimeout.NoTimeout)
    return (_writer(g, checkpoint, trigger)
            .foreachBatch(lambda b, i: sinks.write_batch(b, out, i)).start())


def presence_sessions_stream(messages: DataFrame, model: C.Cascade, out: str, checkpoint: str,
                             trigger: dict | None = None, gap_seconds: float = 30.0,
                             settings: X.DetectorSettings = X.DEFAULT):
    """Presence sessions of frames with faces, merged when a late frame bridges them."""
    spark = messages.sparkSession
    fc = X.face_counts(X.with_faces(D.valid_frames(decoded(messages)), spark, model, settings))
    f = (fc.filter(F.col("camera_id").isNotNull() & (F.col("face_count") > 0))
         .select("camera_id", "frame_ts", "face_count"))
    g = f.groupBy("camera_id").applyInPandasWithState(
        lambda k, it, st: S.sessions_update(k, it, st, gap_seconds), SESSION_SCHEMA,
        S.STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return (_writer(g, checkpoint, trigger)
            .foreachBatch(lambda b, i: sinks.write_batch(b, out, i)).start())


def dedupe_resent_stream(messages: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None, horizon_seconds: float = 600.0):
    """Drop records a producer sent again (same key and value bytes) within
    ``horizon_seconds`` after an earlier copy; copies arriving first are corrected
    when the original shows up later."""
    m = D.dedupe_records(messages).select(
        "partition", "offset", F.col("key").cast("string").alias("camera_id"),
        F.col("timestamp").alias("record_ts"),
        F.coalesce(F.col("key"), F.lit(b"")).alias("_k"), F.col("key").isNull().alias("_kn"),
        F.sha2(F.col("value"), 256).alias("_digest"), F.col("value").isNull().alias("_vn"))
    g = m.groupBy("_k", "_kn", "_digest", "_vn").applyInPandasWithState(
        lambda k, it, st: S.resent_update(k, it, st, horizon_seconds), RESENT_SCHEMA,
        S.STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return (_writer(g, checkpoint, trigger)
            .foreachBatch(lambda b, i: sinks.write_batch(b, out, i)).start())


def frames_per_batch_stream(messages: DataFrame, out: str, checkpoint: str,
                            trigger: dict | None = None):
    """Records and valid frames carried by each micro-batch."""
    def batch(df: DataFrame, batch_id: int) -> None:
        c = D.check_records(df, dedupe=False)
        stats = c.agg(F.count(F.lit(1)).alias("records"),
                      F.count_if(F.col("reason").isNull()).alias("frames"))
        sinks.write_batch(stats.withColumn("batch", F.lit(int(batch_id)).cast("bigint")),
                          out, batch_id)

    return _writer(D.dedupe_records(messages), checkpoint, trigger).foreachBatch(batch).start()
