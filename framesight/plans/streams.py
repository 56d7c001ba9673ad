"""Streaming jobs run over a folder of tables until the input is exhausted.

Each function streams ``frame_messages`` as files, runs the streaming job with
an ``availableNow`` trigger and a checkpoint in the session's shared
checkpoint folder, waits for it, and returns what the job's sink holds.
"""

from __future__ import annotations

import contextlib
import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framesight import schemas
from framesight.operators import publish as PB
from framesight.operators.tables import FRAMES_TABLE_SCHEMA, image_frames
from framesight.plans.common import model
from framesight.session import ensure_utc, materialize, new_work_dir, task_count
from framesight.sources import kafka_stream, read_cameras, read_messages, read_table_stream
from framesight.sources.tables import read_images, read_table, table_path
from framesight.streaming import jobs as J
from framesight.streaming import sinks
from framesight.streaming.live_table import LiveTable

ONCE = {"availableNow": True}


@contextlib.contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Shuffle partitions for stateful operators of queries started inside the block
    (fixed in the checkpoint when a query first starts)."""
    prev = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prev)


def message_stream(spark: SparkSession, root: str, max_files: int | None = None, servers: str | None = None,
                   topic: str = "frames", group: str | None = None, since_ms: int | None = None) -> DataFrame:
    """Frame records as a stream: from a topic, in a named consumer group, if Kafka servers are given, else from the stored table."""
    ensure_utc(spark)
    if servers:
        since = {"extra": {"startingTimestamp": str(since_ms)}} if since_ms else {}
        return kafka_stream(spark, servers, topic, group, **since)
    return read_table_stream(spark, root, "frame_messages", schemas.MESSAGES, max_files)


def _run(spark: SparkSession, root: str | None, name: str, start) -> str:
    """Run a stream to its end; its shuffles have as many tasks as the stored records of ``root``, if given, call for."""
    work = new_work_dir(spark, name)
    with state_partitions(spark, task_count(read_messages(spark, root)) if root else None):
        qs = start(os.path.join(work, "out"), os.path.join(work, "checkpoint"))
    J.run_until_done(*(qs if isinstance(qs, list) else [qs]))
    return os.path.join(work, "out")


def _in_parts(spark: SparkSession, root: str, work: str) -> tuple[str, int]:
    """``root``, or ``work`` with the frame records dealt into parts if they are few files, and a quarter of the number of files.

    A table of one file would be one micro-batch, with no input left after it; one file per micro-batch
    would leave most cores idle in a table of many.
    """
    messages = read_messages(spark, root)
    files = len(messages.inputFiles())
    if files < 4:
        files = max(4, task_count(messages))
        messages.repartition(files).write.parquet(os.path.join(work, "frame_messages.parquet"))
        root = work
    return root, files // 4


def stream_face_count(spark: SparkSession, root: str) -> DataFrame:
    """Faces in every valid frame of the stream, zero included, emitted once per frame."""
    m = model(spark, root)
    out = _run(spark, root, "stream-face-count",
               lambda o, c: J.face_counts_stream(message_stream(spark, root), m, o, c, ONCE))
    return spark.read.parquet(out)


def detection_restart_exactly_once(spark: SparkSession, root: str) -> DataFrame:
    """Detections table fed from the stream, which is stopped after its first micro-batch and
    started again on the same checkpoint until the input is exhausted."""
    m = model(spark, root)
    work = new_work_dir(spark, "detections-stream")
    out, ck = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    tasks = task_count(read_messages(spark, root))
    root, files = _in_parts(spark, root, work)
    with state_partitions(spark, tasks):
        q = J.detections_stream(message_stream(spark, root, files), m, out, ck, {"processingTime": "0 seconds"})
    while q.isActive and not q.recentProgress:
        q.awaitTermination(1)
    q.stop()
    with state_partitions(spark, tasks):
        J.run_until_done(J.detections_stream(message_stream(spark, root, files), m, out, ck, ONCE))
    return spark.read.parquet(out)


def stream_frames_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Frames table (partitioned by capture date and camera) and quarantine fed by the stream."""
    out = _run(spark, root, "frames-ingest",
               lambda o, c: J.frames_ingest_stream(message_stream(spark, root), o, c, ONCE))
    return sinks.read_batches(spark, os.path.join(out, "frames"), FRAMES_TABLE_SCHEMA).select(
        "camera_id", "partition", "offset", "frame_ts", "rows", "cols", "type", "pixels",
        "capture_date")


def detect_and_archive_annotated(spark: SparkSession, root: str) -> DataFrame:
    """Annotated PNG per valid frame, rejects quarantined; returns the manifest."""
    m = model(spark, root)
    out = _run(spark, root, "archive-annotated",
               lambda o, c: J.detect_and_archive_stream(message_stream(spark, root), m, o, c,
                                                        ONCE, console=True))
    return sinks.read_batches(spark, os.path.join(out, "manifest"))


def archive_raw_then_detect(spark: SparkSession, root: str, servers: str | None = None,
                            topic: str = "frames", group: str = "frame-archive") -> DataFrame:
    """Raw PNG per valid frame written before detection; returns the manifest with counts.

    Given Kafka ``servers``, the records come from ``topic``, read in the consumer group ``group``.
    """
    m = model(spark, root)
    out = _run(spark, None if servers else root, "archive-raw",
               lambda o, c: J.archive_raw_then_detect_stream(
                   message_stream(spark, root, servers=servers, topic=topic, group=group), m, o, c, ONCE))
    return sinks.read_batches(spark, os.path.join(out, "manifest"))


def stream_late_frames(spark: SparkSession, root: str) -> DataFrame:
    """Valid frames that reached the topic more than a minute after capture."""
    out = _run(spark, root, "late-frames",
               lambda o, c: J.late_frames_stream(message_stream(spark, root), o, c, ONCE))
    return spark.read.parquet(out)


def stream_camera_status_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Streamed frames from unknown, switched-off or retired cameras."""
    cams = read_cameras(spark, root)
    out = _run(spark, root, "camera-status",
               lambda o, c: J.camera_status_stream(message_stream(spark, root), cams, o, c, ONCE))
    return spark.read.parquet(out)


def stream_occupancy_windows(spark: SparkSession, root: str) -> DataFrame:
    """Face occupancy per camera in five-minute windows of capture time."""
    m = model(spark, root)
    out = _run(spark, root, "occupancy",
               lambda o, c: J.occupancy_windows_stream(message_stream(spark, root), m, o, c, ONCE))
    return sinks.read_latest(spark, out, ["camera_id", "window_start"],
                             schema=J.OCCUPANCY_SCHEMA + ", batch_id BIGINT")


def stream_hourly_rates_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Frames per camera over one-hour windows sliding every fifteen minutes."""
    out = _run(spark, root, "hourly-rates",
               lambda o, c: J.hourly_rates_stream(message_stream(spark, root), o, c, ONCE))
    return sinks.read_latest(spark, out, ["camera_id", "window_start"],
                             schema=J.RATE_SCHEMA + ", batch_id BIGINT")


def stream_reject_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per reason in ten-minute windows of arrival time."""
    out = _run(spark, root, "reject-rates",
               lambda o, c: J.reject_rates_stream(message_stream(spark, root), o, c, ONCE))
    return sinks.read_latest(spark, out, ["reason", "window_start"],
                             schema=J.REJECT_SCHEMA + ", batch_id BIGINT")


def stream_feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Silences of more than five minutes in a camera's feed."""
    out = _run(spark, root, "feed-gaps",
               lambda o, c: J.feed_gaps_stream(message_stream(spark, root), o, c, ONCE))
    return sinks.read_latest(spark, out, ["camera_id", "gap_start"], "deleted",
                             schema=J.GAP_SCHEMA + ", batch_id BIGINT")


def stream_presence_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Presence sessions of frames with faces, 30 seconds apart at most."""
    m = model(spark, root)
    out = _run(spark, root, "presence",
               lambda o, c: J.presence_sessions_stream(message_stream(spark, root), m, o, c, ONCE))
    return sinks.read_latest(spark, out, ["camera_id", "session_start"], "deleted",
                             schema=J.SESSION_SCHEMA + ", batch_id BIGINT")


def stream_dedupe_resent(spark: SparkSession, root: str) -> DataFrame:
    """Records kept after dropping producer resends within ten minutes."""
    out = _run(spark, root, "dedupe-resent",
               lambda o, c: J.dedupe_resent_stream(message_stream(spark, root), o, c, ONCE))
    return sinks.read_latest(spark, out, ["partition", "offset"], "deleted",
                             schema=J.RESENT_SCHEMA + ", batch_id BIGINT")


def frames_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Records and valid frames in each micro-batch of the stream."""
    out = _run(spark, root, "frames-per-batch",
               lambda o, c: J.frames_per_batch_stream(message_stream(spark, root), o, c, ONCE))
    return sinks.read_batches(spark, out).orderBy("batch")


def camera_wall(spark: SparkSession, root: str) -> DataFrame:
    """Each camera's newest frame with its faces marked, kept current batch by batch."""
    work = new_work_dir(spark, "camera-wall")
    wall = LiveTable(spark, os.path.join(work, "wall"), ["camera_id"], J.WALL_SCHEMA)
    m = model(spark, root)
    J.run_until_done(J.camera_wall_stream(message_stream(spark, root), m, wall, os.path.join(work, "checkpoint"), ONCE))
    return wall.read()


def live_history_compact(spark: SparkSession, root: str) -> DataFrame:
    """The table of ``stream_occupancy_windows``, whose history is merged every second batch and at the end."""
    work = new_work_dir(spark, "live-occupancy")
    table = LiveTable(spark, os.path.join(work, "table"), ["camera_id", "window_start"], J.OCCUPANCY_SCHEMA)
    m = model(spark, root)
    tasks = task_count(read_messages(spark, root))
    messages = message_stream(spark, *_in_parts(spark, root, work))
    with state_partitions(spark, tasks):
        query = J.live_table_stream(J.occupancy_windows(messages, m), table, os.path.join(work, "checkpoint"), ONCE, merge_every=2)
    J.run_until_done(query)
    table.merge()
    table.clean()
    return table.read()


def arrived_frames(sent: DataFrame, received: DataFrame) -> DataFrame:
    """The frames of ``received`` that were sent, each as often as it was sent.

    Raises RuntimeError if a frame of ``sent`` is missing or changed.  Both have camera_id, frame_ts, rows,
    cols, type and pixels; frames are compared by these, the pixels by their SHA-256.  More copies than
    were sent come from retries and are dropped.
    """
    same = ["camera_id", "frame_ts", "rows", "cols", "type", "digest"]
    counts = sent.withColumn("digest", F.sha2("pixels", 256)).groupBy(*same).agg(F.count("*").alias("n_sent"))
    received = received.withColumn("digest", F.sha2("pixels", 256))
    both = (counts.select(*same, "n_sent", F.lit(0).alias("n_here"))
            .union(received.select(*same, F.lit(0), F.lit(1))).groupBy(*same).agg(F.sum("n_sent").alias("n_sent"), F.sum("n_here").alias("n_here")))
    both = materialize(both.filter("n_sent > 0"))
    lost = both.agg(F.coalesce(F.sum(F.greatest(F.col("n_sent") - F.col("n_here"), F.lit(0))), F.lit(0))).first()[0]
    if lost:
        raise RuntimeError(f"{lost} frames that were sent did not arrive unchanged")
    copy = F.row_number().over(Window.partitionBy(*same).orderBy("partition", "offset"))
    wanted = both.select(*[F.col(c).alias(f"sent_{c}") for c in same], "n_sent")
    keep = received.select(*same, "partition", "offset").withColumn("copy", copy)
    keep = keep.join(wanted, [F.col(c).eqNullSafe(F.col(f"sent_{c}")) for c in same]).filter("copy <= n_sent").select("partition", "offset")
    return received.drop("digest").join(keep, ["partition", "offset"], "left_semi")


def snapshots_through_topic(spark: SparkSession, root: str, servers: str | None = None, topic: str = "frames",
                            group: str = "snapshot-check") -> DataFrame:
    """Send all readable snapshots to a topic, read it back as a stream, find faces, and fail unless every frame arrived.

    Without Kafka ``servers`` a stored table of records takes the topic's place.
    """
    ensure_utc(spark)
    work, started = new_work_dir(spark, "through-topic"), int(time.time() * 1000)
    images = read_images(spark, root)
    records = PB.image_records(images, topic)
    if servers:
        PB.write_to_kafka(records, servers, compression="gzip")
    else:
        (materialize(records).select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic",
                                     F.spark_partition_id().alias("partition"), F.monotonically_increasing_id().alias("offset"),
                                     F.timestamp_millis(F.lit(started)).alias("timestamp"), F.lit(0).alias("timestampType"))
         .write.parquet(table_path(work, "frame_messages")))
    m = model(spark, root)
    stream = message_stream(spark, work, servers=servers, topic=topic, group=group, since_ms=started)
    with state_partitions(spark):
        query = J.received_frames_stream(stream, m, os.path.join(work, "received"), os.path.join(work, "checkpoint"), ONCE)
    J.run_until_done(query)
    received = sinks.read_batches(spark, os.path.join(work, "received", "frames"))
    return (arrived_frames(image_frames(images), received)
            .select("camera_id", "frame_ts", "rows", "cols", "type", "pixels", "face_count"))
