"""Jobs over the raw topic: inspection, decoding, quarantine and topic health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framesight.operators import decode as D
from framesight.operators import image as I
from framesight.operators.backgrounds import view_changes
from framesight.operators.sequence import lost_frames as find_lost_frames
from framesight.sources.tables import read_table
from framesight.plans.common import checked, frames, reduced_frames
from framesight.session import ensure_utc, new_work_dir
from framesight.sources import read_cameras, read_messages


def topic_inspect(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct record as readable text: topic, partition, offset, key_text, value_text."""
    return D.inspect_topic(read_messages(spark, root))


def envelope_decode(spark: SparkSession, root: str) -> DataFrame:
    """The fixed five-field envelope of every record with a value, flattened to columns."""
    ensure_utc(spark)
    return D.envelope_fields(read_messages(spark, root))


def frame_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed frames with raw pixels for every record that passes all checks."""
    return frames(spark, root).select(*D.FRAME_COLUMNS)


def frame_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every record that cannot be decoded, with the first reason it fails."""
    return D.rejected_records(checked(spark, root)).select("camera_id", "partition", "offset",
                                                           "reason")


def frame_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Shape, type, channel count and payload size of every valid frame."""
    return D.frame_metadata(frames(spark, root))


def image_column(spark: SparkSession, root: str) -> DataFrame:
    """Every valid frame as Spark's image-row struct (gray, or BGR without alpha)."""
    return I.image_column(frames(spark, root))


def envelope_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Top-level envelope fields with their frequency, null count and JSON kinds."""
    return D.field_inventory(read_messages(spark, root))


def json_infer_scan(spark: SparkSession, root: str) -> DataFrame:
    """Archive the envelope texts as JSON lines, then scan the archive with an
    inferred schema; lines that are not JSON land in ``_corrupt_record``.

    Line breaks become spaces first: within JSON they can only stand between its parts."""
    archive = new_work_dir(spark, "envelope-archive")
    (D.dedupe_records(read_messages(spark, root))
     .filter(F.col("value").isNotNull())
     .select(F.translate(F.col("value").cast("string"), "\r\n", "  ").alias("value"))
     .write.mode("overwrite").text(archive))
    return (spark.read.option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .option("samplingRatio", "1.0").json(archive))


def topic_partition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Records, offset range, missing offsets, null keys and time range per topic partition."""
    m = D.dedupe_records(read_messages(spark, root))
    return (m.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count_if(F.col("key").isNull()).alias("null_keys"),
                 F.min("timestamp").alias("min_record_ts"),
                 F.max("timestamp").alias("max_record_ts"))
            .select("topic", "partition", "records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
                    .alias("missing_offsets"),
                    "null_keys", "min_record_ts", "max_record_ts"))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per camera and reason, with first offset and time range."""
    r = D.rejected_records(checked(spark, root))
    return (r.groupBy("camera_id", "reason")
            .agg(F.count(F.lit(1)).alias("n_rejects"), F.min("offset").alias("first_offset"),
                 F.min("record_ts").alias("first_record_ts"),
                 F.max("record_ts").alias("last_record_ts")))


def _delay_ms():
    return F.expr("(unix_micros(record_ts) - unix_micros(frame_ts)) div 1000")


def camera_clock_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per camera: frames, smallest and largest capture-to-record delay, frames ahead."""
    f = frames(spark, root).filter(F.col("camera_id").isNotNull()).select("camera_id",
                                                                          _delay_ms().alias("d"))
    return (f.groupBy("camera_id")
            .agg(F.count(F.lit(1)).alias("frames"), F.min("d").alias("min_delay_ms"),
                 F.max("d").alias("max_delay_ms"), F.count_if(F.col("d") < 0).alias("ahead")))


def delivery_latency_quantiles(spark: SparkSession, root: str,
                               accuracy: int = 10000) -> DataFrame:
    """Per camera: frames and approximate median and 95th percentile of delivery delay."""
    f = frames(spark, root).filter(F.col("camera_id").isNotNull()).select("camera_id",
                                                                          _delay_ms().alias("d"))
    q = F.percentile_approx("d", [0.5, 0.95], accuracy)
    return (f.groupBy("camera_id")
            .agg(F.count(F.lit(1)).alias("n_frames"), q.alias("q"))
            .select("camera_id", "n_frames", F.col("q")[0].cast("bigint").alias("p50_ms"),
                    F.col("q")[1].cast("bigint").alias("p95_ms")))


def distinct_cameras_hourly_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Records and an estimate of distinct senders per UTC hour of record time."""
    ensure_utc(spark)
    m = D.dedupe_records(read_messages(spark, root))
    return (m.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct("key", rsd).alias("approx"))
            .select("hour_start", "records",
                    F.least("approx", "records").cast("bigint").alias("approx_cameras")))


def unknown_camera_messages(spark: SparkSession, root: str) -> DataFrame:
    """Message keys absent from the camera registry, with their traffic."""
    c = checked(spark, root)
    per_key = (c.groupBy(F.col("camera_id").alias("key_text"))
               .agg(F.count(F.lit(1)).alias("n_records"),
                    F.count_if(F.col("reason").isNull()).alias("n_valid"),
                    F.min("record_ts").alias("first_record_ts"),
                    F.max("record_ts").alias("last_record_ts")))
    cams = read_cameras(spark, root).select("camera_id")
    return per_key.join(cams, per_key["key_text"] == cams["camera_id"], "left_anti")


def payload_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Records, value bytes, decoded pixel bytes and largest value per camera and UTC day."""
    c = checked(spark, root)
    valid = F.col("reason").isNull()
    pix = F.col("rows").cast("bigint") * F.col("cols") * F.col("channels")
    return (c.groupBy("camera_id", F.to_date("record_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.coalesce("value_bytes", F.lit(0))).cast("bigint").alias("value_bytes"),
                 F.coalesce(F.sum(F.when(valid, pix)), F.lit(0)).cast("bigint").alias("pixel_bytes"),
                 F.coalesce(F.max("value_bytes"), F.lit(0)).cast("bigint").alias("max_value_bytes")))


def camera_daily_health(spark: SparkSession, root: str) -> DataFrame:
    """Per camera and UTC day: records, valid, rejected, late arrivals, mean gray level."""
    valid = F.col("reason").isNull()
    g = checked(spark, root, lambda c: c.select(
        *D.RECORD_KEY, "camera_id", "record_ts", "frame_ts", "reason", "rows", "cols",
        I.gray_sum(F.col("pixels"), F.col("rows"), F.col("cols"), F.col("type")).alias("gsum")))
    late = valid & (F.expr("unix_micros(record_ts) - unix_micros(frame_ts)") > 60_000_000)
    npx = F.when(valid, F.col("rows").cast("bigint") * F.col("cols"))
    return (g.groupBy("camera_id", F.to_date("record_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(valid).alias("valid"),
                 F.count_if(~valid).alias("rejected"), F.count_if(late).alias("late"),
                 (F.sum(F.when(valid, F.col("gsum"))) / F.sum(npx)).alias("mean_gray")))


def frames_off_spec(spark: SparkSession, root: str) -> DataFrame:
    """Valid frames whose size or type differs from the registry's setting."""
    f = frames(spark, root)
    cams = read_cameras(spark, root).select(
        "camera_id", F.col("height").alias("expected_rows"), F.col("width").alias("expected_cols"),
        F.col("pixel_type").alias("expected_type"))
    j = f.join(cams, "camera_id")
    return (j.filter((F.col("rows") != F.col("expected_rows"))
                     | (F.col("cols") != F.col("expected_cols"))
                     | (F.col("type") != F.col("expected_type")))
            .select("camera_id", "partition", "offset", "frame_ts", "rows", "cols", "type",
                    "expected_rows", "expected_cols", "expected_type"))


def snapshot_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Frames of one camera whose snapshot names would collide (same capture millisecond)."""
    from framesight.functions.envelope import snapshot_name
    f = frames(spark, root).select("camera_id", snapshot_name(F.col("frame_ts")).alias("snapshot_name"),
                                   "offset")
    return (f.groupBy("camera_id", "snapshot_name")
            .agg(F.count(F.lit(1)).alias("n_frames"),
                 F.array_sort(F.collect_list("offset")).alias("offsets"))
            .filter(F.col("n_frames") >= 2))


def frame_grayscale(spark: SparkSession, root: str) -> DataFrame:
    """8-bit grayscale bytes of every valid frame."""
    return I.grayscale(frames(spark, root))


def frame_equalize(spark: SparkSession, root: str) -> DataFrame:
    """Histogram-equalized grayscale bytes of every valid frame."""
    return I.equalize(frames(spark, root))


def frame_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Count of each gray level present in every valid frame."""
    return I.level_counts(frames(spark, root))


def frame_brightness_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per camera and UTC hour: frames and mean, min and max frame brightness."""
    f = reduced_frames(spark, root, lambda f: I.with_brightness(f.filter(F.col("camera_id").isNotNull()))
                       .select(*D.RECORD_KEY, "camera_id", "frame_ts", "brightness"))
    return (f.groupBy("camera_id", F.date_trunc("hour", "frame_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("frames"), F.avg("brightness").alias("mean_brightness"),
                 F.min("brightness").alias("min_brightness"),
                 F.max("brightness").alias("max_brightness")))


def camera_uptime_daily(spark: SparkSession, root: str, max_gap_seconds: int = 300) -> DataFrame:
    """Per camera and UTC day: frames, and the seconds of live feed, i.e. the sum of the
    gaps of at most ``max_gap_seconds`` between consecutive valid frames, each gap counted
    on the day of its earlier frame; ``uptime_share`` is that over a day's 86,400 seconds."""
    from framesight.operators.ordered import with_previous
    f = (frames(spark, root).filter(F.col("camera_id").isNotNull())
         .select("camera_id", "partition", "offset", "frame_ts"))
    p = with_previous(f, ["camera_id"], ["frame_ts", "partition", "offset"], ["frame_ts"],
                      ts="frame_ts")
    gap = F.expr("(unix_micros(frame_ts) - unix_micros(prev_frame_ts)) / 1000000.0")
    live = p.filter(F.col("prev_frame_ts").isNotNull() & (gap <= max_gap_seconds)).select(
        "camera_id", F.to_date("prev_frame_ts").alias("day"), gap.alias("gap"))
    per_day = live.groupBy("camera_id", "day").agg(F.sum("gap").alias("uptime_seconds"))
    counts = f.groupBy("camera_id", F.to_date("frame_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("frames"))
    j = counts.join(per_day, ["camera_id", "day"], "full_outer")
    return j.select("camera_id", "day", F.coalesce("frames", F.lit(0)).alias("frames"),
                    F.coalesce("uptime_seconds", F.lit(0.0)).alias("uptime_seconds"),
                    (F.coalesce("uptime_seconds", F.lit(0.0)) / 86400.0).alias("uptime_share"))


def lost_frames(spark: SparkSession, root: str) -> DataFrame:
    """Frames that were sent but never arrived readable, from gaps in the senders' counters."""
    topics = [read_table(spark, root, name) for name in ("frame_messages", "substream_messages")]
    return find_lost_frames(topics[0].unionByName(topics[1]))


def camera_view_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each camera's daily background picture and how far it is from the one before."""
    return view_changes(frames(spark, root))
