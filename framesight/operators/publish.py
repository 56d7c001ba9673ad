"""Encode frames as canonical envelopes and send them to a topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framesight.functions.envelope import (camera_from_origin, envelope_json,
                                           epoch_ms_from_origin)

# Room for an envelope of a 7680×4320 colour frame.
LARGEST_RECORD = 160 << 20


def frame_records(frames: DataFrame, topic: str, pixels: Column | None = None) -> DataFrame:
    """One record per frame: source_partition, source_offset, key, topic, value."""
    px = pixels if pixels is not None else F.col("pixels")
    return frames.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.col("camera_id").alias("key"), F.lit(topic).alias("topic"),
        envelope_json(F.col("frame_ts"), F.col("rows"), F.col("cols"), F.col("type"), px)
        .alias("value"))


def image_records(images: DataFrame, topic: str = "frames") -> DataFrame:
    """One record per readable image row: origin, key (camera), topic, value."""
    readable = images.filter(F.col("height") > 0)
    ts = F.timestamp_millis(epoch_ms_from_origin(F.col("origin")))
    return readable.select(
        "origin", camera_from_origin(F.col("origin")).alias("key"), F.lit(topic).alias("topic"),
        envelope_json(ts, F.col("height"), F.col("width"), F.col("mode"), F.col("data"))
        .alias("value"))


def kafka_producer_options(bootstrap_servers: str, compression: str | None = None,
                           extra: dict | None = None) -> dict:
    """Producer settings: every replica acknowledges, and a failed send fails the task.

    Records may be up to LARGEST_RECORD bytes; the topic's own limit must allow them, too.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.acks": "all",
        "kafka.retries": "1",
        "kafka.linger.ms": "3",
        "kafka.max.request.size": str(LARGEST_RECORD),
        "kafka.buffer.memory": str(2 * LARGEST_RECORD),
    }
    if compression:
        opts["kafka.compression.type"] = compression
    opts.update(extra or {})
    return opts


def write_to_kafka(records: DataFrame, bootstrap_servers: str, compression: str | None = None,
                   extra: dict | None = None) -> None:
    """Send records (key, value, topic columns) with the Kafka sink; errors fail the job."""
    (records.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic")
     .write.format("kafka").options(**kafka_producer_options(bootstrap_servers, compression, extra))
     .save())


def stream_to_kafka(records: DataFrame, bootstrap_servers: str, checkpoint: str,
                    compression: str | None = None, extra: dict | None = None):
    """Streaming variant of ``write_to_kafka``; returns the StreamingQuery."""
    return (records.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic")
            .writeStream.format("kafka")
            .options(**kafka_producer_options(bootstrap_servers, compression, extra))
            .option("checkpointLocation", checkpoint).start())
