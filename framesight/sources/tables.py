"""Table and stream readers.

Every reader returns a DataFrame with only the columns the caller asks for
projected late, so Catalyst prunes the Parquet scan and pushes filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from framesight import schemas
from framesight.session import ensure_utc


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(root, name))


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """Frame records in the Kafka source's shape."""
    return read_table(spark, root, "frame_messages")


def read_images(spark: SparkSession, root: str) -> DataFrame:
    """Rows of an image source: origin, height, width, nChannels, mode, data."""
    return read_table(spark, root, "image_frames")


def read_cameras(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cameras")


def read_cascade_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cascade_files")


def read_patches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "face_patches")


def read_message_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream archived frame records from Parquet files under ``path``."""
    reader = spark.readStream.schema(schemas.MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, root: str, name: str, schema,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table ``<root>/<name>.parquet``, a single file or a folder of part files."""
    ensure_utc(spark)
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if any(f.endswith(f"/{name}.parquet") for f in files):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)  # a stream reads folders only
    return reader.parquet(path)


def image_folder(spark: SparkSession, path: str, drop_invalid: bool = False) -> DataFrame:
    """Read image files with Spark's ``image`` source, flattened to image rows."""
    df = (spark.read.format("image").option("dropInvalid", str(drop_invalid).lower())
          .load(path))
    return df.select("image.origin", "image.height", "image.width",
                     "image.nChannels", "image.mode", "image.data")


def _kafka_options(bootstrap_servers: str, topic: str, group_id: str | None,
                   max_partition_fetch_bytes: int, max_poll_records: int | None,
                   extra: dict | None) -> dict:
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "kafka.max.partition.fetch.bytes": str(max_partition_fetch_bytes),
    }
    if max_poll_records:
        opts["kafka.max.poll.records"] = str(max_poll_records)
    if group_id:
        opts["kafka.group.id"] = group_id
    opts.update(extra or {})
    return opts


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 group_id: str | None = None, starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None,
                 min_partitions: int | None = None,
                 max_partition_fetch_bytes: int = 2 * 1024 * 1024,
                 max_poll_records: int | None = 350,
                 extra: dict | None = None) -> DataFrame:
    """Subscribe to a frame topic as a stream (needs the Kafka connector on the classpath).

    Fetches up to 2 MiB per partition and 350 records per poll by default, so a
    single large frame fits one fetch.  ``min_partitions`` spreads a topic with
    few partitions over more tasks; ``max_offsets_per_trigger`` bounds a batch.
    """
    opts = _kafka_options(bootstrap_servers, topic, group_id, max_partition_fetch_bytes,
                          max_poll_records, extra)
    opts["startingOffsets"] = starting_offsets
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return spark.readStream.format("kafka").options(**opts).load()


def kafka_batch(spark: SparkSession, bootstrap_servers: str, topic: str,
                starting_offsets: str = "earliest", ending_offsets: str = "latest",
                extra: dict | None = None) -> DataFrame:
    """Read a bounded range of a frame topic as a batch DataFrame."""
    opts = _kafka_options(bootstrap_servers, topic, None, 2 * 1024 * 1024, None, extra)
    opts.update(startingOffsets=starting_offsets, endingOffsets=ending_offsets)
    return spark.read.format("kafka").options(**opts).load()
