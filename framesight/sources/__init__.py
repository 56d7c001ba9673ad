"""Readers for frame records, image rows, the camera registry and model files."""

from framesight.sources.tables import (
    image_folder, kafka_batch, kafka_stream, read_cameras, read_cascade_files, read_images,
    read_message_stream, read_messages, read_patches, read_table, read_table_stream,
)

__all__ = [
    "image_folder", "kafka_batch", "kafka_stream", "read_cameras", "read_cascade_files",
    "read_images", "read_message_stream", "read_messages", "read_patches", "read_table",
    "read_table_stream",
]
