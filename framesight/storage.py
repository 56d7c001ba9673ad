"""Files on whatever storage a path names: local, HDFS, S3 or GCS."""

from __future__ import annotations

import uuid

from pyarrow import fs


def storage_of(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(uri if ":" in uri.split("/")[0] else f"file://{uri}")


def write_file(uri: str, data: bytes) -> None:
    """Write a file whole: it appears under its name only when complete, replacing an earlier one."""
    files, path = storage_of(uri)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex[:12]}.part"
    with files.open_output_stream(part) as out:
        out.write(data)
    files.move(part, path)
