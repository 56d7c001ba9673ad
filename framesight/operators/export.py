"""PNG snapshot export, written by executors.

Spark's ``image`` source reads PNGs but cannot write them, so frames are
wrapped as PNG here (gray stays gray, BGR becomes RGB, BGRA becomes RGBA) and
written straight from the tasks to a shared folder.  Names are deterministic
(camera folder, 'WebCam-<epoch ms>', partition and offset), and each file is
written under a temporary name and then renamed, so a retried task overwrites
its own files and two frames of one camera in the same millisecond both
survive.
"""

from __future__ import annotations

from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from framesight.functions import pixels as P
from framesight.storage import write_file

UNKNOWN_CAMERA = "_unknown"


def camera_folder(camera_id) -> str:
    """A safe, reversible folder name for a camera id (NULL → '_unknown')."""
    if camera_id is None or camera_id != camera_id:
        return UNKNOWN_CAMERA
    name = quote(str(camera_id), safe="")
    if name in ("", ".", "..") or name.startswith("_"):
        name = "%{:02X}".format(ord(name[0])) + name[1:] if name else "%00"
    return name


def snapshot_path(camera_id, epoch_ms: int, partition: int, offset: int) -> str:
    return f"{camera_folder(camera_id)}/WebCam-{epoch_ms}-p{partition}-o{offset}.png"


def _epoch_ms(ts) -> int:
    return int(pd.Timestamp(ts).value // 1_000_000)


def write_pngs(frames: DataFrame, root: str, annotate: bool, keep_pixels: bool = False) -> DataFrame:
    """Write one PNG per frame under ``root`` and return the frames with ``path``
    (relative to ``root``) and ``n_bytes``.

    With ``annotate`` the frame's ``faces`` are drawn first.  ``keep_pixels``
    passes the pixels on, for work that follows the export.  A column ``path`` of
    ``frames`` names the files instead of camera, time and record.
    """
    has_faces, named = "faces" in frames.columns, "path" in frames.columns
    base = ["camera_id", "partition", "offset", "frame_ts", "rows", "cols", "type"]
    cols = base + (["faces"] if has_faces else []) + ["pixels"]
    src = frames.select(*cols, *(["path"] if named else []))
    out_fields = [f for f in src.schema.fields if f.name != "path" and (keep_pixels or f.name != "pixels")]
    schema = T.StructType(out_fields + [T.StructField("path", T.StringType()),
                                        T.StructField("n_bytes", T.LongType())])

    def write(batches):
        for pdf in batches:
            paths, sizes = [], []
            for r in pdf.itertuples(index=False):
                px = r.pixels
                if annotate and has_faces and r.faces is not None and len(r.faces):
                    img = P.as_image(px, r.rows, r.cols, r.type)
                    boxes = [(f["x"], f["y"], f["width"], f["height"]) for f in r.faces]
                    px = P.annotate(img, boxes).tobytes()
                data = P.encode_png(px, int(r.rows), int(r.cols), int(r.type))
                rel = r.path if named else snapshot_path(r.camera_id, _epoch_ms(r.frame_ts), int(r.partition), int(r.offset))
                write_file(f"{root}/{rel}", data)
                paths.append(rel)
                sizes.append(len(data))
            res = pdf if keep_pixels else pdf.drop(columns=["pixels"])
            yield res.assign(path=paths, n_bytes=sizes)[schema.names]

    return src.mapInPandas(write, schema)
