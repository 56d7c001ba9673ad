"""Cut a camera's footage around the faces in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesight.operators.ordered import with_nearest, with_number, with_previous
from framesight.session import materialize

ORDER = ["frame_ts", "partition", "offset"]


def face_clips(counted: DataFrame, seconds: float = 5.0) -> DataFrame:
    """Frames within ``seconds`` of a frame with faces, grouped into clips.

    ``counted`` has the columns camera_id, topic, partition, offset, frame_ts, rows, cols, type, digest (of
    the pixels) and face_count.  Frames without a camera_id are left out, and of equal frames of a camera
    only the first record counts.  Two frames with faces belong to one clip if the spans around them overlap or
    touch.  Returns these columns but for the digest, with clip (time of the clip's first face), clip_start
    (time of its first frame) and frame_no.
    """
    reach = int(seconds * 1_000_000)
    us = F.unix_micros
    same = ["camera_id", "frame_ts", "rows", "cols", "type", "digest"]
    frames = (counted.filter("camera_id is not null").groupBy(*same)
              .agg(F.min(F.struct("partition", "offset", "topic", "face_count")).alias("r")).select(*same[:5], "r.*"))
    faces = with_previous(frames.filter("face_count > 0"), ["camera_id"], ORDER, ["frame_ts"], ts="frame_ts")
    first = F.col("prev_frame_ts").isNull() | (us("frame_ts") - us("prev_frame_ts") > 2 * reach)
    marked = (faces.withColumn("face", F.col("frame_ts")).withColumn("opening", F.when(first, F.col("frame_ts"))).drop("prev_frame_ts")
              .unionByName(frames.filter("face_count = 0"), allowMissingColumns=True))
    marked = with_nearest(materialize(marked), ["camera_id"], ORDER, {"face_before": "face", "clip_before": "opening"}, "frame_ts")
    marked = with_nearest(marked, ["camera_id"], ORDER, {"face_after": "face", "clip_after": "opening"}, "frame_ts", later=True)
    coming = F.when(F.col("face_after") == F.col("clip_after"), F.col("clip_after")).otherwise(F.col("clip_before"))
    clip = (F.when(us("frame_ts") - us("face_before") <= reach, F.col("clip_before"))
            .when(us("face_after") - us("frame_ts") <= reach, coming))
    inside = materialize(marked.withColumn("clip", clip).filter("clip is not null").select(*frames.columns, "clip"))
    starts = inside.groupBy("camera_id", "clip").agg(F.min("frame_ts").alias("clip_start"))
    return with_number(inside, ["camera_id", "clip"], ORDER, "frame_no", "frame_ts").join(starts, ["camera_id", "clip"])
