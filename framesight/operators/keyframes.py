"""Thin a camera's footage: keep a frame only if it shows something new.

Each frame is compared with the last one kept, so every decision depends on the ones before it.  Still
no task works through a whole camera.  Every hour is first thinned on its own, as if its first frame
were kept.  Then a small table, with two pictures for each hour, puts the hours of a camera in order.
Given the frame that is carried into an hour,

* the hour's own result holds if its first frame is new compared with the carried one;
* nothing in the hour is kept if the distance to its first frame, plus the largest distance from that
  one to any frame of the hour, is within the threshold (distances obey the triangle inequality);
* otherwise the hour is thinned again with the carried frame, and the order is gone through once more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from framesight.operators.decode import RECORD_KEY
from framesight.operators.image import gray_bytes
from framesight.operators.ordered import time_bucket
from framesight.session import materialize
from framesight.schemas import parse_ddl

_RECORD = "STRUCT<topic: STRING, partition: INT, offset: BIGINT>"
_PICTURE = f"STRUCT<record: {_RECORD}, rows: INT, cols: INT, gray: BINARY>"
# An hour thinned with one carried frame (null: none).  leading: frames skipped before the first kept
# one; reach: largest distance from the first frame, null if the size changes; last: last kept frame.
_THINNED = (f"camera_id STRING, hour TIMESTAMP, carried {_RECORD}, frames BIGINT, leading BIGINT, reach BIGINT, first {_PICTURE}, last {_PICTURE}, "
            f"kept ARRAY<STRUCT<record: {_RECORD}, frame_ts: TIMESTAMP, difference: DOUBLE, skipped: BIGINT>>")
# What holds for an hour: the result for ``using``, with the first frame's difference; or, if
# ``passed``, that nothing is kept.  ``again`` holds the frame to thin the hour with once more.
_ORDERED = f"camera_id STRING, hour TIMESTAMP, carried {_RECORD}, using {_RECORD}, passed BOOLEAN, difference DOUBLE, again {_PICTURE}"


def distance(a: dict, b: dict) -> int | None:
    """Sum of the differences of all gray levels; None if the sizes differ."""
    if (a["rows"], a["cols"]) != (b["rows"], b["cols"]):
        return None
    x, y = (np.frombuffer(f["gray"], np.uint8).astype(np.int16) for f in (a, b))
    return int(np.abs(x - y).sum(dtype=np.int64))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: column[k].as_py() for name, column in zip(batch.schema.names, batch.columns)}


def _thin_hours(threshold: float):
    """Thin each hour; a carried frame comes first in its hour and has no time."""
    schema = to_arrow_schema(parse_ddl(_THINNED))

    def thin(batches):
        for (camera, hour), frames in groupby(_rows(batches), lambda r: (r["camera_id"], r["hour"])):
            last = first = carried = None
            kept, n, leading, reach = [], 0, 0, 0
            for f in frames:
                if f["frame_ts"] is None:
                    last, carried = f, f["record"]
                    continue
                n += 1
                first = first or f
                away = distance(f, first)
                reach = None if reach is None or away is None else max(reach, away)
                d, size = last and distance(f, last), f["rows"] * f["cols"]
                if d is None or d > threshold * size:
                    kept.append(dict(record=f["record"], frame_ts=f["frame_ts"], difference=None if d is None else d / size, skipped=0))
                    last = f
                elif kept:
                    kept[-1]["skipped"] += 1
                else:
                    leading += 1
            picture = lambda f: {k: f[k] for k in ("record", "rows", "cols", "gray")}
            yield pa.RecordBatch.from_pylist([dict(camera_id=camera, hour=hour, carried=carried, frames=n, leading=leading, reach=reach,
                                                   first=picture(first), last=picture(last), kept=kept)], schema)

    return thin


def _order_hours(threshold: float):
    """Go through the hours of each camera and decide which result holds for the frame carried in."""
    schema = to_arrow_schema(parse_ddl(_ORDERED))

    def order(batches):
        camera = last = None
        for (now, hour), results in groupby(_rows(batches), lambda r: (r["camera_id"], r["hour"])):
            if now != camera:
                camera, last = now, None
            results = list(results)
            own = next(r for r in results if r["carried"] is None)
            carried = last and last["record"]
            out = dict(camera_id=camera, hour=hour, carried=carried, using=None, passed=False, difference=None, again=None)
            if last is None:
                last = own["last"]
            elif tried := next((r for r in results if r["carried"] == carried), None):
                out["using"], last = carried, tried["last"]
            else:
                d, size = distance(own["first"], last), last["rows"] * last["cols"]
                if d is None or d > threshold * size:
                    out["difference"], last = None if d is None else d / size, own["last"]
                elif own["reach"] is not None and d + own["reach"] <= threshold * size:
                    out["passed"] = True
                else:
                    out["again"], last = last, own["last"]  # most likely; checked in the next round
            yield pa.RecordBatch.from_pylist([out], schema)

    return order


def key_frames(frames: DataFrame, threshold: float = 8.0) -> DataFrame:
    """The frames that show something new: topic, partition, offset, camera_id, frame_ts, difference, n_skipped.

    Per camera, by frame_ts, partition and offset, a frame is kept if its size differs from that of the
    last kept one, or if the mean difference of their gray levels is above ``threshold``.  ``difference`` is null for a
    camera's first frame and after a change of size; ``n_skipped`` counts the frames up to the next
    kept one.  Frames without a camera_id are left out.
    """
    record = F.struct(*RECORD_KEY).alias("record")
    footage = materialize(frames.filter("camera_id is not null")
                          .select("camera_id", time_bucket(F.col("frame_ts")).alias("hour"), "frame_ts", record, "rows", "cols",
                                  gray_bytes(*[F.col(c) for c in ("pixels", "rows", "cols", "type")]).alias("gray")))

    def thinned(rows):
        # By text of the hour, so that no earlier partitioning, which might split a busy hour, is reused.
        return materialize(rows.repartition("camera_id", F.col("hour").cast("string"))
                           .sortWithinPartitions("camera_id", "hour", F.col("frame_ts").asc_nulls_first(), "record.partition", "record.offset", "record.topic")
                           .mapInArrow(_thin_hours(threshold), _THINNED))

    results = thinned(footage)
    while True:
        order = materialize(results.drop("kept").repartition("camera_id").sortWithinPartitions("camera_id", "hour")
                            .mapInArrow(_order_hours(threshold), _ORDERED))
        again = order.filter("again is not null").select("camera_id", "hour", F.lit(None).cast("timestamp").alias("frame_ts"), "again.*")
        if again.isEmpty():
            break
        hours = footage.join(again.select("camera_id", "hour"), ["camera_id", "hour"], "left_semi")
        results = results.unionByName(thinned(hours.unionByName(again)))

    held = order.join(results.withColumnRenamed("carried", "with"), ["camera_id", "hour"]).filter(F.col("using").eqNullSafe(F.col("with")))
    skipped = (held.filter("carried is not null").groupBy(F.col("carried").alias("record"))
               .agg(F.sum(F.when(F.col("passed"), F.col("frames")).otherwise(F.col("leading"))).alias("later")))
    kept = held.filter("not passed").select("camera_id", "using", F.col("difference").alias("first_difference"), F.posexplode("kept").alias("k", "f"))
    opening = (F.col("k") == 0) & F.col("using").isNull()
    return (kept.select("f.record", "camera_id", "f.frame_ts", F.when(opening, F.col("first_difference")).otherwise(F.col("f.difference")).alias("difference"), "f.skipped")
            .join(skipped, "record", "left")
            .select("record.*", "camera_id", "frame_ts", "difference", (F.col("skipped") + F.coalesce("later", F.lit(0))).alias("n_skipped")))
