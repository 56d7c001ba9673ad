"""Face tracks: faces linked across a camera's consecutive frames.

Faces in consecutive frames (at most ``max_gap`` apart) are linked when their
boxes overlap with intersection-over-union ≥ 0.5; tracks are the connected
components.  Components are found per (camera, time bucket) with a union-find
in pandas, then the few links that cross bucket edges are resolved per camera,
so no task ever holds a whole camera's history.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesight.operators.ordered import DEFAULT_BUCKET, time_bucket, with_previous
from framesight.session import materialize

_KEY = ["partition", "offset", "face_idx"]


def _union_find(nodes: list, edges: list) -> dict:
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            if rb < ra:
                ra, rb = rb, ra
            parent[rb] = ra
    return {n: find(n) for n in nodes}


def _local_components(pdf: pd.DataFrame) -> pd.DataFrame:
    verts = pdf[pdf["kind"] == 0]
    edges = pdf[pdf["kind"] == 1]
    nodes = list(zip(verts["ts"], verts["p"], verts["o"], verts["i"]))
    order = {n: (n[0], n[1], n[2], n[3]) for n in nodes}
    by_key = {(n[1], n[2], n[3]): n for n in nodes}
    es = [(by_key[(a, b, c)], by_key[(d, e, f)])
          for a, b, c, d, e, f in zip(edges["p"], edges["o"], edges["i"],
                                      edges["p2"], edges["o2"], edges["i2"])
          if (a, b, c) in by_key and (d, e, f) in by_key]
    root = _union_find(sorted(nodes, key=order.get), es)
    r = [root[n] for n in nodes]
    return pd.DataFrame({
        "camera_id": verts["camera_id"].values, "p": verts["p"].values,
        "o": verts["o"].values, "i": verts["i"].values,
        "rp": [x[1] for x in r], "ro": [x[2] for x in r], "ri": [x[3] for x in r],
        "rts": [x[0] for x in r],
    })


def _global_components(pdf: pd.DataFrame) -> pd.DataFrame:
    a = list(zip(pdf["ats"], pdf["ap"], pdf["ao"], pdf["ai"]))
    b = list(zip(pdf["bts"], pdf["bp"], pdf["bo"], pdf["bi"]))
    root = _union_find(sorted(set(a) | set(b)), list(zip(a, b)))
    keys = sorted(root)
    return pd.DataFrame({
        "camera_id": pdf["camera_id"].iloc[0],
        "rp": [k[1] for k in keys], "ro": [k[2] for k in keys], "ri": [k[3] for k in keys],
        "gts": [root[k][0] for k in keys], "gp": [root[k][1] for k in keys],
        "go": [root[k][2] for k in keys], "gi": [root[k][3] for k in keys],
    })


def face_tracks(detected: DataFrame, max_gap_seconds: float = 3.0, min_iou: float = 0.5,
                bucket_width: str = DEFAULT_BUCKET) -> DataFrame:
    """Tracks from frames with a ``faces`` array (camera_id, partition, offset, frame_ts, faces).

    One row per track: camera_id, first_partition, first_offset, first_face_idx,
    track_start, track_end, n_faces, n_frames.
    """
    fr = detected.filter(F.col("camera_id").isNotNull()).select(
        "camera_id", "partition", "offset", "frame_ts", "faces")
    fr = with_previous(fr, ["camera_id"], ["frame_ts", "partition", "offset"],
                       ["partition", "offset", "frame_ts", "faces"], ts="frame_ts",
                       bucket_width=bucket_width)
    fr = materialize(fr.withColumn("_b", time_bucket(F.col("frame_ts"), bucket_width))
                     .withColumn("_pb", time_bucket(F.col("prev_frame_ts"), bucket_width)))
    verts = fr.select("camera_id", "_b", "frame_ts", "partition", "offset",
                      F.posexplode("faces").alias("face_idx", "f"))
    linked = fr.filter(F.col("prev_frame_ts").isNotNull()
                       & (F.expr("unix_micros(frame_ts) - unix_micros(prev_frame_ts)")
                          <= int(max_gap_seconds * 1_000_000)))
    pairs = (linked.select("camera_id", "_b", "_pb", "frame_ts", "partition", "offset",
                           "prev_frame_ts", "prev_partition", "prev_offset", "prev_faces",
                           F.posexplode("faces").alias("bi", "bf"))
             .select("*", F.posexplode("prev_faces").alias("ai", "af")))
    ix = F.greatest(F.least(F.col("af.x") + F.col("af.width"), F.col("bf.x") + F.col("bf.width"))
                    - F.greatest("af.x", "bf.x"), F.lit(0)).cast("bigint")
    iy = F.greatest(F.least(F.col("af.y") + F.col("af.height"), F.col("bf.y") + F.col("bf.height"))
                    - F.greatest("af.y", "bf.y"), F.lit(0)).cast("bigint")
    inter = ix * iy
    union = (F.col("af.width").cast("bigint") * F.col("af.height")
             + F.col("bf.width").cast("bigint") * F.col("bf.height") - inter)
    edges = pairs.filter(inter >= F.lit(min_iou) * union)

    vt = verts.select("camera_id", "_b", F.lit(0).alias("kind"), F.col("frame_ts").alias("ts"),
                      F.col("partition").alias("p"), F.col("offset").alias("o"),
                      F.col("face_idx").cast("int").alias("i"),
                      F.lit(None).cast("int").alias("p2"), F.lit(None).cast("bigint").alias("o2"),
                      F.lit(None).cast("int").alias("i2"))
    inner = edges.filter(F.col("_b") == F.col("_pb")).select(
        "camera_id", "_b", F.lit(1).alias("kind"), F.col("frame_ts").alias("ts"),
        F.col("partition").alias("p"), F.col("offset").alias("o"), F.col("bi").cast("int").alias("i"),
        F.col("prev_partition").alias("p2"), F.col("prev_offset").alias("o2"),
        F.col("ai").cast("int").alias("i2"))
    local_schema = ("camera_id string, p int, o bigint, i int, rp int, ro bigint, ri int, "
                    "rts timestamp")
    # Few bytes but much work: a fixed number of tasks keeps adaptive execution from merging them into one.
    tasks = int(detected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local = materialize(vt.unionByName(inner).repartition(tasks, "camera_id", "_b")
                        .groupBy("camera_id", "_b").applyInPandas(_local_components, local_schema))

    cross = edges.filter(F.col("_b") != F.col("_pb"))
    la = local.select(F.col("camera_id").alias("ca"), F.col("p").alias("xp"), F.col("o").alias("xo"),
                      F.col("i").alias("xi"), F.col("rts").alias("ats"), F.col("rp").alias("ap"),
                      F.col("ro").alias("ao"), F.col("ri").alias("ai_"))
    lb = local.select(F.col("camera_id").alias("cb"), F.col("p").alias("yp"), F.col("o").alias("yo"),
                      F.col("i").alias("yi"), F.col("rts").alias("bts"), F.col("rp").alias("bp"),
                      F.col("ro").alias("bo"), F.col("ri").alias("bi_"))
    ce = (cross.select("camera_id", "prev_partition", "prev_offset", F.col("ai").cast("int").alias("ai"),
                       "partition", "offset", F.col("bi").cast("int").alias("bi"))
          .join(la, (F.col("prev_partition") == F.col("xp")) & (F.col("prev_offset") == F.col("xo"))
                & (F.col("ai") == F.col("xi")))
          .join(lb, (F.col("partition") == F.col("yp")) & (F.col("offset") == F.col("yo"))
                & (F.col("bi") == F.col("yi")))
          .select("camera_id", "ats", "ap", "ao", F.col("ai_").alias("ai"),
                  "bts", "bp", "bo", F.col("bi_").alias("bi")))
    glob_schema = ("camera_id string, rp int, ro bigint, ri int, gts timestamp, gp int, "
                   "go bigint, gi int")
    glob = ce.groupBy("camera_id").applyInPandas(_global_components, glob_schema)
    g = glob.select(F.col("camera_id").alias("gc"), F.col("rp").alias("grp"), F.col("ro").alias("gro"),
                    F.col("ri").alias("gri"), "gts", "gp", "go", "gi")
    faces = local.join(vt.filter("kind = 0").select("p", "o", "i", "ts"), ["p", "o", "i"])
    faces = faces.join(g, (F.col("camera_id") == F.col("gc")) & (F.col("rp") == F.col("grp"))
                       & (F.col("ro") == F.col("gro")) & (F.col("ri") == F.col("gri")), "left")
    faces = faces.select("camera_id", "p", "o", "i", "ts",
                         F.coalesce("gp", "rp").alias("tp"), F.coalesce("go", "ro").alias("to"),
                         F.coalesce("gi", "ri").alias("ti"))
    return (faces.groupBy("camera_id", "tp", "to", "ti")
            .agg(F.min("ts").alias("track_start"), F.max("ts").alias("track_end"),
                 F.count(F.lit(1)).alias("n_faces"),
                 F.count_distinct("p", "o").alias("n_frames"))
            .select("camera_id", F.col("tp").alias("first_partition"),
                    F.col("to").alias("first_offset"), F.col("ti").alias("first_face_idx"),
                    "track_start", "track_end", "n_faces", "n_frames"))
