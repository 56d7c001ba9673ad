"""Skew-safe ordered helpers against straightforward pandas versions, with a hot key."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from framesight.operators.ordered import runs, top_k_per_group, with_previous
from framesight.operators.tracks import face_tracks
from framesight.operators import tracks
from framesight.session import materialize


def make_rows(seed=7, n=600):
    rng = np.random.default_rng(seed)
    base = dt.datetime(2026, 5, 4)
    cams = rng.choice(["hot", "a", "b", None], n, p=[0.6, 0.2, 0.15, 0.05])
    secs = np.sort(rng.integers(0, 5 * 3600, n))
    return pd.DataFrame({"camera_id": cams, "ts": [base + dt.timedelta(seconds=int(s)) for s in secs],
                         "partition": rng.integers(0, 3, n).astype("int32"),
                         "offset": np.arange(n, dtype="int64"),
                         "v": rng.integers(0, 3, n).astype("int32")})


def test_with_previous_matches_lag(spark):
    pdf = make_rows()
    df = spark.createDataFrame(pdf)
    got = with_previous(df, ["camera_id"], ["ts", "partition", "offset"], ["v", "offset"], ts="ts",
                        bucket_width="30 minutes")
    got = {r["offset"]: (r["prev_v"], r["prev_offset"]) for r in got.collect()}
    exp = {}
    for _, g in pdf.sort_values(["ts", "partition", "offset"]).groupby("camera_id", dropna=False):
        prev = None
        for r in g.itertuples():
            exp[r.offset] = (None, None) if prev is None else (prev.v, prev.offset)
            prev = r
    assert got == exp


def test_runs_match_brute_force(spark):
    pdf = make_rows(seed=3).dropna(subset=["camera_id"])
    pdf = pdf.drop_duplicates(["camera_id", "ts"])
    df = spark.createDataFrame(pdf)
    got = sorted(tuple(r) for r in runs(df, ["camera_id"], "ts", ["v"], "20 minutes").collect())
    exp = []
    for cam, g in pdf.sort_values("ts").groupby("camera_id"):
        start = prev = None
        n = 0
        for r in g.itertuples():
            if prev is not None and r.v == prev.v:
                n += 1
            else:
                if prev is not None:
                    exp.append((cam, start, prev.ts.to_pydatetime(), n))
                start, n = r.ts.to_pydatetime(), 1
            prev = r
        exp.append((cam, start, prev.ts.to_pydatetime(), n))
    assert got == sorted(exp)


def test_top_k_matches_sort(spark):
    pdf = make_rows(seed=5)
    df = spark.createDataFrame(pdf)
    got = top_k_per_group(df, ["camera_id"], [F.col("v").desc(), F.col("offset").asc()], 3,
                          salt_buckets=8, salt_cols=["offset"])
    got = sorted((r["camera_id"] or "", r["rank"], r["offset"]) for r in got.collect())
    exp = []
    for cam, g in pdf.groupby("camera_id", dropna=False):
        top = g.sort_values(["v", "offset"], ascending=[False, True]).head(3)
        exp += [(cam if isinstance(cam, str) else "", i + 1, int(o)) for i, o in enumerate(top["offset"])]
    assert got == sorted(exp)


def test_face_tracks_match_brute_force(spark):
    # Made-up detections: two cameras, faces drifting across frames one second apart,
    # a gap longer than three seconds, and an hour boundary inside a track.
    base = dt.datetime(2026, 5, 4, 10, 59, 50)
    rows = []
    rng = np.random.default_rng(11)
    for cam, n in [("hot", 40), ("b", 12)]:
        for i in range(n):
            ts = base + dt.timedelta(seconds=i + (10 if i >= 25 else 0))
            faces = []
            if i % 9 != 4:
                faces.append(dict(x=10 + int(rng.integers(0, 3)), y=10, width=30, height=30, neighbors=3))
            if i % 5 < 3:
                faces.append(dict(x=60, y=12 + int(rng.integers(0, 2)), width=32, height=32, neighbors=4))
            rows.append((cam, 0 if cam == "hot" else 1, i, ts, faces))
    df = spark.createDataFrame(rows, "camera_id string, partition int, offset long, frame_ts timestamp, "
                               "faces array<struct<x:int,y:int,width:int,height:int,neighbors:int>>")
    got = sorted(tuple(r) for r in face_tracks(df, bucket_width="1 hour").collect())
    parent = {}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    frames = sorted(rows, key=lambda r: (r[0], r[3], r[1], r[2]))
    for r in frames:
        for j, _ in enumerate(r[4]):
            parent[(r[3], r[1], r[2], j)] = (r[3], r[1], r[2], j)
    for a, b in zip(frames, frames[1:]):
        if a[0] != b[0] or (b[3] - a[3]).total_seconds() > 3:
            continue
        for i, fa in enumerate(a[4]):
            for j, fb in enumerate(b[4]):
                ix = max(0, min(fa["x"] + fa["width"], fb["x"] + fb["width"]) - max(fa["x"], fb["x"]))
                iy = max(0, min(fa["y"] + fa["height"], fb["y"] + fb["height"]) - max(fa["y"], fb["y"]))
                inter = ix * iy
                union = fa["width"] * fa["height"] + fb["width"] * fb["height"] - inter
                if inter * 2 >= union:
                    ra, rb = find((a[3], a[1], a[2], i)), find((b[3], b[1], b[2], j))
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    cams = {(r[3], r[1], r[2]): r[0] for r in rows}
    tracks = {}
    for k in parent:
        tracks.setdefault(find(k), []).append(k)
    exp = []
    for root, members in tracks.items():
        exp.append((cams[root[:3]], root[1], root[2], root[3], min(m[0] for m in members),
                    max(m[0] for m in members), len(members), len({m[:3] for m in members})))
    assert got == sorted(exp)


def test_tracks_are_built_by_several_tasks(spark, monkeypatch):
    """The faces of many cameras are few bytes, which adaptive execution would give to one task."""
    tasks = []
    monkeypatch.setattr(tracks, "materialize", lambda df: tasks.append(df.rdd.getNumPartitions()) or materialize(df))
    face = "array(named_struct('x', 1, 'y', 1, 'width', 30, 'height', 30, 'neighbors', 3))"
    frames = spark.range(40).selectExpr("concat('cam-', id % 20) AS camera_id", "0 AS partition", "id AS offset",
                                        "timestamp_seconds(id div 20) AS frame_ts", f"{face} AS faces")
    found = tracks.face_tracks(frames)
    assert found.filter("n_faces = 2").count() == 20
    assert tasks[-1] > 1
