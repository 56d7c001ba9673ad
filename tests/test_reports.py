"""Reports over detections and pixels against plain pandas/NumPy versions."""

import datetime as dt
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
import pytest

from framesight.functions import pixels as P
from framesight.plans import decoding, detection
from framesight.sources import read_cameras
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def fc(spark, odd):
    return detection.face_count(spark, odd).toPandas()


@pytest.fixture(scope="module")
def faces(spark, odd):
    return detection.face_detect(spark, odd).toPandas()


def keyed(df, cols):
    return sorted(tuple(None if (isinstance(v, float) and np.isnan(v)) else v for v in r)
                  for r in df[cols].itertuples(index=False, name=None))


def test_faces_per_camera(spark, odd, fc):
    g = fc.groupby("camera_id", dropna=False)["face_count"]
    exp = [(None if not isinstance(k, str) else k, int(len(v)), int((v > 0).sum()), int(v.sum()),
            int(v.max())) for k, v in g]
    assert sorted(rows_of(detection.faces_per_camera(spark, odd)), key=repr) == sorted(exp, key=repr)


def test_busiest_frames(spark, odd, fc):
    d = fc[(fc.face_count > 0) & fc.camera_id.notna()]
    exp = []
    for cam, g in d.groupby("camera_id"):
        g = g.sort_values(["face_count", "frame_ts", "partition", "offset"],
                          ascending=[False, True, True, True]).head(3)
        exp += [(cam, i + 1, int(r.partition), int(r.offset)) for i, r in enumerate(g.itertuples())]
    got = [(r[0], r[1], r[2], r[3]) for r in rows_of(detection.busiest_frames(spark, odd))]
    assert sorted(got) == sorted(exp)


def test_top_cameras_daily(spark, odd, fc):
    d = fc[fc.camera_id.notna()].assign(day=lambda x: x.frame_ts.dt.date)
    tot = d.groupby(["day", "camera_id"])["face_count"].sum().reset_index()
    exp = []
    for day, g in tot.groupby("day"):
        g = g.sort_values(["face_count", "camera_id"], ascending=[False, True]).head(5)
        exp += [(day, i + 1, r.camera_id, int(r.face_count)) for i, r in enumerate(g.itertuples())]
    assert rows_of(detection.top_cameras_daily(spark, odd)) == sorted(exp, key=repr)


def test_face_count_changes(spark, odd, fc):
    d = fc[fc.camera_id.notna()].sort_values(["camera_id", "frame_ts", "partition", "offset"])
    exp = []
    for cam, g in d.groupby("camera_id"):
        prev = None
        for r in g.itertuples():
            if prev is not None and prev != r.face_count:
                exp.append((int(r.partition), int(r.offset), prev, int(r.face_count)))
            prev = int(r.face_count)
    got = [(r[1], r[2], r[4], r[5]) for r in rows_of(detection.face_count_changes(spark, odd))]
    assert sorted(got) == sorted(exp)


def test_sizes_and_heatmap(spark, odd, faces):
    sizes = faces.assign(bucket=(faces.width // 8) * 8).groupby(
        ["camera_id", "bucket"], dropna=False).size().reset_index(name="n")
    got = rows_of(detection.face_size_distribution(spark, odd))
    assert got == sorted(((c if isinstance(c, str) else None, int(b), int(n))
                          for c, b, n in sizes.itertuples(index=False)), key=repr)
    f = faces[faces.camera_id.notna()]
    cells = f.assign(cx=(f.x + f.width // 2) // 16, cy=(f.y + f.height // 2) // 16).groupby(
        ["camera_id", "cx", "cy"]).size().reset_index(name="n")
    assert rows_of(detection.face_heatmap(spark, odd)) == sorted(
        ((c, int(x), int(y), int(n)) for c, x, y, n in cells.itertuples(index=False)), key=repr)


def test_sites_and_local_hours(spark, odd, fc):
    cams = read_cameras(spark, odd).toPandas()
    j = fc.merge(cams[["camera_id", "site", "tz"]], on="camera_id", how="left")
    daily = j.assign(day=j.frame_ts.dt.date).groupby(["site", "day"], dropna=False).agg(
        cameras=("camera_id", "nunique"), frames=("face_count", "size"), faces=("face_count", "sum"))
    exp = sorted(((s if isinstance(s, str) else None, d, int(c), int(f), int(t))
                  for (s, d), (c, f, t) in zip(daily.index, daily.values)), key=repr)
    assert rows_of(detection.faces_per_site_daily(spark, odd)) == exp
    k = j[j.tz.notna() & j.site.notna()].copy()
    k["h"] = [ts.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(tz)).hour
              for ts, tz in zip((t.to_pydatetime() for t in k.frame_ts), k.tz)]
    hours = k.groupby(["site", "h"]).agg(frames=("face_count", "size"), faces=("face_count", "sum"))
    exp_h = sorted(((s, int(h), int(f), int(t)) for (s, h), (f, t) in zip(hours.index, hours.values)),
                   key=repr)
    assert rows_of(detection.faces_by_local_hour(spark, odd)) == exp_h


def test_brightness(spark, odd):
    fr = decoding.frame_decode(spark, odd).toPandas()
    fr = fr[fr.camera_id.notna()]
    fr["b"] = [float(P.to_gray(P.as_image(p, r, c, t)).mean())
               for p, r, c, t in zip(fr.pixels, fr.rows, fr.cols, fr.type)]
    fr["hour"] = fr.frame_ts.dt.floor("h")
    g = fr.groupby(["camera_id", "hour"])["b"].agg(["size", "mean", "min", "max"]).reset_index()
    got = rows_of(decoding.frame_brightness_hourly(spark, odd))
    exp = sorted(((c, h.to_pydatetime(), int(n), round(m, 9), round(lo, 9), round(hi, 9))
                  for c, h, n, m, lo, hi in g.itertuples(index=False)), key=repr)
    assert [r[:3] for r in got] == [r[:3] for r in exp]
    assert np.allclose([r[3:] for r in got], [r[3:] for r in exp])


def test_latency_quantiles_within_tolerance(spark, odd):
    fr = decoding.frame_decode(spark, odd).select("camera_id", "partition", "offset", "frame_ts")
    from framesight.plans.common import frames
    f = frames(spark, odd).filter("camera_id is not null").select(
        "camera_id", "record_ts", "frame_ts").toPandas()
    f["d"] = [int((a - b) / pd.Timedelta(microseconds=1)) // 1000 if a >= b
              else -(int((b - a) / pd.Timedelta(microseconds=1)) // 1000)
              for a, b in zip(f.record_ts, f.frame_ts)]
    got = {r["camera_id"]: r for r in decoding.delivery_latency_quantiles(spark, odd).collect()}
    for cam, g in f.groupby("camera_id"):
        d = sorted(g["d"])
        n = len(d)
        assert got[cam]["n_frames"] == n
        tol = -(-n // 100)
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms")):
            rank = -(-int(q * n * 1000) // 1000)
            allowed = set(d[max(0, rank - 1 - tol):min(n, rank + tol)])
            assert got[cam][col] in allowed
    assert fr.count() >= len(f)


def test_distinct_cameras_within_tolerance(spark, odd):
    from framesight.sources import read_messages
    m = read_messages(spark, odd).dropDuplicates(["topic", "partition", "offset"]).toPandas()
    m["hour"] = m["timestamp"].dt.floor("h").dt.tz_localize(None)
    got = {r["hour_start"]: r for r in decoding.distinct_cameras_hourly_approx(spark, odd).collect()}
    for h, g in m.groupby("hour"):
        exact = len({bytes(k) for k in g["key"] if k is not None})
        r = got[h.to_pydatetime()]
        assert r["records"] == len(g)
        assert abs(r["approx_cameras"] - exact) <= max(1, 0.05 * exact)
        assert r["approx_cameras"] <= r["records"]


def test_field_inventory_matches_json(spark, odd):
    import json
    from framesight.sources import read_messages
    m = read_messages(spark, odd).dropDuplicates(["topic", "partition", "offset"]).toPandas()
    stats = {}
    for v in m["value"]:
        try:
            o = json.loads(bytes(v).decode("utf-8")) if v is not None else None
        except (ValueError, UnicodeDecodeError):
            continue
        if not isinstance(o, dict):
            continue
        for k, x in o.items():
            s = stats.setdefault(k, [0, 0, set()])
            s[0] += 1
            if x is None:
                s[1] += 1
            else:
                s[2].add({bool: "boolean", int: "integer", float: "number", str: "string",
                          list: "array", dict: "object"}[type(x)])
    got = {r["field"]: (r["n_records"], r["n_null"], r["kinds"])
           for r in decoding.envelope_field_inventory(spark, odd).collect()}
    assert got == {k: (a, b, sorted(c)) for k, (a, b, c) in stats.items()}


def test_motion_mad_matches_numpy(spark, odd):
    fr = decoding.frame_decode(spark, odd).toPandas()
    fr = fr[fr.camera_id.notna()].sort_values(["camera_id", "frame_ts", "partition", "offset"])
    exp = {}
    for cam, g in fr.groupby("camera_id"):
        prev = None
        for r in g.itertuples():
            if prev is not None:
                a = P.to_gray(P.as_image(r.pixels, r.rows, r.cols, r.type)).astype(int)
                b = P.to_gray(P.as_image(prev.pixels, prev.rows, prev.cols, prev.type)).astype(int)
                exp[(r.partition, r.offset)] = float(np.abs(a - b).mean()) if a.shape == b.shape else None
            prev = r
    got = {(r["partition"], r["offset"]): r["mad"] for r in detection.motion_frames(spark, odd).collect()}
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert (got[k] is None and v is None) or abs(got[k] - v) < 1e-9


def test_camera_uptime_daily(spark, odd):
    fr = decoding.frame_decode(spark, odd).toPandas()
    fr = fr[fr.camera_id.notna()].sort_values(["camera_id", "frame_ts", "partition", "offset"])
    frames, up = {}, {}
    for cam, g in fr.groupby("camera_id"):
        prev = None
        for r in g.itertuples():
            frames[(cam, r.frame_ts.date())] = frames.get((cam, r.frame_ts.date()), 0) + 1
            if prev is not None:
                gap = (r.frame_ts - prev).total_seconds()
                if gap <= 300:
                    up[(cam, prev.date())] = up.get((cam, prev.date()), 0.0) + gap
            prev = r.frame_ts
    keys = set(frames) | set(up)
    exp = sorted(((c, d, frames.get((c, d), 0), round(up.get((c, d), 0.0), 9),
                   round(up.get((c, d), 0.0) / 86400, 9)) for c, d in keys), key=repr)
    assert rows_of(decoding.camera_uptime_daily(spark, odd)) == exp


def test_model_drift_by_day(spark, odd):
    per = detection.detect_per_model(spark, odd).toPandas()
    days = decoding.frame_decode(spark, odd).select("partition", "offset", "frame_ts").toPandas()
    j = per.merge(days, on=["partition", "offset"])
    j["day"] = j.frame_ts.dt.date
    g = j.groupby(["path", "day"])["face_count"].agg(["size", "sum"]).reset_index()
    exp = sorted(((p, d, int(n), int(s), round(s * 1000.0 / n, 9))
                  for p, d, n, s in g.itertuples(index=False)), key=repr)
    assert rows_of(detection.model_drift_by_day(spark, odd)) == exp
