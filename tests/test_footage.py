"""Key frames, backgrounds, clips and delivery checks against plain versions, on small made-up frames."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from framesight.functions import pixels as P
from framesight.operators.backgrounds import median_pictures, view_changes
from framesight.operators.clips import face_clips
from framesight.operators.keyframes import key_frames
from framesight.plans import common, decoding, detection, outputs, streams
from tests.conftest import rows_of

SCHEMA = ("camera_id string, topic string, partition int, offset bigint, frame_ts timestamp, rows int, cols int, type int, pixels binary")
START = dt.datetime(2026, 5, 5, 9)


def gray(camera, second, picture, offset, partition=0):
    picture = np.asarray(picture, np.uint8)
    return (camera, "frames", partition, offset, START + dt.timedelta(seconds=second), *picture.shape, 0, bytearray(picture.tobytes()))


def plain_key_frames(rows, threshold=8.0):
    kept = []
    for camera in {r[0] for r in rows if r[0]}:
        last = None
        for r in sorted((r for r in rows if r[0] == camera), key=lambda r: (r[4], r[2], r[3])):
            picture = np.frombuffer(r[8], np.uint8).reshape(r[5], r[6]).astype(int)
            same = last is not None and last.shape == picture.shape
            difference = float(np.abs(picture - last).sum() / picture.size) if same else None
            if not same or difference > threshold:
                kept.append([r[2], r[3], difference, 0])
                last = picture
            else:
                kept[-1][3] += 1
    return sorted(map(tuple, kept))


def key_rows(spark, rows):
    found = key_frames(spark.createDataFrame(rows, SCHEMA).repartition(5))
    return sorted((r["partition"], r["offset"], r["difference"], r["n_skipped"]) for r in found.collect())


def test_key_frames_equal_a_plain_loop(spark):
    rng = random.Random(4)
    rows, level = [], 100
    for k in range(400):  # slow drift, jumps, still hours, another size now and then
        level = min(200, max(20, level + rng.choice([0, 0, 1, 3, -2, 20 if k % 37 == 0 else 0])))
        size = (3, 2) if k % 90 < 3 else (2, 3)
        rows.append(gray(f"cam-{k % 2}", k * 90 + rng.choice([0, 0, -100]), np.full(size, level) + np.arange(6).reshape(size) * (k % 3), k))
    rows.append(gray(None, 5, [[1]], 9999))
    assert key_rows(spark, rows) == plain_key_frames(rows)


def test_still_hours_and_small_steps(spark):
    rows = [gray("a", k * 3600, [[100 + 5 * k]], k) for k in range(12)] + [gray("b", k * 1800, [[50 + k % 2]], 100 + k) for k in range(40)]
    found = key_rows(spark, rows)
    assert found == plain_key_frames(rows) and (0, 100, None, 39) in found
    assert sum(1 + r[3] for r in found) == len(rows)


def test_archived_key_frames_cover_all_frames(spark, odd):
    found = outputs.archive_keyframes(spark, odd)
    frames = common.frames(spark, odd).filter("camera_id is not null").count()
    assert found.selectExpr("sum(1 + n_skipped)").first()[0] == frames


def plain_median(pictures):
    return np.sort(np.stack(pictures), 0)[(len(pictures) - 1) // 2].tobytes()


@pytest.mark.parametrize("n", [1, 4, 700])
def test_median_pictures_equal_numpy(spark, n):
    rng = np.random.default_rng(n)
    pictures = [rng.integers(0, 256, (30, 40), np.uint8) for _ in range(n)]
    rows = [gray("a", k, p, k) for k, p in enumerate(pictures)] + [gray(None, 0, [[7, 8]], 9000)]
    found = {(r["camera_id"], r["rows"]): r for r in median_pictures(spark.createDataFrame(rows, SCHEMA).repartition(3), ["camera_id"]).collect()}
    assert bytes(found["a", 30]["background"]) == plain_median(pictures) and found["a", 30]["n_frames"] == n
    assert bytes(found[None, 1]["background"]) == b"\x07\x08"


def test_view_changes_skip_days_and_sizes(spark):
    day = 86400
    rows = [gray("a", 0, [[10, 200]], 0), gray("a", 1, [[12, 14]], 1), gray("a", 3 * day, [[20, 20]], 2), gray("a", day, [[1], [1]], 3)]
    found = view_changes(spark.createDataFrame(rows, SCHEMA)).orderBy("day").collect()
    assert [(r["rows"], bytes(r["background"]), r["previous_day"], r["change"]) for r in found] == [
        (1, b"\x0a\x0e", None, None), (2, b"\x01\x01", None, None), (1, b"\x14\x14", START.date(), 8.0)]


def test_view_changes_of_all_cameras(spark, odd):
    groups = defaultdict(list)
    for r in common.frames(spark, odd).filter("camera_id is not null").collect():
        groups[r["camera_id"], r["frame_ts"].date(), r["rows"], r["cols"]].append(P.to_gray(P.as_image(r["pixels"], r["rows"], r["cols"], r["type"])))
    found = {(r["camera_id"], r["day"], r["rows"], r["cols"]): bytes(r["background"]) for r in decoding.camera_view_changes(spark, odd).collect()}
    assert found == {k: plain_median(v) for k, v in groups.items()}


def plain_clips(rows, reach=5):
    """rows: (camera, seconds, partition, offset, faces)"""
    out = set()
    for camera in {r[0] for r in rows if r[0]}:
        frames = sorted((r for r in rows if r[0] == camera), key=lambda r: r[1:4])
        clips = []
        for f in (r for r in frames if r[4]):
            if clips and f[1] - reach <= clips[-1][1]:
                clips[-1][1] = f[1] + reach
            else:
                clips.append([f[1] - reach, f[1] + reach])
        for start, end in clips:
            members = [r for r in frames if start <= r[1] <= end and any(f[4] and abs(f[1] - r[1]) <= reach for f in frames)]
            out |= {(camera, members[0][1], k, r[2], r[3]) for k, r in enumerate(members)}
    return out


def test_clips_equal_a_plain_search_across_hours(spark):
    rng = random.Random(2)
    rows = [("cam-a", s, 0, k, f) for k, (s, f) in enumerate([(0, 0), (4, 0), (8, 1), (13, 0), (20, 0)])]
    rows += [("cam-b", 3590 + rng.choice([k, k * 2, k * 3]), k % 3, 100 + k, int(rng.random() < 0.2)) for k in range(200)]
    rows += [(None, 5, 0, 900, 1)]
    schema = "camera_id string, topic string, partition int, offset bigint, frame_ts timestamp, rows int, cols int, type int, digest string, face_count int"
    frame = lambda r, offset, digest: (r[0], "frames", r[2], offset, START + dt.timedelta(seconds=r[1]), 1, 1, 0, digest, r[4])
    made = [frame(r, r[3], str(r[3])) for r in rows] + [frame(r, 5000 + r[3], str(r[3])) for r in rows[::7]]  # some sent twice
    found = face_clips(spark.createDataFrame(made, schema)).collect()
    assert {(r["camera_id"], (r["clip_start"] - START).total_seconds(), r["frame_no"], r["partition"], r["offset"]) for r in found} == plain_clips(rows)
    assert len(found) == len(plain_clips(rows))


def test_clips_of_the_topic_hold_every_frame_with_faces(spark, odd):
    found = {(r["partition"], r["offset"]) for r in outputs.face_clips(spark, odd).collect()}
    faces = detection.frames_with_faces(spark, odd).filter("camera_id is not null").dropDuplicates(["camera_id", "frame_ts"]).count()
    assert 0 < faces <= len(found)


def test_snapshots_arrive(spark, odd):
    found = streams.snapshots_through_topic(spark, odd)
    assert rows_of(found.drop("face_count")) == rows_of(outputs.images_to_frames_table(spark, odd).drop("origin").select(*found.columns[:-1]))


def test_lost_and_changed_frames_fail_the_job(spark):
    sent = spark.createDataFrame([gray("a", 0, [[1]], 0), gray("a", 0, [[1]], 1), gray("b", 1, [[2]], 2)], SCHEMA)
    again = sent.unionByName(spark.createDataFrame([gray("b", 1, [[2]], 7), gray("c", 1, [[2]], 8)], SCHEMA))
    assert sorted(r["camera_id"] for r in streams.arrived_frames(sent, again).collect()) == ["a", "a", "b"]
    changed = spark.createDataFrame([gray("a", 0, [[1]], 0), gray("a", 0, [[3]], 1), gray("b", 1, [[2]], 2)], SCHEMA)
    for received in (sent.filter("offset < 2"), changed):
        with pytest.raises(RuntimeError, match="1 frames"):
            streams.arrived_frames(sent, received)
