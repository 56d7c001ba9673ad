"""Released frames, the live wall, merged histories, and departures from strict input rules."""

import datetime as dt
import json
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from framesight import schemas
from framesight.functions import cascade as C
from framesight.functions import pixels as P
from framesight.operators import decode as D
from framesight.operators import frames as FR
from framesight.operators import publish as PB
from framesight.operators import release as R
from framesight.plans import common, decoding, detection, outputs, streams
from framesight.sources import read_message_stream, read_messages
from framesight.sources.tables import read_table
from framesight.streaming import jobs as J
from framesight.streaming.live_table import LiveTable
from tests.conftest import rows_of

ONCE = {"availableNow": True}


def envelope(second: float, level: int, rows: int = 2, cols: int = 2) -> bytes:
    """A made-up gray frame of one level."""
    import base64
    ts = (dt.datetime(2026, 5, 5) + dt.timedelta(seconds=second)).isoformat(" ")
    return json.dumps({"timestamp": ts, "rows": rows, "cols": cols, "type": 0, "data": base64.b64encode(bytes([level]) * rows * cols).decode()}).encode()


def records(spark, values, key="cam-a"):
    at = dt.datetime(2026, 5, 5)
    return spark.createDataFrame([(key and bytearray(key.encode()), v and bytearray(v), "frames", 0, k, at, 0) for k, v in enumerate(values)], schemas.MESSAGES)


def test_released_frames_have_no_faces_left(spark, odd):
    released = {(r["topic"], r["partition"], r["offset"]): r for r in outputs.release_redacted_frames(spark, odd).collect()}
    both = read_table(spark, odd, "frame_messages").unionByName(read_table(spark, odd, "substream_messages"))
    found = common.detected(spark, odd, frames_df=D.valid_frames(D.check_records(both))).collect()
    assert len(found) == len(released) and any(r["faces"] for r in found)
    for r in found:
        want = P.as_image(r["pixels"], r["rows"], r["cols"], r["type"]).copy()
        for f in r["faces"]:
            for y in range(f["y"], f["y"] + f["height"]):
                for x in range(f["x"], f["x"] + f["width"]):
                    want[y, x] = 0 if want.ndim == 2 else (0, 0, 0, *want[y, x, 3:])
        got = released[r["topic"], r["partition"], r["offset"]]
        assert (bytes(got["redacted"]), got["face_count"]) == (want.tobytes(), len(r["faces"]))


def test_every_record_has_one_outcome_and_a_broken_model_releases_nothing(spark, odd):
    broken = C.Cascade(20, 20, ((0.0, (C.Stump(((0, 90_000, 5, 5, 1.0),), 0.0, 1.0, 1.0),)),))
    messages = read_messages(spark, odd)
    for model in (common.model(spark, odd), broken):
        path = os.path.join(tempfile.mkdtemp(prefix="fs-release-"), "t")
        R.write_release(R.redact_frames(messages, model), path)
        parts = [R.read_release(spark, path, x) for x in ("released", "held", "quarantined")]
        keys = [k for p in parts for k in map(tuple, p.select("topic", "partition", "offset").collect())]
        assert sorted(keys) == sorted(map(tuple, messages.select("topic", "partition", "offset").distinct().collect()))
        assert parts[2].count() == decoding.frame_rejects(spark, odd).count() and "redacted" not in parts[1].columns
        # A frame too small for the model is never searched, so nothing can fail in it.
        searched = parts[0].filter("rows >= 30 and cols >= 30").count()
        assert (searched == 0 and parts[1].filter("problem like 'IndexError%'").count() > 0) if model is broken else (searched > 0 and parts[1].count() == 0)


def test_wall_shows_the_newest_frames(spark, odd):
    frames = common.frames(spark, odd).filter("camera_id is not null")
    newest = frames.groupBy("camera_id").agg(F.max(F.struct("frame_ts", "partition", "offset")).alias("n")).select("camera_id", "n.*")
    marked = detection.frame_annotate(spark, odd).join(detection.face_count(spark, odd).select("partition", "offset", "face_count"), ["partition", "offset"])
    want = newest.join(marked, ["partition", "offset"]).select("camera_id", "partition", "offset", "frame_ts", "rows", "cols", "type", "face_count", "annotated")
    assert rows_of(streams.camera_wall(spark, odd)) == rows_of(want)


def test_late_frames_and_restarts_never_bring_back_older_frames(spark, odd):
    folder, work = tempfile.mkdtemp(prefix="fs-wall-in-"), tempfile.mkdtemp(prefix="fs-wall-")
    every, seen = records(spark, [envelope(5, 50), envelope(9, 90), envelope(7, 70), b"HEARTBEAT", envelope(9, 91), envelope(1, 10)]), []
    for k in range(6):
        every.filter(F.col("offset") == k).coalesce(1).write.mode("append").parquet(folder)
        wall = LiveTable(spark, f"{work}/wall", ["camera_id"], J.WALL_SCHEMA)  # as after a restart
        J.run_until_done(J.camera_wall_stream(read_message_stream(spark, folder), common.model(spark, odd), wall, f"{work}/ck", ONCE, merge_every=2))
        seen.append([r["annotated"][0] for r in wall.read().collect()])
    assert seen == [[50], [90], [90], [90], [91], [91]]


def test_merged_history_reads_the_same(spark, odd):
    assert rows_of(streams.live_history_compact(spark, odd)) == rows_of(streams.stream_occupancy_windows(spark, odd))


def test_merge_cut_short_and_replayed_batches(spark):
    path = tempfile.mkdtemp(prefix="fs-live-")
    table = LiveTable(spark, path, ["k"], "k INT, v INT")
    batch = lambda *rows: spark.createDataFrame(rows, "k int, v int")
    state = lambda t=table: sorted(map(tuple, t.read().collect()))
    assert state() == []
    table.add(batch((1, 1), (2, 1)), 0)
    table.add(batch((1, 2)), 1)
    before = state()
    batch((9, 9)).write.parquet(f"{path}/merged/000000000001-cut-short")  # a merge that never got its marker
    assert state() == before == [(1, 2), (2, 1)]
    table.merge()
    table.merge()
    assert state() == before and os.path.exists(f"{path}/merged/000000000001-cut-short")
    again = LiveTable(spark, path, ["k"], "k INT, v INT")
    again.add(batch((1, 2)), 1)  # the batch before the stop runs again
    again.add(batch((3, 3)), 2)
    assert state(again) == [(1, 2), (2, 1), (3, 3)]
    again.merge()
    again.clean()
    assert state(again) == [(1, 2), (2, 1), (3, 3)]
    assert spark.read.parquet(again.version()[1]).count() == 3 and not os.path.exists(f"{path}/changes/batch_id=2")


@pytest.mark.parametrize("text,good", [('{"timestamp":"2026-05-05 00:00:00.0","rows":1,"cols":1,"type":0,"data":"AA=="}', True),
                                       ("{'timestamp':'2026-05-05 00:00:00.0','rows':1,'cols':1,'type':0,'data':'AA=='}", False),
                                       ('{"timestamp":"2026-05-05 00:00:00.0","rows":1,"cols":1,"type":0,"data":"AA==","x":NaN}', False),
                                       ('{"timestamp":"2026-05-05 00:00:00.0",\n"rows":1,"cols":1,"type":0,"data":"AA=="}', True)])
def test_only_json_is_accepted(spark, text, good):
    checked = D.check_records(records(spark, [text.encode()])).first()
    assert checked["reason"] == (None if good else "malformed_json")


def test_inferred_scan_keeps_records_with_line_breaks_whole(spark):
    root = tempfile.mkdtemp(prefix="fs-json-")
    records(spark, [b'{"a": 1,\r\n "b": "x"}', b'{"a": 2}', b"not\njson"]).write.parquet(f"{root}/frame_messages.parquet")
    found = decoding.json_infer_scan(spark, root)
    assert sorted((r["a"], r["b"]) for r in found.filter("a is not null").collect()) == [(1, "x"), (2, None)] and found.count() == 3


def test_notices_of_all_micro_batches_are_kept(spark):
    folder, work, notices = (tempfile.mkdtemp(prefix="fs-notice-") for _ in range(3))
    for k in range(2):
        records(spark, [envelope(k, k)]).coalesce(1).write.mode("append").parquet(folder)
    frames = D.valid_frames(D.check_records(read_message_stream(spark, folder, 1), dedupe=False))
    J.run_until_done(FR.for_each_frame_stream(frames, outputs.notice_writer(notices), work, ONCE))
    assert spark.read.json(notices).count() == 2


def test_topic_options(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(PB, "write_to_kafka", lambda records, servers, **options: sent.append((servers, options)))
    outputs._published(spark.range(1), "host:1")
    assert sent == [("host:1", {"compression": "gzip"})]
    asked = []
    monkeypatch.setattr(streams, "kafka_stream", lambda spark, *options: asked.append(options))
    streams.message_stream(spark, "", servers="host:1", group="wall")
    assert asked == [("host:1", "frames", "wall")]


def test_blacken_keeps_alpha():
    image = np.full((4, 4, 4), 9, np.uint8)
    assert P.blacken(image, [(1, 1, 2, 9)])[1:, 1:3].tolist() == [[[0, 0, 0, 9]] * 2] * 3
