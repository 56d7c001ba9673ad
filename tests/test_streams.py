"""Streaming jobs: same rows as the batch jobs, exactly once across a restart."""

import contextlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from framesight import schemas
from framesight.operators import decode as D
from framesight.plans import common, decoding, detection, streams
from framesight.sources import read_message_stream, read_messages
from framesight.streaming import jobs as J
from framesight.streaming import sinks
from tests.conftest import rows_of

ONCE = {"availableNow": True}


@pytest.fixture(scope="module")
def split_input(spark, odd):
    """The odd records written as several files, with some records repeated across files."""
    folder = tempfile.mkdtemp(prefix="fs-stream-in-")
    m = read_messages(spark, odd)
    m.unionByName(m.limit(5)).repartition(4).write.parquet(os.path.join(folder, "in"))
    return os.path.join(folder, "in")


def test_stream_face_count_equals_batch(spark, odd):
    assert rows_of(streams.stream_face_count(spark, odd)) == rows_of(detection.face_count(spark, odd))


def test_detections_restart_exactly_once(spark, odd, split_input):
    model = common.model(spark, odd)
    work = tempfile.mkdtemp(prefix="fs-restart-")
    out, ck = os.path.join(work, "t"), os.path.join(work, "ck")
    q = J.detections_stream(read_message_stream(spark, split_input, 1), model, out, ck,
                            {"processingTime": "1 second"})
    while q.lastProgress is None or q.lastProgress["batchId"] < 0:
        q.awaitTermination(0.5)
    q.stop()
    first = spark.read.parquet(out).count()
    q2 = J.detections_stream(read_message_stream(spark, split_input, 1), model, out, ck, ONCE)
    J.run_until_done(q2)
    got = spark.read.parquet(out)
    assert first <= got.count()
    assert rows_of(got) == rows_of(detection.face_detect(spark, odd))


def test_frames_ingest_quarantines_every_record_once(spark, odd, split_input):
    work = tempfile.mkdtemp(prefix="fs-ingest-")
    q = J.frames_ingest_stream(read_message_stream(spark, split_input, 2), work,
                               os.path.join(work, "ck"), ONCE)
    J.run_until_done(q)
    frames = sinks.read_batches(spark, os.path.join(work, "frames")).select(*decoding.D.FRAME_COLUMNS)
    rejects = sinks.read_batches(spark, os.path.join(work, "quarantine")).select(
        "camera_id", "partition", "offset", "reason")
    assert rows_of(frames) == rows_of(decoding.frame_decode(spark, odd))
    assert rows_of(rejects) == rows_of(decoding.frame_rejects(spark, odd))


@pytest.mark.parametrize("name", ["stream_occupancy_windows", "stream_hourly_rates_sliding",
                                  "stream_reject_rates", "stream_late_frames"])
def test_windowed_streams_match_batch_definitions(spark, odd, name):
    got = getattr(streams, name)(spark, odd)
    f = common.frames(spark, odd)
    if name == "stream_hourly_rates_sliding":
        w = F.window("frame_ts", "1 hour", "15 minutes")
        exp = (f.filter(F.col("camera_id").isNotNull()).groupBy("camera_id", w.alias("w"))
               .agg(F.count(F.lit(1)).alias("frames"))
               .select("camera_id", "w.start", "w.end", "frames", (F.col("frames") / 3600.0)))
    elif name == "stream_late_frames":
        d = F.expr("(unix_micros(record_ts) - unix_micros(frame_ts)) div 1000")
        exp = f.select("camera_id", "partition", "offset", "frame_ts", "record_ts", d.alias("d")) \
               .filter("d > 60000")
    elif name == "stream_reject_rates":
        r = decoding.D.rejected_records(common.checked(spark, odd))
        exp = (r.groupBy("reason", F.window("record_ts", "10 minutes").alias("w"))
               .agg(F.count(F.lit(1)), F.count_distinct("camera_id"))
               .select("reason", "w.start", "w.end", "count(1)", "count(DISTINCT camera_id)"))
    else:
        fc = detection.face_count(spark, odd).filter(F.col("camera_id").isNotNull())
        exp = (fc.groupBy("camera_id", F.window("frame_ts", "5 minutes").alias("w"))
               .agg(F.count(F.lit(1)), F.count_if(F.col("face_count") > 0), F.max("face_count"),
                    F.sum("face_count"))
               .select("camera_id", "w.start", "w.end", "count(1)",
                       "count_if((face_count > 0))", "max(face_count)", "sum(face_count)"))
    assert rows_of(got) == rows_of(exp)


def test_gaps_sessions_and_resends_match_batch(spark, odd, split_input):
    f = (common.frames(spark, odd).filter(F.col("camera_id").isNotNull())
         .select("camera_id", "frame_ts").toPandas().sort_values(["camera_id", "frame_ts"]))
    exp_gaps = []
    for cam, g in f.groupby("camera_id"):
        ts = list(g["frame_ts"])
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() > 300:
                exp_gaps.append((cam, a.to_pydatetime(), b.to_pydatetime(), (b - a).total_seconds()))
    assert rows_of(streams.stream_feed_gaps(spark, odd)) == sorted(exp_gaps, key=repr)

    fc = (detection.face_count(spark, odd).filter("camera_id is not null and face_count > 0")
          .toPandas().sort_values(["camera_id", "frame_ts"]))
    exp_s = []
    for cam, g in fc.groupby("camera_id"):
        cur = None
        for t, c in zip(g["frame_ts"], g["face_count"]):
            if cur and (t - cur[2]).total_seconds() < 30:
                cur = [cur[0], cur[1], t, cur[3] + 1, max(cur[4], c)]
            else:
                if cur:
                    exp_s.append(cur)
                cur = [cam, t, t, 1, c]
        exp_s.append(cur)
    import datetime as dt
    exp_s = [(a, b.to_pydatetime(), (c + dt.timedelta(seconds=30)).to_pydatetime(), n, m)
             for a, b, c, n, m in exp_s]
    assert rows_of(streams.stream_presence_sessions(spark, odd)) == sorted(exp_s, key=repr)

    m = read_messages(spark, odd).dropDuplicates(["topic", "partition", "offset"]).toPandas()
    m["k"] = [None if k is None else bytes(k) for k in m["key"]]
    m["v"] = [None if v is None else bytes(v) for v in m["value"]]
    m = m.sort_values(["timestamp", "partition", "offset"])
    kept = []
    last = {}
    for r in m.itertuples():
        key = (r.k, r.v)
        if key in last and (r.timestamp - last[key]).total_seconds() <= 600:
            pass
        else:
            kept.append((r.partition, r.offset, None if r.k is None else r.k.decode(),
                         r.timestamp.to_pydatetime().replace(tzinfo=None)))
        last[key] = r.timestamp
    got = streams.stream_dedupe_resent(spark, odd)
    assert rows_of(got) == sorted(kept, key=repr)


def test_micro_batches_hold_a_quarter_of_the_files(spark, odd, tmp_path):
    read_messages(spark, odd).repartition(12).write.parquet(str(tmp_path / "frame_messages.parquet"))
    assert streams._in_parts(spark, str(tmp_path), str(tmp_path / "unused")) == (str(tmp_path), 3)


@pytest.mark.parametrize("job", [streams.archive_raw_then_detect, streams.stream_frames_ingest])
def test_shuffles_of_a_stream_grow_with_its_input(spark, data_root, monkeypatch, job):
    monkeypatch.setattr(streams, "task_count", lambda records: 11)
    used = []
    monkeypatch.setattr(J, "run_until_done", lambda *queries: None)
    monkeypatch.setattr(streams, "state_partitions", lambda spark, n=None: used.append(n) or contextlib.nullcontext())
    monkeypatch.setattr(streams.sinks, "read_batches", lambda *a: spark.range(1).selectExpr(*[f"id AS {c}" for c in (
        "camera_id", "partition", "offset", "frame_ts", "rows", "cols", "type", "pixels", "capture_date")]))
    monkeypatch.setattr(J, "frames_ingest_stream", lambda *a: None)
    monkeypatch.setattr(J, "archive_raw_then_detect_stream", lambda *a: None)
    job(spark, str(data_root / "sf0.001"))
    assert used[0] == 11


def test_live_history_of_many_files_takes_few_batches(spark, data_root, tmp_path, monkeypatch):
    for table, parts in (("frame_messages", 12), ("cascade_files", 1)):
        spark.read.parquet(str(data_root / "sf0.001" / f"{table}.parquet")).repartition(parts).write.parquet(str(tmp_path / f"{table}.parquet"))
    batches, add = set(), streams.LiveTable.add
    monkeypatch.setattr(streams.LiveTable, "add", lambda table, rows, n: batches.add(n) or add(table, rows, n))
    streams.live_history_compact(spark, str(tmp_path))
    assert batches == {0, 1, 2, 3}


def test_a_busy_camera_is_written_by_several_tasks(spark, data_root, tmp_path):
    messages = read_messages(spark, str(data_root / "sf0.001")).dropDuplicates(["topic", "partition", "offset"])
    # One camera sends everything on one day; the records are made up for this test.
    valid = D.check_records(messages).filter("reason IS NULL").select("topic", "partition", "offset").limit(1)
    one = messages.join(valid, ["topic", "partition", "offset"]).select(messages.columns)
    many = one.drop("offset").crossJoin(spark.range(400).withColumnRenamed("id", "offset")).select(messages.columns)
    many.write.parquet(str(tmp_path / "frame_messages.parquet"))
    frames = streams.stream_frames_ingest(spark, str(tmp_path))
    assert frames.select("offset").distinct().count() == frames.count() == 400
    assert len(frames.inputFiles()) >= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("job", [streams.archive_raw_then_detect, streams.stream_frames_ingest])
def test_stored_records_hold_their_pixels_once(spark, data_root, monkeypatch, job):
    stored, rejected = [], D.rejected_records
    monkeypatch.setattr(D, "rejected_records", lambda c: stored.append(c.columns) or rejected(c))
    job(spark, str(data_root / "sf0.001"))
    assert stored and all("pixels" in columns and "data" not in columns for columns in stored)
