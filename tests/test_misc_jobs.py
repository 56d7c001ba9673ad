"""Jobs whose output is not fixed by a formula, checked by their purpose."""

import datetime as dt
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from framesight.functions import cascade as C
from framesight.functions import pixels as P
from framesight.plans import common, decoding, outputs, streams
from framesight.sources import read_cameras, read_message_stream, read_messages, read_patches
from framesight.streaming import jobs as J
from framesight.streaming import sinks
from tests.conftest import rows_of


def test_camera_status_alerts(spark, odd):
    got = streams.stream_camera_status_alerts(spark, odd)
    f = decoding.frame_decode(spark, odd).toPandas()
    cams = {r["camera_id"]: r for r in read_cameras(spark, odd).collect()}
    exp = []
    for r in f.itertuples():
        c = cams.get(r.camera_id) if isinstance(r.camera_id, str) else None
        if c is None:
            status = "unknown"
        elif not c["enabled"]:
            status = "disabled"
        elif c["retired_at"] is not None and r.frame_ts.to_pydatetime() >= c["retired_at"]:
            status = "retired"
        else:
            continue
        exp.append((r.camera_id if isinstance(r.camera_id, str) else None, int(r.partition),
                    int(r.offset), r.frame_ts.to_pydatetime(), status))
    assert rows_of(got) == sorted(exp, key=repr)


def test_json_infer_scan_reads_every_value(spark, odd):
    got = decoding.json_infer_scan(spark, odd)
    assert {"timestamp", "rows", "cols", "type", "data"} <= set(got.columns)
    n_values = read_messages(spark, odd).dropDuplicates(["topic", "partition", "offset"]) \
        .filter("value is not null").count()
    assert got.count() == n_values


def test_frames_per_batch_adds_up(spark, odd):
    folder = tempfile.mkdtemp(prefix="fs-batches-")
    read_messages(spark, odd).repartition(3).write.parquet(os.path.join(folder, "in"))
    out = os.path.join(folder, "out")
    q = J.frames_per_batch_stream(read_message_stream(spark, os.path.join(folder, "in"), 1), out,
                                  os.path.join(folder, "ck"), {"availableNow": True})
    J.run_until_done(q)
    b = sinks.read_batches(spark, out).collect()
    assert len(b) == 3
    assert sum(r["frames"] for r in b) == decoding.frame_decode(spark, odd).count()


def test_map_frames_applies_function(spark, odd):
    got = {(r["partition"], r["offset"]): r for r in outputs.map_frames(spark, odd).collect()}
    for r in decoding.frame_decode(spark, odd).limit(20).collect():
        img = P.as_image(r["pixels"], r["rows"], r["cols"], r["type"])
        g = got[(r["partition"], r["offset"])]
        assert g["pixels"] == np.ascontiguousarray(img[:, ::-1]).tobytes()


def test_for_each_frame_runs_once_per_frame(spark, odd):
    got = outputs.for_each_frame(spark, odd)
    exp = decoding.frame_metadata(spark, odd).select("partition", "offset", "n_bytes")
    assert rows_of(got.select("partition", "offset", "n_bytes")) == rows_of(exp)


def test_patch_scores_and_evaluation(spark, sf001):
    scores = {r["patch_id"]: r["predicted"] for r in outputs.patch_detector_scores(spark, sf001).collect()}
    model = common.model(spark, sf001)
    patches = read_patches(spark, sf001).collect()
    for p in patches:
        eq = P.equalize(P.as_image(p["pixels"], p["height"], p["width"], 0))
        assert scores[p["patch_id"]] == int(len(C.scan(eq, model, 1.1, (20, 20))) > 0)
    ev = outputs.detector_evaluation(spark, sf001).collect()
    labelled = sum(1 for p in patches if p["label"] is not None)
    assert {r["path"] for r in ev} == {"models/pattern20_v1.xml", "models/pattern20_strict.xml",
                                        "models/pattern20_v1_copy.xml", "models/synthetic24_deep.xml"}
    for r in ev:
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == labelled
