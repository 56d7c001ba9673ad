"""Frames tables, the detections merge and PNG export."""

import os
import tempfile

from pyspark.sql import functions as F

from framesight.functions import pixels as P
from framesight.operators import detect as X
from framesight.operators import export as EX
from framesight.plans import common, decoding, detection, outputs
from framesight.sources import image_folder
from tests.conftest import rows_of


def test_detections_merge_replaces_one_day(spark, sf001):
    got = outputs.detections_merge(spark, sf001)
    f = common.frames(spark, sf001)
    day = F.to_date("frame_ts") == F.lit("2026-05-06").cast("date")
    new = X.explode_faces(common.detected(spark, sf001, "models/pattern20_v1.xml",
                                          frames_df=f.filter(day)))
    old = X.explode_faces(common.detected(spark, sf001, "models/pattern20_strict.xml",
                                          frames_df=f.filter(~day)))
    exp = new.withColumn("model", F.lit("models/pattern20_v1.xml")).unionByName(
        old.withColumn("model", F.lit("models/pattern20_strict.xml")))
    assert rows_of(got) == rows_of(exp)


def test_png_export_reads_back_exactly(spark, odd):
    d = common.detected(spark, odd)
    root = tempfile.mkdtemp(prefix="fs-png-")
    manifest = EX.write_pngs(d, root, annotate=True)
    rows = manifest.collect()
    assert len(rows) == d.count()
    assert all(os.path.getsize(os.path.join(root, r["path"])) == r["n_bytes"] for r in rows)
    expected = {(r["partition"], r["offset"]): r for r in X.annotate(d).collect()}
    by_path = {r["path"]: r for r in rows}
    for r in rows[:40]:
        with open(os.path.join(root, r["path"]), "rb") as fh:
            px, h, w, t = P.decode_png(fh.read())
        e = expected[(r["partition"], r["offset"])]
        assert (px, h, w, t) == (e["annotated"], e["rows"], e["cols"], e["type"])
    # Spark's own image reader sees the same pictures (it drops nothing; BGR(A) order).
    imgs = image_folder(spark, root + "/*/*.png").collect()
    assert len(imgs) == len(rows)
    for im in imgs[:20]:
        rel = os.path.relpath(im["origin"].replace("file://", "").replace("file:", ""), root)
        e = expected[(by_path[rel]["partition"], by_path[rel]["offset"])]
        assert (im["height"], im["width"]) == (e["rows"], e["cols"])
        if e["type"] != 0:
            assert im["data"] == e["annotated"]


def test_camera_folder_names_are_safe():
    assert EX.camera_folder(None) == "_unknown"
    assert EX.camera_folder("_unknown") != "_unknown"
    assert EX.camera_folder("..") not in ("..", ".")
    assert "/" not in EX.camera_folder("a/b")
    assert EX.camera_folder("cam-a01-02") == "cam-a01-02"


def test_image_face_count_equals_frame_detection(spark, sf001):
    got = detection.image_face_count(spark, sf001)
    assert got.filter(F.col("face_count").isNull()).count() == 0
    assert got.count() == outputs.read_images(spark, sf001).filter("height > 0").count()


def test_published_envelopes_decode_back_exactly(spark, sf001):
    from framesight.operators import decode as D
    from framesight.sources import read_images
    recs = outputs.publish_frames(spark, sf001)
    msgs = recs.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                       "topic", F.lit(0).alias("partition"),
                       F.monotonically_increasing_id().alias("offset"),
                       F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
                       "origin")
    back = D.check_records(msgs.drop("origin"), dedupe=False).select(
        "offset", "reason", "rows", "cols", "type", "pixels").join(msgs.select("offset", "origin"), "offset")
    assert back.filter("reason is not null").count() == 0
    img = read_images(spark, sf001).filter("height > 0")
    j = back.join(img, "origin")
    assert j.count() == img.count()
    bad = j.filter((F.col("rows") != F.col("height")) | (F.col("cols") != F.col("width"))
                   | (F.col("type") != F.col("mode")) | (F.col("pixels") != F.col("data")))
    assert bad.count() == 0
    v = recs.first()["value"]
    assert v.startswith('{"timestamp":"') and '": ' not in v and ', "' not in v


def test_republished_frames_decode_back_exactly(spark, odd):
    from framesight.operators import decode as D
    recs = outputs.republish_clean_frames(spark, odd)
    msgs = recs.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                       "topic", F.col("source_partition").alias("partition"),
                       F.col("source_offset").alias("offset"), F.current_timestamp().alias("timestamp"),
                       F.lit(0).alias("timestampType"))
    back = D.valid_frames(D.check_records(msgs)).select(*D.FRAME_COLUMNS)
    assert rows_of(back) == rows_of(decoding.frame_decode(spark, odd))
