"""Archives, merged tables and published pictures against the frames they come from; model refusals."""

import pytest
from pyspark.sql import functions as F

from framesight.operators.detect import smallest_box
from framesight.plans import common, detection, outputs
from framesight.plans.streams import message_stream
from framesight.sources import read_images
from framesight.sources.models import model_refusals
from framesight.streaming import jobs
from framesight.streaming.sinks import read_batches

from .conftest import rows_of


@pytest.fixture(scope="module")
def counts(spark, odd):
    return {(r["partition"], r["offset"]): r["face_count"] for r in detection.face_count(spark, odd).collect()}


@pytest.mark.parametrize("annotate", [True, False])
def test_archives_hold_every_valid_frame(spark, odd, counts, tmp_path, annotate):
    model, messages = common.model(spark, odd), message_stream(spark, odd)
    archive = jobs.detect_and_archive_stream if annotate else jobs.archive_raw_then_detect_stream
    started = archive(messages, model, str(tmp_path / "out"), str(tmp_path / "checkpoint"), {"availableNow": True})
    for query in started if annotate else [started]:
        query.awaitTermination()
    manifest = read_batches(spark, str(tmp_path / "out" / "manifest")).collect()
    assert {(r["partition"], r["offset"]): r["face_count"] for r in manifest} == counts
    assert len(manifest) == len(counts)
    for r in manifest:
        png = (tmp_path / "out" / "png" / r["path"]).read_bytes()
        assert png[:8] == b"\x89PNG\r\n\x1a\n" and len(png) == r["n_bytes"]


def test_frames_with_faces(spark, odd, counts):
    got = {(r["partition"], r["offset"]): r["face_count"] for r in detection.frames_with_faces(spark, odd).collect()}
    assert got == {k: n for k, n in counts.items() if n > 0}


def test_merge_of_cameras_keeps_both_sources(spark, odd):
    merged = outputs.multi_camera_merge(spark, odd)
    pictures = merged.select("source", "rows", "cols", "type", F.sha2("pixels", 256))
    files = read_images(spark, odd).filter("height > 0").select(
        F.lit("files"), "height", "width", "mode", F.sha2("data", 256))
    topic = common.frames(spark, odd).select(F.lit("topic"), "rows", "cols", "type", F.sha2("pixels", 256))
    assert rows_of(pictures) == rows_of(files.union(topic))


def test_image_table_holds_every_readable_image(spark, odd):
    got = outputs.images_to_frames_table(spark, odd).select("origin", "rows", "cols", "type", "pixels")
    assert rows_of(got) == rows_of(read_images(spark, odd).filter("height > 0").select("origin", "height", "width", "mode", "data"))


# Made-up model files, each with one fault.
STUMP = "<_><internalNodes>{}</internalNodes><leafValues>0 1</leafValues></_>"
MODEL = ("<opencv_storage><cascade>{head}<height>20</height><width>20</width><stages><_><stageThreshold>1</stageThreshold>"
         "<weakClassifiers>{stump}</weakClassifiers></_></stages>"
         "<features><_><rects><_>2 9 16 4 1.</_></rects><tilted>{tilted}</tilted></_></features></cascade></opencv_storage>")


@pytest.mark.parametrize("xml, reason", [
    ("no xml at all", "not_xml"),
    ("<opencv_storage><other/></opencv_storage>", "not_xml"),
    ("<opencv_storage><cascade><featureType>LBP</featureType></cascade></opencv_storage>", "unsupported_feature_type"),
    (MODEL.format(head="<featureType>haar</featureType>", stump=STUMP.format("0 -1 0 0.5"), tilted=0), "unsupported_feature_type"),
    (MODEL.format(head="", stump=STUMP.format("0 -1 0 0.5 1 -2 0 0.5"), tilted=1), "tree_too_deep"),
    (MODEL.format(head="", stump=STUMP.format("0 -1 7 0.5"), tilted=1), "tilted_feature"),
    (MODEL.format(head="", stump=STUMP.format("0 -1 7 0.5"), tilted=0), "bad_reference"),
    (MODEL.format(head="<featureType>HAAR</featureType>", stump=STUMP.format("0 -1 0 0.5"), tilted=0), None),
])
def test_refusal_reasons(spark, xml, reason):
    found = model_refusals(spark.createDataFrame([("m.xml", xml)], "path string, xml string")).collect()
    assert [r["reason"] for r in found] == ([reason] if reason else [])


def test_smallest_box():
    assert smallest_box(20, 20) == (32, 32) and smallest_box(24, 24) == (32, 32)


def test_undetectable_frames(spark, odd):
    got = {(r["camera_id"], r["path"]): (r["frames"], r["below_window"], r["undetectable"])
           for r in detection.undetectable_frames(spark, odd).collect()}
    from framesight.operators import decode as D
    from framesight.sources.tables import read_table
    frames = [f for t in ("frame_messages", "substream_messages")
              for f in D.valid_frames(D.check_records(read_table(spark, odd, t))).select("camera_id", "rows", "cols").collect()]
    want = {}
    for path, w, h in detection.model_table(spark, odd).select("path", "win_w", "win_h").distinct().collect():
        for camera, rows, cols in frames:
            n = want.setdefault((camera, path), [0, 0, 0])
            n[0] += 1
            n[1] += rows < h or cols < w
            n[2] += rows < 32 or cols < 32
    assert got == {k: tuple(n) for k, n in want.items() if n[2]}
