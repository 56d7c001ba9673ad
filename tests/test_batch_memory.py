"""Jobs that hand frames to Python do so in small batches, however large a table is."""

import pytest

from framesight.plans import decoding, detection, outputs, streams
from framesight.session import BATCH_BYTES, BATCH_SIZE, SPARKS_BATCH_BYTES

JOBS = [
    streams.detect_and_archive_annotated,
    detection.face_tracks,
    outputs.detections_merge,
    outputs.map_frames,
    detection.frame_annotate,
    streams.stream_face_count,
    decoding.camera_daily_health,
    detection.detect_min_neighbors_sweep,
]


@pytest.mark.parametrize("job", JOBS)
def test_batches_are_bounded(spark, data_root, job):
    spark.conf.set(BATCH_SIZE, SPARKS_BATCH_BYTES)
    job(spark, str(data_root / "sf0.001"))
    assert int(spark.conf.get(BATCH_SIZE).rstrip("b")) == BATCH_BYTES


def test_sweep_groups_each_frame_once(spark, data_root):
    sweep = detection.detect_min_neighbors_sweep(spark, str(data_root / "sf0.001"))
    plan = sweep._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2  # the search and the grouping; each takes a Python worker per core
