"""Jobs compared with independent DuckDB SQL over the same tables."""

import pytest

from framesight.plans import decoding, outputs, reference_sql as R
from tests.conftest import duck, duck_rows, rows_of

PAIRS = [
    (decoding.frame_rejects, R.FRAME_REJECTS_SQL),
    (decoding.frame_decode, R.FRAME_DECODE_SQL),
    (decoding.frame_metadata, R.FRAME_METADATA_SQL),
    (decoding.reject_summary, R.REJECT_SUMMARY_SQL),
    (decoding.topic_partition_stats, R.TOPIC_PARTITION_STATS_SQL),
    (decoding.camera_clock_skew, R.CAMERA_CLOCK_SKEW_SQL),
    (decoding.payload_volume_daily, R.PAYLOAD_VOLUME_DAILY_SQL),
    (decoding.unknown_camera_messages, R.UNKNOWN_CAMERA_MESSAGES_SQL),
    (decoding.frames_off_spec, R.FRAMES_OFF_SPEC_SQL),
    (decoding.snapshot_name_collisions, R.SNAPSHOT_NAME_COLLISIONS_SQL),
    (decoding.topic_inspect, R.TOPIC_INSPECT_SQL),
    (decoding.envelope_decode, R.ENVELOPE_DECODE_SQL),
    (outputs.patch_label_conflicts, R.PATCH_LABEL_CONFLICTS_SQL),
    (outputs.duplicate_images, R.DUPLICATE_IMAGES_SQL),
    (outputs.archive_topic_reconcile, R.ARCHIVE_TOPIC_RECONCILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_reference(spark, data_root, scale, job, sql):
    root = str(data_root / scale)
    assert rows_of(job(spark, root)) == duck_rows(duck(root), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_health_counts(spark, data_root, scale):
    root = str(data_root / scale)
    got = decoding.camera_daily_health(spark, root).drop("mean_gray")
    assert rows_of(got) == duck_rows(duck(root), R.CAMERA_DAILY_HEALTH_COUNTS_SQL)


def test_decode_and_rejects_partition_the_records(spark, data_root):
    root = str(data_root / "odd")
    ok = decoding.frame_decode(spark, root).select("partition", "offset")
    bad = decoding.frame_rejects(spark, root).select("partition", "offset")
    inspect = decoding.topic_inspect(spark, root).select("partition", "offset")
    assert ok.join(bad, ["partition", "offset"]).count() == 0
    assert sorted(ok.union(bad).collect()) == sorted(inspect.collect())
