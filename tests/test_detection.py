"""Detection end to end on frames with planted patterns, through the envelope round trip."""

import os

import pytest
from pyspark.sql import functions as F

from framesight.operators import decode as D
from framesight.operators import detect as X
from framesight.operators import publish as PB
from framesight.sources import models as M
from tests.fixture_frames import PATTERN_MODEL_XML, planted_frames


@pytest.fixture(scope="module")
def planted(spark, data_root):
    pdf = planted_frames(os.path.join(data_root, "sf0.001", "events.parquet"))
    return spark.createDataFrame(pdf)


@pytest.fixture(scope="module")
def pattern_model(spark):
    files = spark.createDataFrame([("models/pattern.xml", PATTERN_MODEL_XML)], "path string, xml string")
    return M.load_cascade(spark, files, "models/pattern.xml")


def as_messages(records):
    return records.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("frames").alias("topic"), F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))


def test_round_trip_and_planted_faces(spark, planted, pattern_model):
    records = PB.frame_records(planted, "frames")
    msgs = as_messages(records)
    frames = D.valid_frames(D.check_records(msgs))
    back = frames.join(planted.select(F.col("offset"), F.col("pixels").alias("orig"),
                                      F.col("frame_ts").alias("ts0")), "offset")
    assert back.filter((F.col("pixels") != F.col("orig")) | (F.col("frame_ts") != F.col("ts0"))).count() == 0
    assert back.count() == 50

    d = X.with_faces(frames, spark, pattern_model)
    counts = X.face_counts(d).join(planted.select("offset", "k"), "offset")
    assert counts.filter(F.col("face_count") != F.col("k")).count() == 0
    faces = X.explode_faces(d)
    assert faces.count() == 49
    per_cam = {r["camera_id"]: r["count"] for r in faces.groupBy("camera_id").count().collect()}
    assert per_cam == {"cam-0": 11, "cam-1": 15, "cam-2": 14, "cam-3": 9}
    first = sorted((r["offset"], r["x"], r["y"], r["width"], r["neighbors"])
                   for r in faces.filter(F.col("offset") <= 80).collect())
    assert first == [(20, 7, 3, 38, 9), (40, 7, 4, 39, 14), (40, 56, 5, 37, 10), (80, 5, 4, 38, 15)]


def test_candidates_and_sweep(spark, planted, pattern_model):
    c = X.with_candidates(planted, spark, pattern_model)
    assert c.select(F.sum(F.size("candidates"))).first()[0] == 596
    sweep = c.select(X.group_counts_udf([0, 2, 8, 12])(F.col("candidates"), F.col("rows"),
                                                      F.col("cols")).alias("g"))
    totals = (sweep.select(F.explode("g").alias("s"))
              .groupBy("s.min_neighbors").agg(F.sum("s.face_count").alias("n")).collect())
    got = {r["min_neighbors"]: r["n"] for r in totals}
    assert got == {0: 596, 2: 49, 8: 41, 12: 28}


def test_results_do_not_depend_on_partitioning(spark, planted, pattern_model):
    a = X.explode_faces(X.with_faces(planted.repartition(1), spark, pattern_model))
    b = X.explode_faces(X.with_faces(planted.repartition(7, "offset"), spark, pattern_model))
    assert sorted(a.drop("frame_ts").collect()) == sorted(b.drop("frame_ts").collect())


def test_crops_and_annotation(spark, planted, pattern_model):
    d = X.with_faces(planted.filter("offset = 40"), spark, pattern_model)
    crops = X.crops(d).collect()
    assert [(r["width"], r["height"], len(r["crop"])) for r in crops] == [(39, 39, 1521), (37, 37, 1369)]
    ann = X.annotate(d).first()
    orig = planted.filter("offset = 40").first()["pixels"]
    assert len(ann["annotated"]) == len(orig) and ann["annotated"] != orig
    e = X.ellipses(spark.createDataFrame([(1, 2, 0, 10, 20, 31, 40)],
                                         "partition int, offset long, face_idx int, x int, y int, "
                                         "width int, height int")).first()
    assert (e["center_x"], e["center_y"], e["half_w"], e["half_h"]) == (25.5, 40.0, 15.5, 20.0)


def test_frames_spread_evenly_over_tasks(spark, data_root):
    from framesight.sources import read_messages
    msgs = read_messages(spark, str(data_root / "sf0.1"))
    frames = D.valid_frames(D.check_records(msgs, partitions=8))
    counts = [r["n"] for r in frames.groupBy(F.spark_partition_id().alias("p"))
              .agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(counts) == 8
    assert max(counts) <= 2 * (sum(counts) / len(counts))


def test_fused_annotation_matches_two_step(spark, planted, pattern_model):
    two = X.annotate(X.with_faces(planted, spark, pattern_model)).select("offset", "annotated")
    one = X.with_faces_and_annotation(planted, spark, pattern_model).select("offset", "annotated")
    assert sorted(two.collect()) == sorted(one.collect())
