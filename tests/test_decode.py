"""Envelope decoding: one made-up bad record per reason, exact round trips, plan shape."""

import base64
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from framesight import schemas, session
from framesight.functions.envelope import envelope_json, timestamp_text
from framesight.operators import decode as D
from framesight.plans import decoding, detection
from framesight.sources import read_messages

# Made-up envelopes for the test: a 2×2 BGR frame (blue, green, red, white).
GOOD = '{"timestamp":"2024-01-01 00:00:07.179","rows":2,"cols":2,"type":16,"data":"/wAAAP8AAAD/////"}'
GRAY = '{"timestamp":"2024-01-01 00:00:07.0","rows":2,"cols":2,"type":0,"data":"ChQUHg\\u003d\\u003d"}'

CASES = [
    (None, "empty_message"),
    ("", "empty_message"),
    ("not json", "malformed_json"),
    (GOOD.replace('"2024-01-01 00:00:07.179"', '"nope"'), "malformed_json"),
    (GOOD.replace('"rows":2', '"rows":"2"'), "malformed_json"),
    (GOOD.replace('"data":"/wAAAP8AAAD/////"', '"data":7'), "malformed_json"),
    (GOOD.replace(',"data":"/wAAAP8AAAD/////"', ''), "missing_field"),
    (GOOD.replace('"data"', '"payload"'), "missing_field"),
    (GOOD.replace('"timestamp":"2024-01-01 00:00:07.179"', '"timestamp":null'), "missing_field"),
    (GOOD.replace('"rows":2', '"rows":0'), "bad_dimensions"),
    (GOOD.replace('"cols":2', '"cols":-1'), "bad_dimensions"),
    (GOOD.replace('"type":16', '"type":5'), "unsupported_type"),
    (GOOD.replace("/wAAAP8AAAD/////", "A!A=="), "bad_base64"),
    (GOOD.replace("/wAAAP8AAAD/////", "A"), "bad_base64"),
    (GOOD.replace("/wAAAP8AAAD/////", "/wAAAP8A\\r\\nAAD/////"), "bad_base64"),
    (GOOD.replace("/wAAAP8AAAD/////", "AA=="), "size_mismatch"),
    (GOOD.replace('"rows":2,"cols":2', '"rows":2147483647,"cols":2147483647'), "size_mismatch"),
    (GOOD.replace('"rows":2', '"rows":2147483648'), "malformed_json"),
    (GOOD.replace('{', '{"extra":[1,2],', 1), None),
    (GOOD, None),
    (GRAY, None),
]


@pytest.fixture(scope="module")
def checked(spark):
    rows = [(b"cam-a", None if v is None else v.encode(), "frames", 0, i,
             dt.datetime(2024, 1, 1, 0, 0, 8), 0) for i, (v, _) in enumerate(CASES)]
    rows.append((None, b"\xff\xfe{", "frames", 0, len(CASES), dt.datetime(2024, 1, 1), 0))
    rows.append((b"cam-a", GOOD.encode(), "frames", 0, 19, dt.datetime(2024, 1, 1, 0, 0, 8), 0))
    df = spark.createDataFrame(rows, schemas.MESSAGES)
    return {r["offset"]: r for r in D.check_records(df).collect()}


def test_each_reason(checked):
    for i, (_, reason) in enumerate(CASES):
        assert checked[i]["reason"] == reason, (i, CASES[i])
    assert checked[len(CASES)]["reason"] == "malformed_json"
    assert len(checked) == len(CASES) + 1


def test_valid_frames_decode(spark, checked):
    good = checked[19]
    assert good["frame_ts"] == dt.datetime(2024, 1, 1, 0, 0, 7, 179000)
    assert (good["rows"], good["cols"], good["type"], good["channels"]) == (2, 2, 16, 3)
    assert base64.b64decode(checked[20]["data"]) == bytes([10, 20, 20, 30])


def test_timestamp_text_and_envelope(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 7, 179000),), (dt.datetime(2024, 1, 1, 0, 0, 7),),
         (dt.datetime(2024, 1, 1, 0, 0, 7, 120000),), (dt.datetime(2024, 1, 1, 0, 0, 7, 5),)], "ts timestamp")
    got = [r[0] for r in df.select(timestamp_text(F.col("ts"))).collect()]
    assert got == ["2024-01-01 00:00:07.179", "2024-01-01 00:00:07.0", "2024-01-01 00:00:07.12",
                   "2024-01-01 00:00:07.000005"]
    px = bytes([255, 0, 0, 0, 255, 0, 0, 0, 255, 255, 255, 255])
    one = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 7, 179000), 2, 2, 16, px)],
                                "ts timestamp, r int, c int, t int, p binary")
    v = one.select(envelope_json(F.col("ts"), F.col("r"), F.col("c"), F.col("t"), F.col("p"))).first()[0]
    assert v == GOOD


def test_long_payload_has_no_line_breaks(spark):
    px = bytes(range(256)) * 40
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), 40, 256, 0, px)],
                               "ts timestamp, r int, c int, t int, p binary")
    v = df.select(envelope_json(F.col("ts"), F.col("r"), F.col("c"), F.col("t"), F.col("p"))).first()[0]
    assert "\\r" not in v and "\\n" not in v and "\r" not in v


def test_envelope_is_parsed_once(spark, sf001):
    from framesight.sources import read_messages
    f = D.valid_frames(D.check_records(read_messages(spark, sf001))).filter(F.col("rows") > 50)
    plan = f._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert plan.count("Generate") == 1
    assert plan.count("Exchange") == 1


def test_metadata_jobs_shuffle_no_payload(spark, sf001):
    from framesight.sources import read_messages
    # Without an estimate of its size, a table is taken for a large one.
    many = spark.createDataFrame(read_messages(spark, sf001).collect(), schemas.MESSAGES)
    plan = D.rejected_records(D.check_records(many, partitions=8))._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("Exchange") == 1
    exchange = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchange
    body = plan[plan.index("Exchange"):]
    first_child = body.splitlines()[1] if len(body.splitlines()) > 1 else ""
    assert "pixels" not in first_child and "value#" not in first_child


@pytest.mark.parametrize("job", [detection.frozen_feed_runs, decoding.camera_daily_health, decoding.frame_brightness_hourly])
def test_reports_on_pixels_shuffle_none(spark, sf001, job):
    query = job(spark, sf001)._jdf.queryExecution()
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    shuffled = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", query.explainString(mode))
    assert shuffled
    assert not re.search(r"\b(pixels|value|data)#", " ".join(shuffled))


def test_many_small_tasks_for_frames(spark, data_root, monkeypatch):
    """13 tasks of equal length would keep 12 cores busy for twice as long as 12 do."""
    messages = read_messages(spark, str(data_root / "sf0.001"))
    monkeypatch.setattr(session, "estimated_bytes", lambda df: 13 * 64 << 20)
    assert D.check_records(messages).select("offset").rdd.getNumPartitions() >= 4 * 13
