import collections
import datetime as dt
import json

from pyspark.sql import functions as F

from framesight.operators.sequence import RANGE
from framesight.plans import decoding, detection
from framesight.sources.tables import read_table


def test_lost_frames_equal_a_plain_count(spark, odd):
    seen = collections.defaultdict(dict)
    for table in ("frame_messages", "substream_messages"):
        for r in read_table(spark, odd, table).select("topic", "timestamp", "value").collect():
            try:
                item = json.loads(bytes(r["value"] or b"").decode())
            except ValueError:
                continue
            if isinstance(item, dict) and isinstance(item.get("camera"), str) and type(item.get("seq")) is int and item["seq"] >= 0:
                numbers = seen[r["topic"], item["camera"]]
                numbers[item["seq"]] = min(numbers.get(item["seq"], dt.datetime.max), r["timestamp"])
    want = set()
    for (topic, camera), numbers in seen.items():
        order = sorted(numbers)
        want |= {(topic, camera, a + 1, b - 1, b - a - 1, numbers[a], numbers[b]) for a, b in zip(order, order[1:]) if b > a + 1}
    got = {tuple(r) for r in decoding.lost_frames(spark, odd).collect()}
    assert got == want and want


def test_gap_across_ranges(spark):
    from framesight.operators.sequence import lost_frames
    rows = [("t", dt.datetime(2026, 5, 5), bytearray(json.dumps({"camera": "c", "seq": n}).encode())) for n in (RANGE - 2, RANGE - 1, 3 * RANGE + 5)]
    found = lost_frames(spark.createDataFrame(rows, "topic string, timestamp timestamp, value binary")).collect()
    assert [(r["first_missing"], r["last_missing"]) for r in found] == [(RANGE, 3 * RANGE + 4)]


def test_dwell_sums_all_tracks(spark, sf001):
    tracks = detection.face_tracks(spark, sf001).select(F.count("*"), F.sum(F.unix_micros("track_end") - F.unix_micros("track_start"))).first()
    daily = detection.face_dwell_daily(spark, sf001).select(F.sum("tracks"), F.sum("total_seconds")).first()
    assert daily[0] == tracks[0] and abs(daily[1] * 1e6 - tracks[1]) < 10
