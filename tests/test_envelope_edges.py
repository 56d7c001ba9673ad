"""Envelopes at the edges of the format.  All records here are made up for the test."""

import base64
import datetime as dt

import pytest

from framesight import schemas
from framesight.operators.decode import check_records

NOW = dt.datetime(2026, 5, 5, 12, 0, 0)


def envelope(data: bytes, rows: int, cols: int, kind: int = 0, text: str | None = None) -> str:
    coded = base64.b64encode(data).decode() if text is None else text
    return '{"timestamp":"2026-05-05 11:59:59.5","rows":%d,"cols":%d,"type":%d,"data":"%s"}' % (rows, cols, kind, coded)


def reasons(spark, values: list[str]) -> list[str | None]:
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = [(b"cam", v.encode(), "frames", 0, i, NOW, 0) for i, v in enumerate(values)]
    found = check_records(spark.createDataFrame(rows, schemas.MESSAGES)).select("offset", "reason").collect()
    return [r["reason"] for r in sorted(found)]


def test_one_json_object_and_nothing_else(spark):
    good = envelope(b"1234", 2, 2)
    assert reasons(spark, [good, good + " \n", good + good, good + " junk}", good + ",1", "[" + good + "]", good[:-1] + ',"rows":2}']) == [
        None, None, "malformed_json", "malformed_json", "malformed_json", "malformed_json", None]


@pytest.mark.parametrize("coded, reason", [("AAAAAA==\\r\\n", "bad_base64"), ("AAAA\\r\\n", "bad_base64"), ("AAAAAA==", None)])
def test_base64_text_may_not_end_in_a_line_break(spark, coded, reason):
    assert reasons(spark, [envelope(b"", 2, 2, text=coded)]) == [reason]


def test_large_frame_is_valid(spark):
    assert reasons(spark, [envelope(bytes(3840 * 2160 * 3), 2160, 3840, 16)]) == [None]
