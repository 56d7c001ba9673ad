"""Faces in tiled frames against a search of the whole frame."""

import json
from base64 import b64encode

import numpy as np

from framesight.functions import cascade as C
from framesight.functions import pixels as P
from framesight.operators import decode as D
from framesight.sources.tables import read_table


def searched(picture, model):
    found = C.scan(P.equalize(P.to_gray(picture)), model)
    return C.group(found, 2, picture.shape[1], picture.shape[0])


def test_bad_tiles_have_reasons(spark):
    good = {"camera": "a", "seq": 1, "timestamp": "2026-05-08 17:10:16.5", "rows": 4, "cols": 4, "type": 0, "x": 2, "y": 0,
            "tile_rows": 2, "tile_cols": 2, "data": b64encode(b"abcd").decode()}
    made = [good, good | {"x": 3}, good | {"tile_rows": 0}, good | {"camera": 5}, good | {"seq": None}, good | {"seq": 2**63}, good | {"tile_cols": 1}]
    rows = [(None, json.dumps(m).encode(), "tiles", 0, k) for k, m in enumerate(made)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint").selectExpr("*", "timestamp_millis(0) as timestamp")
    found = {r["offset"]: r["reason"] for r in D.check_records(records, tiles=True).collect()}
    assert [found[k] for k in range(7)] == [None, "bad_dimensions", "bad_dimensions", "malformed_json", "missing_field", "malformed_json", "size_mismatch"]
