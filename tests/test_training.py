"""Boosted-stump training: held-out accuracy, determinism, and the written cascade file."""

import numpy as np
import pandas as pd
import pytest

from framesight.functions import cascade as C
from framesight.functions import pixels as P
from framesight.operators import training as TR
from framesight.plans.outputs import training_split
from framesight.sources import models as M
from framesight.sources import read_patches


@pytest.fixture(scope="module")
def trained(spark, sf001):
    train_rows, held = training_split(read_patches(spark, sf001))
    return TR.train(train_rows), held.collect(), train_rows


def predict(cascade, pixels):
    eq = P.equalize(P.as_image(pixels, 24, 24, 0))
    return int(len(C.scan(eq, cascade, 1.1, (24, 24))) > 0)


def test_model_shape_and_held_out_accuracy(spark, trained):
    stumps, held, _ = trained
    assert 0 < len(stumps) <= 200
    for rects, thr, lv, rv in stumps:
        assert all(0 <= x and 0 <= y and x + w <= 24 and y + h <= 24 and float(wt).is_integer()
                   for x, y, w, h, wt in rects)
    files = spark.createDataFrame([("trained.xml", TR.cascade_xml(stumps))], "path string, xml string")
    assert M.model_refusals(files).count() == 0
    cascade = M.load_cascade(spark, files, "trained.xml")
    assert len(cascade.stages) == 1 and len(cascade.stages[0][1]) == len(stumps)
    acc = np.mean([predict(cascade, r["pixels"]) == r["label"] for r in held])
    assert acc >= 0.85


def test_same_input_same_model(trained):
    stumps, _, train_rows = trained
    assert TR.train(train_rows.repartition(3)) == stumps


def test_features_are_computed_in_bounded_parts():
    batches = [pd.DataFrame({"patch_id": range(n)}) for n in (1000, 0, 3)]
    parts = list(TR._parts(batches))
    assert max(map(len, parts)) <= 256
    assert pd.concat(parts)["patch_id"].tolist() == [*range(1000), *range(3)]
