"""Labelled patches: detector scores, model evaluation and label conflicts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framesight.functions import cascade as C
from framesight.functions import pixels as P
from framesight.operators.detect import DEFAULT, DetectorSettings


def any_window_udf(spark: SparkSession, models: dict, settings: DetectorSettings = DEFAULT,
                   min_size_is_window: bool = False):
    """UDF (pixels, width, height) of a gray patch → for each model, 1 when at least
    one window passes every stage (no grouping), else 0."""
    paths = sorted(models)
    bc = spark.sparkContext.broadcast(([(p, models[p]) for p in paths], settings,
                                       min_size_is_window))
    t = pa.struct([("path", pa.string()), ("predicted", pa.int32())])
    rt = T.ArrayType(T.StructType([T.StructField("path", T.StringType()),
                                   T.StructField("predicted", T.IntegerType())]))

    @F.arrow_udf(rt)
    def predict(pixels: pa.Array, widths: pa.Array, heights: pa.Array) -> pa.Array:
        ms, s, own_window = bc.value
        out = []
        for px, w, h in zip(pixels.to_pylist(), widths.to_pylist(), heights.to_pylist()):
            if px is None or w is None or h is None or len(px) < w * h:
                out.append(None)
                continue
            eq = P.equalize(P.as_image(px, h, w, 0))
            row = []
            for p, m in ms:
                size = (m.win_w, m.win_h) if own_window else s.min_size
                c = C.scan(eq, m, s.scale_factor, size, s.max_size)
                row.append(dict(path=p, predicted=int(len(c) > 0)))
            out.append(row)
        return pa.array(out, type=pa.list_(t))

    return predict.asNondeterministic()


def patch_predictions(spark: SparkSession, patches: DataFrame, models: dict,
                      settings: DetectorSettings, min_size_is_window: bool = False) -> DataFrame:
    """patch_id, label, path, predicted for every patch and model."""
    udf = any_window_udf(spark, models, settings, min_size_is_window)
    p = patches.select("patch_id", "label",
                       udf(F.col("pixels"), F.col("width"), F.col("height")).alias("r"))
    return (p.select("patch_id", "label", F.explode("r").alias("r"))
            .select("patch_id", "label", "r.path", "r.predicted"))


def confusion(predictions: DataFrame) -> DataFrame:
    """tp, fp, fn, tn, precision and recall per model path."""
    lab, pred = F.col("label"), F.col("predicted")
    c = (predictions.groupBy("path")
         .agg(F.count_if((lab == 1) & (pred == 1)).alias("tp"),
              F.count_if((lab == 0) & (pred == 1)).alias("fp"),
              F.count_if((lab == 1) & (pred == 0)).alias("fn"),
              F.count_if((lab == 0) & (pred == 0)).alias("tn")))
    return c.select("path", "tp", "fp", "fn", "tn",
                    F.when(F.col("tp") + F.col("fp") > 0,
                           F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                    F.when(F.col("tp") + F.col("fn") > 0,
                           F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"))


def label_conflicts(patches: DataFrame) -> DataFrame:
    """Groups of byte-identical patches that carry both labels."""
    g = (patches.groupBy("width", "height", "pixels")
         .agg(F.min("patch_id").alias("first_patch_id"), F.count(F.lit(1)).alias("n_patches"),
              F.count_if(F.col("label") == 1).alias("n_face"),
              F.count_if(F.col("label") == 0).alias("n_not_face"),
              F.count_if(F.col("label").isNull()).alias("n_unlabelled")))
    return (g.filter((F.col("n_face") > 0) & (F.col("n_not_face") > 0))
            .select("first_patch_id", "n_patches", "n_face", "n_not_face", "n_unlabelled"))
