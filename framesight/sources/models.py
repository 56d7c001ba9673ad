"""Detector model files → a table of cascade stumps, and the files refused.

Model files hold a boosted cascade of upright Haar-like stumps in the common
XML layout (window size, stages of weak classifiers, feature rectangles).  The
XML is parsed on executors with Spark's ``from_xml`` against an explicit
schema, so single-element lists still come back as arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framesight.functions.cascade import Cascade, cascade_from_rows

CASCADE_XML_SCHEMA = (
    "cascade STRUCT<featureType: STRING, height: STRING, width: STRING, "
    "stages: STRUCT<_: ARRAY<STRUCT<stageThreshold: STRING, "
    "weakClassifiers: STRUCT<_: ARRAY<STRUCT<internalNodes: STRING, leafValues: STRING>>>>>>, "
    "features: STRUCT<_: ARRAY<STRUCT<rects: STRUCT<_: ARRAY<STRING>>, tilted: STRING>>>>, "
    "_corrupt_record STRING"
)

# Reasons a model file is refused, in the order they are tested.
REFUSAL_REASONS = ("not_xml", "unsupported_feature_type", "tree_too_deep",
                   "tilted_feature", "bad_reference")

# A cascade is a small artifact; refuse to broadcast anything larger than this.
MAX_BROADCAST_STUMPS = 200_000


def _numbers(text_col: str) -> str:
    return f"split(trim({text_col}), '[ \\t\\r\\n]+')"


def parse_cascade_files(files: DataFrame) -> DataFrame:
    """path, the parsed cascade struct ``c`` and the refusal ``reason`` (NULL when usable)."""
    parsed = files.select("path", F.from_xml("xml", CASCADE_XML_SCHEMA,
                                              {"mode": "PERMISSIVE"}).alias("m"))
    c = "m.cascade"
    nodes = f"transform(flatten(transform({c}.stages._, s -> s.weakClassifiers._)), " \
            f"wc -> {_numbers('wc.internalNodes')})"
    n_features = f"coalesce(size({c}.features._), 0)"
    reason = F.expr(f"""
        CASE
          WHEN m._corrupt_record IS NOT NULL OR {c} IS NULL THEN 'not_xml'
          WHEN {c}.featureType IS NOT NULL AND trim({c}.featureType) <> 'HAAR'
               THEN 'unsupported_feature_type'
          WHEN exists({nodes}, n -> size(n) <> 4 OR n[0] <> '0' OR n[1] <> '-1')
               THEN 'tree_too_deep'
          WHEN exists({c}.features._, f -> trim(f.tilted) = '1') THEN 'tilted_feature'
          WHEN exists({nodes}, n -> try_cast(n[2] AS INT) IS NULL
                      OR try_cast(n[2] AS INT) < 0
                      OR try_cast(n[2] AS INT) >= {n_features}) THEN 'bad_reference'
        END""")
    return parsed.select("path", F.col(c).alias("c"), reason.alias("reason"))


def model_refusals(files: DataFrame) -> DataFrame:
    """path and reason of every model file that cannot be used."""
    return parse_cascade_files(files).filter("reason IS NOT NULL").select("path", "reason")


def model_table(files: DataFrame) -> DataFrame:
    """One row per stump of each usable model file.

    Columns: path, win_w, win_h, stage, stage_threshold, stump, feature,
    threshold, left_value, right_value, rects (x, y, w, h, weight in file order).
    Copies of a file under other paths give their own rows.
    """
    ok = parse_cascade_files(files).filter("reason IS NULL")
    stages = ok.select(
        "path",
        F.expr("cast(trim(c.width) AS INT)").alias("win_w"),
        F.expr("cast(trim(c.height) AS INT)").alias("win_h"),
        F.col("c.features._").alias("features"),
        F.posexplode("c.stages._").alias("stage", "st"),
    )
    stumps = stages.select(
        "path", "win_w", "win_h", "features", "stage",
        F.expr("cast(trim(st.stageThreshold) AS DOUBLE)").alias("stage_threshold"),
        F.posexplode("st.weakClassifiers._").alias("stump", "wc"),
    )
    nodes = F.expr(_numbers("wc.internalNodes"))
    leaves = F.expr(_numbers("wc.leafValues"))
    with_nodes = stumps.select(
        "path", "win_w", "win_h", "stage", "stage_threshold", "stump", "features",
        nodes[2].cast("int").alias("feature"),
        nodes[3].cast("double").alias("threshold"),
        leaves[0].cast("double").alias("left_value"),
        leaves[1].cast("double").alias("right_value"),
    )
    rect = F.expr(f"""transform(features[feature].rects._, r -> named_struct(
        'x', cast({_numbers('r')}[0] AS INT), 'y', cast({_numbers('r')}[1] AS INT),
        'w', cast({_numbers('r')}[2] AS INT), 'h', cast({_numbers('r')}[3] AS INT),
        'weight', cast({_numbers('r')}[4] AS DOUBLE)))""")
    return with_nodes.select("path", "win_w", "win_h", "stage", "stage_threshold", "stump",
                             "feature", "threshold", "left_value", "right_value",
                             rect.alias("rects"))


def collect_cascades(models: DataFrame, paths: list[str] | None = None) -> dict[str, Cascade]:
    """Bring usable cascades to the driver for broadcasting, after a size check.

    Raises when a requested path is missing or refused, so a job never starts
    with an unusable model.
    """
    if paths is not None:
        models = models.filter(F.col("path").isin(paths))
    n = models.count()
    if n > MAX_BROADCAST_STUMPS:
        raise ValueError(f"model table has {n} stumps, more than {MAX_BROADCAST_STUMPS}")
    by_path: dict[str, list] = {}
    for r in models.collect():
        by_path.setdefault(r["path"], []).append(r.asDict(recursive=True))
    if paths is not None:
        missing = [p for p in paths if p not in by_path]
        if missing:
            raise ValueError(f"model file(s) missing or refused: {missing}")
    return {p: cascade_from_rows(rows) for p, rows in by_path.items()}


def load_cascade(spark: SparkSession, files: DataFrame, path: str) -> Cascade:
    """The cascade stored at ``path`` in a model-file table (refused files raise)."""
    refused = model_refusals(files.filter(F.col("path") == path)).collect()
    if refused:
        raise ValueError(f"model file {path} refused: {refused[0]['reason']}")
    return collect_cascades(model_table(files), [path])[path]
