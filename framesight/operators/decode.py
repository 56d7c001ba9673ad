"""Decode frame records into typed frames, and set aside those that cannot be.

``check_records`` is the single parsing pass: it de-duplicates records by
(topic, partition, offset), parses each envelope once, and yields the typed
fields and the first reject reason.  ``valid_frames`` and ``rejected_records``
are two filters over it, so together they hold every distinct record once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesight.session import has_few_splits, task_count
from framesight.functions.envelope import (
    BASE64_TEXT_RE, END_MARK, TIMESTAMP_TEXT_RE, parse_envelope,
)

RECORD_KEY = ["topic", "partition", "offset"]
# Stored bytes of records per task.  A few thousand frames take a detector half a minute, so no core waits long for the last task.
TASK_BYTES = 16 << 20


def dedupe_records(messages: DataFrame, partitions: int | None = None,
                   within: str | None = None) -> DataFrame:
    """Keep one copy of a record delivered twice (same topic, partition, offset).

    Works on batch and streaming inputs; on a stream the seen keys are state.
    In batch the records are hash-partitioned on the key first, so copies meet
    in one shuffle and the de-duplication needs no map-side sort of payloads.
    The same partitioning spreads frames evenly over tasks whatever camera
    sent them, which is what the per-frame image work downstream needs.

    On a stream the seen keys are kept for good by default, so a copy however
    late is still dropped; ``within`` (e.g. "1 hour") bounds that state with a
    watermark on the record time instead, dropping records later than that.

    ``partitions`` fixes the number of tasks (adaptive execution does not
    merge them back), which is what CPU-heavy per-frame work wants; by default
    it follows the input's size (``session.task_count``).
    """
    if messages.isStreaming:
        if within:
            # Bounded state: copies are expected within ``within`` of record time.
            return (messages.withWatermark("timestamp", within)
                    .dropDuplicatesWithinWatermark(RECORD_KEY))
        return messages.dropDuplicates(RECORD_KEY)
    n = partitions or task_count(messages, TASK_BYTES)
    return messages.repartition(n, *RECORD_KEY).dropDuplicates(RECORD_KEY)


def check_records(messages: DataFrame, dedupe: bool = True,
                  partitions: int | None = None,
                  reduce: Callable[[DataFrame], DataFrame] | None = None, tiles: bool = False) -> DataFrame:
    """One row per distinct record with its typed envelope and reject reason.

    Columns: camera_id, topic, partition, offset, record_ts, value_bytes,
    frame_ts, rows, cols, type, channels, data (Base64 text), pixels (decoded,
    valid frames only), reason (NULL when the record is a valid frame) and
    ``kinds`` (JSON kind of each top-level field, for objects).

    Records are parsed and validated where they are read, and de-duplicated
    afterwards: the shuffle then carries only the columns a job uses (binary
    pixels rather than Base64 text, and no payload at all for jobs that only
    count or classify records).  An input too small to give every core a split is
    instead hash-partitioned by record first, so the parse is spread out.

    ``reduce`` is a row-wise step, such as a filter or a digest of the pixels, that
    keeps topic, partition and offset.  As copies are equal it is taken before they
    are dropped, and only what it leaves is shuffled.

    With ``tiles`` the records are parts of large frames: ``rows`` and ``cols`` are the frame's, the
    payload has the size of the tile, and the columns of TILE_FIELDS are added.
    """
    def _check(m: DataFrame) -> DataFrame:
        return _typed_records(m, tiles)

    if not dedupe or messages.isStreaming:
        c = _check(dedupe_records(messages) if dedupe else messages)
        return reduce(c) if reduce else c
    if reduce:
        return reduce(_check(messages)).dropDuplicates(RECORD_KEY)
    n = partitions or task_count(messages, TASK_BYTES)
    if has_few_splits(messages):
        # Few input splits: spread the records over n tasks by key first, so
        # parsing runs in parallel and the de-duplication needs no second shuffle.
        return _check(messages.repartition(n, *RECORD_KEY)).dropDuplicates(RECORD_KEY)
    return dedupe_records(_check(messages), n)


def _present(k: str) -> str:
    return f"({k} IS NOT NULL AND {k} <> 'VOID')"


# Stages of the per-record check, as SQL expressions (one analysis call each).
_ONE_VALUE = [
    "* EXCEPT (_v)",
    f"CASE WHEN try_variant_get(_v, '$[1]', 'string') = '{END_MARK}' THEN variant_get(_v, '$[0]', 'variant') END AS _v",
]
# What a tile's envelope has besides: its camera, the number of its frame, and its place and size there.
TILE_FIELDS = {"camera": "string", "seq": "bigint", "x": "int", "y": "int", "tile_rows": "int", "tile_cols": "int"}
_JSON_KIND = {"string": "STRING", "bigint": "BIGINT", "int": "BIGINT"}
_TS_EXPR = (f"CASE WHEN _ts_text RLIKE '{TIMESTAMP_TEXT_RE}' "
            "THEN try_cast(concat(_ts_text, 'Z') AS TIMESTAMP) END AS frame_ts")
_CHANNELS = "CASE type WHEN 0 THEN 1 WHEN 16 THEN 3 WHEN 24 THEN 4 END"
_PADS = "CASE WHEN endswith(data, '==') THEN 2 WHEN endswith(data, '=') THEN 1 ELSE 0 END"
_TILE_OUTSIDE = ("tile_rows <= 0 OR tile_cols <= 0 OR x < 0 OR y < 0 OR CAST(x AS BIGINT) + tile_cols > cols "
                 "OR CAST(y AS BIGINT) + tile_rows > rows")


def _reason(tiles: bool) -> str:
    """Why a record is no valid frame or tile, NULL if it is one."""
    fields = {"ts": "frame_ts"} | {f: f for f in ("rows", "cols", "type", "data", *(TILE_FIELDS if tiles else ()))}
    wrong = " OR ".join(f"({_present(f'_k_{k}')} AND {value} IS NULL)" for k, value in fields.items())
    whole = " AND ".join(_present(f"_k_{k}") for k in fields)
    height, width = ("tile_rows", "tile_cols") if tiles else ("rows", "cols")
    n_bytes = f"try_multiply(try_multiply(CAST({height} AS BIGINT), CAST({width} AS BIGINT)), CAST({_CHANNELS} AS BIGINT))"
    return f"""
CASE
  WHEN _value_null OR value_bytes = 0 THEN 'empty_message'
  WHEN NOT _utf8 OR _v IS NULL OR NOT _is_object OR {wrong} THEN 'malformed_json'
  WHEN NOT ({whole}) THEN 'missing_field'
  WHEN rows <= 0 OR cols <= 0 OR {_TILE_OUTSIDE if tiles else 'FALSE'} THEN 'bad_dimensions'
  WHEN {_CHANNELS} IS NULL THEN 'unsupported_type'
  WHEN NOT (data RLIKE '{BASE64_TEXT_RE}' AND CASE WHEN {_PADS} > 0 THEN length(data) % 4 = 0
                                                ELSE length(data) % 4 <> 1 END) THEN 'bad_base64'
  WHEN {n_bytes} IS NULL
    OR CAST(floor(CAST(length(data) - {_PADS} AS BIGINT) * 3 / 4) AS BIGINT) <> {n_bytes} THEN 'size_mismatch'
END"""


def _typed_records(m: DataFrame, tiles: bool) -> DataFrame:
    fields = {"rows": "int", "cols": "int", "type": "int", "data": "string"} | (TILE_FIELDS if tiles else {})
    kinds = [f"schema_of_variant(variant_get(_v, '$.{f}')) AS _k_{k}" for f, k in {"timestamp": "ts", **{f: f for f in fields}}.items()]
    typed = ["(startswith(_k_root, 'OBJECT') AND _text RLIKE '[}][ \\t\\r\\n]*\\\\z') AS _is_object",
             "CASE WHEN _k_ts = 'STRING' THEN variant_get(_v, '$.timestamp', 'string') END AS _ts_text",
             *[f"CASE WHEN _k_{f} = '{_JSON_KIND[t]}' THEN try_variant_get(_v, '$.{f}', '{t}') END AS {f}" for f, t in fields.items()]]
    out_columns = ["camera_id", "topic", "partition", "offset", "record_ts", "value_bytes", "frame_ts", "rows", "cols", "type",
                   f"CAST({_CHANNELS} AS INT) AS channels", "data", *(TILE_FIELDS if tiles else ()), f"{_reason(tiles)} AS reason", "_is_object",
                   "CASE WHEN _is_object THEN transform_values(try_variant_get(_v, '$', 'map<string, variant>'), "
                   "(k, v) -> schema_of_variant(v)) END AS kinds"]
    parsed = m.select(
        F.col("key").cast("string").alias("camera_id"),
        "topic", "partition", "offset",
        F.col("timestamp").alias("record_ts"),
        F.length("value").cast("bigint").alias("value_bytes"),
        F.col("value").isNull().alias("_value_null"),
        F.inline(F.array(parse_envelope(F.col("value")))),
    )
    out = (parsed.selectExpr(*_ONE_VALUE).selectExpr("*", "schema_of_variant(_v) AS _k_root", *kinds).selectExpr("*", *typed)
           .selectExpr("*", _TS_EXPR).selectExpr(*out_columns))
    return out.selectExpr("*", "CASE WHEN reason IS NULL THEN try_to_binary(data, 'base64') END "
                               "AS pixels")


FRAME_COLUMNS = ["camera_id", "partition", "offset", "frame_ts", "rows", "cols", "type", "pixels"]


def valid_frames(checked: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed frames with raw pixels: the records that pass every check.

    Columns: camera_id, topic, partition, offset, record_ts, frame_ts, rows,
    cols, type, channels, pixels, plus any of ``keep``.
    """
    extra = [c for c in (keep or []) if c not in FRAME_COLUMNS]
    return (checked.filter(F.col("reason").isNull())
            .select("camera_id", "topic", "partition", "offset", "record_ts", "frame_ts",
                    "rows", "cols", "type", "channels", "pixels", *extra))


def rejected_records(checked: DataFrame) -> DataFrame:
    """camera_id, partition, offset, record_ts, reason for every refused record."""
    return (checked.filter(F.col("reason").isNotNull())
            .select("camera_id", "topic", "partition", "offset", "record_ts", "reason"))


def envelope_fields(messages: DataFrame) -> DataFrame:
    """The fixed five-field envelope, flattened; a field is NULL when absent,
    JSON null or not of its kind, and all are NULL when the value is not one
    JSON object.  Records with a NULL value give no row."""
    c = check_records(messages)
    obj = F.coalesce(F.col("_is_object"), F.lit(False))
    return (c.filter(F.col("value_bytes").isNotNull())
            .select("partition", "offset",
                    F.when(obj, F.col("frame_ts")).alias("timestamp"),
                    *[F.when(obj, F.col(k)).alias(k) for k in ("rows", "cols", "type", "data")]))


def inspect_topic(messages: DataFrame) -> DataFrame:
    """Every distinct record as readable text; invalid UTF-8 becomes U+FFFD."""
    return (dedupe_records(messages)
            .select("topic", "partition", "offset",
                    F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
                    F.make_valid_utf8(F.col("value").cast("string")).alias("value_text")))


def frame_metadata(frames: DataFrame) -> DataFrame:
    """Shape, type, channel count and payload size of each frame."""
    return frames.select("camera_id", "partition", "offset", "frame_ts", "rows", "cols", "type",
                         "channels",
                         (F.col("rows").cast("bigint") * F.col("cols") * F.col("channels"))
                         .alias("n_bytes"))


def field_inventory(messages: DataFrame) -> DataFrame:
    """Which top-level fields the envelopes carry, how often, and of which JSON kinds."""
    c = check_records(messages).filter(F.col("_is_object"))
    fields = c.select(F.explode("kinds").alias("field", "k"))
    k = F.col("k")
    json_kind = (F.when(k == "VOID", None)
                 .when(k == "BIGINT", "integer")
                 .when(k.rlike(r"^DECIMAL\([0-9]+,0\)$"), "integer")
                 .when(k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT"), "number")
                 .when(k == "STRING", "string")
                 .when(k == "BOOLEAN", "boolean")
                 .when(k.startswith("OBJECT"), "object")
                 .when(k.startswith("ARRAY"), "array")
                 .otherwise(F.lower(k)))
    return (fields.select("field", json_kind.alias("kind"))
            .groupBy("field")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_if(F.col("kind").isNull()).alias("n_null"),
                 F.array_sort(F.collect_set("kind")).alias("kinds")))
