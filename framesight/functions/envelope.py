"""Column expressions that parse and validate frame envelopes.

All of this runs inside the JVM: the envelope is parsed once per record with
``from_json`` into a VARIANT, and each field's JSON kind is read with
``schema_of_variant``, so a quoted number or a fractional size is told apart
from a missing field without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Both patterns stand inside SQL text, which reads a double backslash as one.
# Capture time text: date, time and an optional fraction of 1 to 9 digits.
TIMESTAMP_TEXT_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?\\z"
# Standard Base64 alphabet with optional '=' padding and nothing else.
BASE64_TEXT_RE = r"^[A-Za-z0-9+/]*={0,2}\\z"

# Spark's parser takes more than JSON unless told otherwise.
JSON_ONLY = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

END_MARK = "\u241e end of record"


def parse_envelope(value: Column) -> Column:
    """A struct holding the parsed envelope; used through ``inline(array(...))``
    so the parse stays one expression that filters cannot duplicate.

    The text is parsed as the first of two array items.  If it holds anything but one JSON
    value, the second item isn't the marker, or nothing can be parsed.
    """
    text = value.cast("string")
    utf8_ok = F.is_valid_utf8(value)
    items = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')), "variant", JSON_ONLY)
    v = F.when(utf8_ok & (F.length(value) > 0), items)
    return F.struct(v.alias("_v"), text.alias("_text"), utf8_ok.alias("_utf8"))


def timestamp_text(ts: Column) -> Column:
    """UTC wall-clock text 'yyyy-MM-dd HH:mm:ss.f' with the fraction (up to 6
    digits) trimmed of trailing zeros, keeping at least one digit."""
    trimmed = F.regexp_replace(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"), "0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def encode_base64(data: Column) -> Column:
    """Padded standard Base64 without line breaks."""
    return F.translate(F.base64(data), "\r\n", "")


def envelope_json(ts: Column, rows: Column, cols: Column, type_: Column, pixels: Column) -> Column:
    """Canonical compact envelope: timestamp, rows, cols, type, data in this order."""
    return F.to_json(F.struct(timestamp_text(ts).alias("timestamp"), rows.alias("rows"),
                              cols.alias("cols"), type_.alias("type"),
                              encode_base64(pixels).alias("data")))


def snapshot_name(ts: Column) -> Column:
    """'WebCam-<epoch ms>.png' with the capture time in whole milliseconds, rounded down."""
    return F.format_string("WebCam-%d.png", F.unix_millis(ts))


def camera_from_origin(origin: Column) -> Column:
    """The path segment right after 'snapshots/' in an image file URI."""
    return F.regexp_extract(origin, r"snapshots/([^/]+)", 1)


def epoch_ms_from_origin(origin: Column) -> Column:
    """Epoch milliseconds in a snapshot name 'WebCam-<ms>.png'."""
    return F.regexp_extract(origin, r"WebCam-(-?[0-9]+)[^/]*$", 1).cast("bigint")
