"""Judge captures by the URL lists as they were when each page was fetched.

List entries are dated: a host is added to a list, removed, added again.  Each addition is valid
until the next change of the same entry.  A capture is blocked if an entry for its host, or for a
domain above it, was valid at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framesight.llm.barrier import unused_name

_VALID = "array<struct<list_name:string,host:string,valid_from:timestamp,valid_to:timestamp>>"


def host_of(url: Column) -> Column:
    """Lower-case host of an absolute URL without user, port or final dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)", 1)
    return F.nullif(F.regexp_replace(host, r"\.$", ""), F.lit(""))


def domains_of(host: Column) -> Column:
    """The host and all domains above it: a.b.c, b.c, c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated changes (list_name, host, added, changed_at) into list_name, host, valid_from, valid_to.

    An entry is valid from its addition up to, but not including, its next change; ``valid_to`` is
    null while it still stands.  Of changes at one moment a removal counts.  Changes without a
    host or time are ignored, and repeated rows count once.
    """
    entry = Window.partitionBy("list_name", "host").orderBy("changed_at")
    return (changes.filter("host is not null and changed_at is not null")
            .groupBy("list_name", F.lower("host").alias("host"), "changed_at").agg(F.bool_and(F.coalesce("added", F.lit(False))).alias("added"))
            .withColumn("valid_to", F.lead("changed_at").over(entry)).filter("added")
            .select("list_name", "host", F.col("changed_at").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at and any other columns) with ``capture_host``, ``blocked`` and ``blocked_by``.

    ``blocked_by`` names the valid entries as list:host, in order.  A capture without a host or a
    fetch time is not blocked.  All rows stay, repeated ones too.  What was valid when is gathered
    once for each distinct host, so a host with a third of all captures adds no work there.
    """
    known = unused_name(captures, "known")
    captures = captures.withColumn("capture_host", host_of(F.col("url")))
    entries = (validity_intervals(changes).groupBy("host")
               .agg(F.collect_list(F.struct("list_name", "host", "valid_from", "valid_to")).alias("valid")))
    hosts = captures.select(F.col("capture_host").alias("of")).filter("of is not null").distinct()
    history = (hosts.withColumn("host", F.explode(domains_of(F.col("of")))).join(entries, "host")
               .groupBy("of").agg(F.flatten(F.collect_list("valid")).cast(_VALID).alias("history")))
    history = history.select(F.struct("of", "history").alias(known))
    at = captures["fetched_at"]
    active = F.filter(F.col(f"{known}.history"), lambda e: (e["valid_from"] <= at) & (e["valid_to"].isNull() | (at < e["valid_to"])))
    names = F.array_sort(F.transform(active, lambda e: F.concat_ws(":", e["list_name"], e["host"])))
    return (captures.join(history, F.col("capture_host") == F.col(f"{known}.of"), "left")
            .withColumn("blocked_by", F.coalesce(names, F.array().cast("array<string>")))
            .withColumn("blocked", F.size("blocked_by") > 0).drop(known))
