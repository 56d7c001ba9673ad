"""Gaps in the frame counters that senders put into their envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framesight.functions.envelope import END_MARK, parse_envelope

RANGE = 100_000


def lost_frames(messages: DataFrame) -> DataFrame:
    """Runs of counter values that no record of a topic and camera carries.

    Only records whose envelope has a text ``camera`` and a whole number ``seq`` of 0 or more count,
    whatever else is wrong with them.  A busy camera's numbers are ordered in ranges of RANGE, and
    each range's last number is followed by the first of the next range that has any.
    """
    item = "try_variant_get(_v, '$[0].{0}', '{1}')"
    kind = "schema_of_variant(try_variant_get(_v, '$[0].{0}', 'variant'))"
    numbers = (messages.select("topic", "timestamp", F.inline(F.array(parse_envelope(F.col("value")))))
               .filter(f"try_variant_get(_v, '$[1]', 'string') = '{END_MARK}' AND {kind.format('camera')} = 'STRING' "
                       f"AND {kind.format('seq')} = 'BIGINT'")
               .selectExpr("topic", "timestamp", item.format("camera", "string") + " AS camera", item.format("seq", "bigint") + " AS seq")
               .filter("seq >= 0").groupBy("topic", "camera", "seq").agg(F.min("timestamp").alias("seen_at"))
               .withColumn("part", F.expr(f"seq div {RANGE}")))
    here = F.struct("seq", "seen_at")
    firsts = numbers.groupBy("topic", "camera", "part").agg(F.min(here).alias("first"))
    after = firsts.select("topic", "camera", "part", F.lead("first").over(Window.partitionBy("topic", "camera").orderBy("part")).alias("after"))
    following = F.lead(here).over(Window.partitionBy("topic", "camera", "part").orderBy("seq"))
    return (numbers.withColumn("next", following).join(after, ["topic", "camera", "part"])
            .withColumn("next", F.coalesce("next", "after")).filter("next.seq > seq + 1")
            .select("topic", "camera", (F.col("seq") + 1).alias("first_missing"), (F.col("next.seq") - 1).alias("last_missing"),
                    (F.col("next.seq") - F.col("seq") - 1).alias("n_missing"), F.col("seen_at").alias("last_seen_at"),
                    F.col("next.seen_at").alias("next_seen_at")))
