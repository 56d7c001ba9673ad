"""Mix document sources to target weights by temperature.

A source's share of all tokens is raised to an exponent between 0 and 1 and normalised.  1 keeps
the natural shares, 0 makes all sources equal.  The exponent is bisected to the flattest mix
whose scarcest source is not repeated more often than allowed, or to a target entropy.  Budgets
are as large as it takes to use every document at least once, and each source spends its budget
block by block, in a new random order of blocks for every pass over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framesight.llm.barrier import unused_name
from framesight.session import materialize

BLOCKS = 64


# Scripts that don't part words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3041-\u30FF\u3400-\u4DBF\u4E00-\u9FFF"


def count_words(text: Column) -> Column:
    """Words between ASCII white space, where each character of an unspaced script is a word; at least
    1, so that an empty text has a weight."""
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    unspaced = F.regexp_count(text, F.lit(rf"[{UNSPACED}]|[^\x20\x09-\x0D{UNSPACED}]+"))
    return F.greatest(F.coalesce(F.when(text.rlike(f"[{UNSPACED}]"), unspaced).otherwise(words), F.lit(0)), F.lit(1)).cast("bigint")


def bisect_exponent(sources: DataFrame, max_repetition: float | None, target_entropy: float | None,
                    steps: int = 6) -> float:
    """The smallest exponent that meets the repetition limit, or the one with the target entropy (nats).

    ``sources`` has a column share.  Each pass over it evaluates 15 exponents at once and keeps
    the sixteenth of the interval where the condition turns; both conditions are monotonic.
    """
    low, high = 0.0, 1.0
    for _ in range(steps):
        tried = [low + (high - low) * k / 16 for k in range(1, 16)]
        power = [F.pow("share", F.lit(a)) for a in tried]
        rows = sources.agg(F.max("share").alias("most"), F.min("share").alias("least"),
                           F.array(*[F.sum(p) for p in power]).alias("total"),
                           F.array(*[F.sum(p * F.log("share")) for p in power]).alias("logs")).first()
        if rows["most"] is None:
            return 1.0
        for a, total, logs in zip(tried, rows["total"], rows["logs"]):
            if target_entropy is not None:
                from math import log
                enough = log(total) - a * logs / total <= target_entropy
            else:
                enough = (rows["most"] / rows["least"]) ** (1 - a) <= max_repetition
            if enough:
                high = a
                break
            low = a
    return high


def plan_blocks(docs: DataFrame, max_repetition: float | None = 2.0, target_entropy: float | None = None) -> DataFrame:
    """One row for each pass of each source over each of its blocks.

    Columns: source, block, pass, weight and budget of the source (tokens), start (tokens the source
    spends before the block) and block_tokens.  A null source is a source of its own.
    """
    blocks = materialize(docs.select("source", block_of(docs["doc_id"]).alias("block"), count_words(docs["text"]).alias("n"))
                         .groupBy("source", "block").agg(F.sum("n").alias("block_tokens")))
    totals = blocks.groupBy("source").agg(F.sum("block_tokens").alias("tokens"))
    total = totals.agg(F.sum("tokens")).first()[0] or 1
    shares = materialize(totals.withColumn("share", F.col("tokens") / F.lit(float(total))))
    exponent = bisect_exponent(shares, max_repetition, target_entropy)
    raised = F.pow("share", F.lit(exponent))
    norm, spend = shares.agg(F.sum(raised), F.max(F.col("tokens") / raised)).first()
    # The source with the most tokens for its weight is used once; the others are repeated to match it.
    sources = shares.select(F.col("source").alias("of"), "tokens", (raised / F.lit(norm or 1.0)).alias("weight"),
                            F.greatest(raised * F.lit(spend or 0.0), F.col("tokens")).alias("budget"))
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64("source", "block", "pass"), "block")
    return (blocks.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.floor(F.col("budget") / F.col("tokens")).cast("int"))))
            .withColumn("start", F.col("pass") * F.col("tokens")
                        + F.coalesce(F.sum("block_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            # A block is spent if more than half of it fits into what is left.
            .filter((F.col("pass") == 0) | (F.col("start") + F.col("block_tokens") / 2 < F.col("budget")))
            .drop("tokens"))


def block_of(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(BLOCKS)).cast("int")


def _copies(docs: DataFrame, plan: DataFrame, name: str = "spent") -> DataFrame:
    """``docs`` once for every pass that uses it, with the plan's columns in a struct ``name``."""
    plan = plan.groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "start", "block_tokens", "budget", "weight"))).alias("passes"))
    plan = plan.select(F.struct("source", "block", "passes").alias(unused_name(docs, "planned")))
    of = plan[plan.columns[0]]
    return (docs.join(plan, docs["source"].eqNullSafe(of["source"]) & (block_of(docs["doc_id"]) == of["block"]))
            .select(*[docs[c] for c in docs.columns], F.explode(of["passes"]).alias(name)))


def mixing_schedule(docs: DataFrame, max_repetition: float | None = 2.0, target_entropy: float | None = None) -> DataFrame:
    """What to train on and when: a row for every use of every document.

    Returns doc_id, source, pass (0 for the first use), n_tokens, weight of the source, and place
    between 0 and 1: sorting by it interleaves all sources at their weights.  Every document is
    used at least once; one without text counts as one token.
    """
    docs = docs.select("doc_id", "source", "text")
    plan = plan_blocks(docs, max_repetition, target_entropy)
    within = F.pmod(F.xxhash64("doc_id", "spent.pass"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (_copies(docs.select("doc_id", "source", count_words(docs["text"]).alias("n_tokens")), plan)
            .select("doc_id", "source", "spent.pass", "n_tokens", "spent.weight",
                    F.least((F.col("spent.start") + within * F.col("spent.block_tokens")) / F.col("spent.budget"), F.lit(1.0)).alias("place")))


def repeat_documents(docs: DataFrame, max_repetition: float | None = 2.0, target_entropy: float | None = None) -> DataFrame:
    """The rows of ``docs``, each as often as the mix uses it, with the same columns."""
    spent = unused_name(docs, "spent")
    return _copies(docs, plan_blocks(docs.select("doc_id", "source", "text"), max_repetition, target_entropy), spent).drop(spent)
