"""Quality filter by weak supervision.

Each rule looks at one property of a text and votes "keep", "reject" or abstains.  No rule
decides alone: expectation-maximisation over the counts of all vote patterns estimates how
often each rule votes which way on good and on bad texts, and a document stays when the
posterior probability that it is good is at least ``threshold``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesight.llm.text_kernels import Texts, runs, shingles, text_chunks, words
from framesight.session import ship_package

ABSTAIN, KEEP, REJECT = 0, 1, 2

# Each rule: name, measured ratio, bounds.  "keep" is voted up to the first bound and
# "reject" from the second on; between them the rule abstains.  A negated ratio turns
# "more is better" into "less is better".
RULES = [
    ("few_symbols", "symbols_per_word", 0.05, 0.15),
    ("few_marked_words", "marked_word_share", 0.05, 0.20),
    ("little_punctuation", "punctuation_share", 0.06, 0.10),
    ("few_exclamations", "exclamations_per_word", 0.05, 0.30),
    ("few_capitals", "capital_share", 0.20, 0.50),
    ("few_repeated_lines", "repeated_line_share", 0.34, 0.60),
    ("few_repeated_phrases", "repeated_word_share", 0.15, 0.35),
    ("varied_words", "negated_distinct_share", -0.30, -0.10),
    ("has_sentences", "negated_stops_per_word", -0.02, -0.002),
]

_TABLES = {name: np.isin(np.arange(256), list(chars)) for name, chars in {
    "symbols": b"#*$%&|<>", "capitals": bytes(range(65, 91)), "stops": b".?!;:", "exclamations": b"!",
    "letters": bytes(range(65, 91)) + bytes(range(97, 123)), "punctuation": bytes(range(33, 48)) + b":;<=>?@[\\]^_`{|}~"}.items()}

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def _distinct_per_text(keys: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Number of different keys in each document."""
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return np.bincount(text[fresh], minlength=n)


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Counts for every document of a chunk: the reported measures and what the rules need."""
    data, n = texts.data, len(texts.offsets) - 1
    found = words(texts)
    count = np.diff(found.offsets)
    in_word = ~np.isin(data, (0x20, 9, 10, 11, 12, 13))
    out = {
        "n_words": count,
        "word_chars": texts.per_text(in_word & ((data & 0xC0) != 0x80)),
        **{f"n_{k}": texts.per_text(table[data]) for k, table in _TABLES.items()},
    }

    lines = runs(texts, data == 10)
    has_word = np.concatenate(([0], np.cumsum(in_word)))
    lines_kept = has_word[lines.end] > has_word[lines.start]
    line_text = lines.text_of()[lines_kept]
    out["n_lines"] = np.bincount(line_text, minlength=n)
    out["n_dup_lines"] = out["n_lines"] - _distinct_per_text(lines.hash[lines_kept], line_text, n)

    text = found.text_of()
    marked = _TABLES["symbols"][data[found.end - 1]]
    out["n_marked"] = np.bincount(text[marked], minlength=n)
    out["n_distinct"] = _distinct_per_text(found.hash, text, n)
    at, windows = shingles(found.hash, found.offsets, 3)
    repeated = np.zeros(len(found.hash) + 1, bool)
    if len(at):
        order = np.lexsort((windows, text[at]))
        w, t = windows[order], text[at][order]
        same = (w[1:] == w[:-1]) & (t[1:] == t[:-1])
        twice = np.zeros(len(at), bool)
        twice[:-1] |= same
        twice[1:] |= same
        first = at[order[twice]]
        for k in range(3):
            repeated[first + k] = True
    out["n_repeat_words"] = np.diff(np.concatenate(([0], np.cumsum(repeated)))[found.offsets])
    return out


def vote(m: dict[str, np.ndarray]) -> np.ndarray:
    """One vote of every rule for every document, as digits of a base-3 pattern number."""
    n_words, letters = np.maximum(m["n_words"], 1), np.maximum(m["n_letters"], 1)
    ratios = {
        "symbols_per_word": m["n_symbols"] / n_words,
        "repeated_line_share": m["n_dup_lines"] / np.maximum(m["n_lines"], 1),
        "repeated_word_share": m["n_repeat_words"] / n_words,
        "capital_share": m["n_capitals"] / letters,
        "exclamations_per_word": m["n_exclamations"] / n_words,
        "marked_word_share": m["n_marked"] / n_words,
        "punctuation_share": m["n_punctuation"] / np.maximum(m["word_chars"], 1),
        # Long texts reuse words more: compare with the distinct words expected at that length.
        "negated_distinct_share": -m["n_distinct"] / np.minimum(n_words, 300),
        "negated_stops_per_word": -m["n_stops"] / n_words,
    }
    pattern = np.zeros(len(n_words), np.int64)
    for k, (_, ratio, keep_to, reject_from) in enumerate(RULES):
        x = ratios[ratio]
        pattern += 3 ** k * np.where(x <= keep_to, KEEP, np.where(x >= reject_from, REJECT, ABSTAIN))
    return pattern


def fit_rule_accuracies(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> dict:
    """Expectation-maximisation over vote patterns.

    Returns the estimated share of good texts, each rule's vote probabilities given a good or
    a bad text, and the posterior probability of "good" for all patterns, seen or not.
    Starts from "bad if any rule rejects", which also fixes which class is called good.
    """
    k = len(RULES)
    every = np.arange(3 ** k)[:, None] // 3 ** np.arange(k) % 3
    votes, weight = every[patterns], counts.astype(float)
    good = np.where((votes == REJECT).any(1), 0.1, 0.9)
    for _ in range(steps):
        # Each vote is counted as seen once more, so a vote never seen keeps a small probability.
        prior = (weight @ good + 9) / (weight.sum() + 10)
        chance = np.empty((2, k, 3))
        for c, p in enumerate((1 - good, good)):
            for v in range(3):
                chance[c, :, v] = (weight * p) @ (votes == v) + 1
        chance /= chance.sum(2, keepdims=True)
        log_odds = np.log(prior / (1 - prior)) + np.log(chance[1] / chance[0])[np.arange(k), every].sum(1)
        posterior = 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
        if np.abs(posterior[patterns] - good).max(initial=0) < 1e-9:
            break
        good = posterior[patterns]
    return {"share_good": prior, "vote_chances": chance, "posterior": posterior}


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict, np.ndarray]]:
    """Every chunk of rows with its measures and vote patterns."""
    for batch in batches:
        for texts in text_chunks(batch.column("text")):
            m = measure(texts)
            yield batch.slice(texts.first, len(texts.offsets) - 1), m, vote(m)


def learn_rule_accuracies(docs: DataFrame) -> dict:
    """Count vote patterns over all of ``docs`` and estimate how far to trust each rule."""
    ship_package(docs.sparkSession)

    def patterns(batches):
        total = np.zeros(3 ** len(RULES), np.int64)
        for _, m, votes in _measured(batches):
            total += np.bincount(votes[~base_failed(m)], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pattern", "n"])

    # At most 3 ** len(RULES) rows come back, however large the corpus is.
    rows = (docs.select("text").mapInArrow(patterns, "pattern bigint, n bigint")
            .groupBy("pattern").agg(F.sum("n").alias("n")).collect())
    rows.sort()
    return fit_rule_accuracies(np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64))


def base_failed(m: dict[str, np.ndarray]) -> np.ndarray:
    """Texts that are too short or mostly repeated phrases; no vote can save them."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def score_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per document: doc_id, the measures, base_failed, kept and the posterior.

    A null text counts as empty and fails the base rules.  Repeated rows are scored each on
    their own; an empty table gives an empty result.  Other columns are ignored.
    """
    posterior = learn_rule_accuracies(docs)["posterior"]

    def score(batches):
        for rows, m, votes in _measured(batches):
            failed, p = base_failed(m), posterior[votes]
            names = [x.split()[0] for x in MEASURES.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(m[x].astype(np.int64)) for x in names), pa.array(failed),
                 pa.array(~failed & (p >= threshold)), pa.array(p)],
                ["doc_id", *names, "base_failed", "kept", "quality_probability"])

    schema = f"doc_id bigint, {MEASURES}, base_failed boolean, kept boolean, quality_probability double"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, schema)


def keep_good_documents(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that pass the base rules and the vote.

    The texts are measured where they are read, so nothing is shuffled or joined back.
    """
    posterior = learn_rule_accuracies(docs)["posterior"]

    def keep(batches):
        for rows, m, votes in _measured(batches):
            yield rows.filter(pa.array(~base_failed(m) & (posterior[votes] >= threshold)))

    return docs.mapInArrow(keep, docs.schema)
