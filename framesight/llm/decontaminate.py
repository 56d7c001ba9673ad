"""Benchmark decontamination that also catches re-parameterised questions.

Texts are reduced to templates: numbers, names and units become typed placeholders, case and
punctuation go.  Documents and benchmark items that share a window of template words are joined
by its hash.  A pair counts as a leak if enough of the item's windows occur in the document and
the placeholders are filled consistently: what stands for one value in the item must stand for
one value in the document.  A document may hold an item several times with different values, so
this is asked of every place on its own as well as of the whole document.

A name that opens a sentence looks like any other word there.  It counts as a name unless it is a
usual first word or the benchmark has it in lower case.

Items too short for a window, or made mostly of numbers and names, are searched word for word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framesight.llm.barrier import unused_name
from framesight.llm.graph import FILTER_BITS, bit_field, may_hold
from framesight.llm.source_mixing import count_words
from framesight.llm.text_kernels import LOWER, Texts, runs, shingles, space_characters, text_chunks, word_runs
from framesight.session import materialize, ship_package

WINDOW = 8
MIN_LITERALS = 4

# Units of measure, time and money that follow a number.
UNITS = ["mm", "cm", "m", "km", "in", "ft", "yd", "mi", "mg", "g", "kg", "t", "oz", "lb", "lbs", "ml", "l", "s", "ms",
         "min", "h", "kb", "mb", "gb", "tb", "hz", "khz", "mhz", "ghz", "v", "w", "kw", "kwh", "j", "kj", "cal", "kcal",
         "percent", "degrees", "meters", "metres", "kilometers", "kilometres", "miles", "feet", "inches", "grams",
         "kilograms", "pounds", "liters", "litres", "gallons", "seconds", "minutes", "hours", "days", "weeks", "months",
         "years", "dollars", "euros", "cents"]

# Words that often open a sentence or question.
OPENERS = """a about after all although an and any are as at because before both but by can could did do does during each
every find for from given had has have he her here his how i if in is it its let may most my no not now of on once one our
she should since so some suppose that the their then there these they this those to under until was we were what when where
which while who whose why will with would you your""".split()

NUMBER, NAME, UNIT = (np.uint64(x) for x in (0x1D8E4E27C47D124F, 0x2B2E7F3D9A6C5B1D, 0x3C79AC492BA7B653))

_DIGIT = np.isin(np.arange(256), range(48, 58))
_UPPER = np.isin(np.arange(256), range(65, 91))
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
_STOP = np.isin(np.arange(256), list(b".!?:\n\""))


def _hashes(words: list[str]) -> np.ndarray:
    texts = next(text_chunks(pa.array([" ".join(words)])))
    return np.sort(runs(texts, texts.data == 32).hash)


_UNIT_HASHES, _OPENER_HASHES = _hashes(UNITS), _hashes(OPENERS)


class Template:
    """Template words of a chunk of texts: hashes, the values behind placeholders, text offsets.

    ``common`` is a bit field of words that are no names where they open a sentence.
    """

    def __init__(self, texts: Texts, common: np.ndarray):
        texts = space_characters(texts)
        x = texts.data
        between_digits = np.zeros(len(x), bool)
        if len(x) > 2:
            between_digits[1:-1] = ((x[1:-1] == 44) | (x[1:-1] == 46)) & _DIGIT[x[:-2]] & _DIGIT[x[2:]]
        lower = LOWER[x]
        accented = np.zeros(len(x), bool)  # capital letters of two bytes, as É
        accented[1:] = (x[:-1] == 0xC3) & (x[1:] >= 0x80) & (x[1:] <= 0x9E)
        lower[accented] += 32
        found = runs(texts, ~(_LETTER[x] | _DIGIT[x] | between_digits), lower)
        n = len(found.start)
        hashes, self.value = found.hash.copy(), found.hash
        self.word, self.word_offsets = found.hash, found.offsets
        digits = np.concatenate(([0], np.cumsum(_DIGIT[x])))
        number = digits[found.end] > digits[found.start]
        second = np.minimum(found.start + 1, max(len(x) - 1, 0))
        capital = _UPPER[x[found.start]] | accented[second] if n else np.zeros(0, bool)
        stops = np.concatenate(([0], np.cumsum(_STOP[x])))
        opens = np.ones(n, bool)  # first word of a sentence
        opens[1:] = stops[found.start[1:]] > stops[found.end[:-1]]
        heads = found.offsets[:-1][np.diff(found.offsets) > 0]
        opens[heads] = True
        self.uncapitalised = found.hash[~capital & ~number]
        name = capital & ~number & ~(opens & (may_hold(common, hashes) | np.isin(hashes, _OPENER_HASHES)))
        at = np.minimum(np.searchsorted(_UNIT_HASHES, hashes), len(_UNIT_HASHES) - 1)
        unit = _UNIT_HASHES[at] == hashes
        unit[1:] &= number[:-1]
        unit[heads] = False
        for which, mark in ((number, NUMBER), (name, NAME), (unit, UNIT)):
            hashes[which] = mark
        # Several names in a row are one name, if they are in one sentence.
        again = np.zeros(n, bool)
        again[1:] = name[1:] & name[:-1] & ~opens[1:]
        again[heads] = False
        keep = ~again
        self.hash, self.value, self.slot = hashes[keep], self.value[keep], (number | name | unit)[keep]
        self.offsets = np.concatenate(([0], np.cumsum(keep)))[found.offsets]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window that has enough literal words."""
        at, hashes = shingles(self.hash, self.offsets, WINDOW)
        literals = np.concatenate(([0], np.cumsum(~self.slot)))
        enough = literals[at + WINDOW] - literals[at] >= MIN_LITERALS
        return at[enough], hashes[enough]


    def whole(self, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of every run of so many words as they stand."""
        found = [word_runs(self.word, self.word_offsets, n) for n in lengths]
        at, hashes = (np.concatenate(x) for x in zip(*found))
        return np.searchsorted(self.word_offsets, at, "right") - 1, hashes


_WINDOWS = "{id} bigint, at bigint, window bigint, slots array<bigint>, n_words bigint"


def _common_words(rows: DataFrame):
    """Broadcast bit field of the words that the texts have in lower case."""
    def find(batches):
        nothing = np.zeros(FILTER_BITS // 8, np.uint8)
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(Template(texts, nothing).uncapitalised).view(np.int64))], ["word"])

    return bit_field(rows.select("text").mapInArrow(find, "word bigint"), "word")


def _windows(rows: DataFrame, id_column: str, common, among=None, lengths: list[int] | None = None) -> DataFrame:
    """Template windows of every text, their first words and placeholders' values, optionally only those that
    may be ``among`` a set of hashes (a broadcast bit field).

    Runs of ``lengths`` words follow, with ``n_words`` set and no placeholders; without ``lengths``,
    each text that has no window is such a run as a whole.
    """
    def whole_texts(t, at):
        sizes = np.diff(t.word_offsets)
        sizes[np.searchsorted(t.offsets, at, "right") - 1] = 0
        for i in np.flatnonzero(sizes):
            yield i, word_runs(t.word[t.word_offsets[i]:t.word_offsets[i + 1]], np.array([0, sizes[i]]), int(sizes[i]))[1][0], sizes[i]

    def literal(batch, first, row, hashes, n_words):
        return pa.RecordBatch.from_arrays(
            [batch.column(id_column).take(pa.array(row + first)), pa.array(np.zeros(len(row), np.int64)), pa.array(hashes.view(np.int64)),
             pa.ListArray.from_arrays(pa.array(np.zeros(len(row) + 1, np.int32)), pa.array([], pa.int64())), pa.array(n_words)],
            [id_column, "at", "window", "slots", "n_words"])

    def find(batches):
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                t = Template(texts, common.value)
                at, hashes = t.windows()
                if lengths is None:
                    whole = list(whole_texts(t, at))
                    if whole:
                        row, run, n_words = zip(*whole)
                        yield literal(batch, texts.first, np.array(row), np.array(run, np.uint64), np.array(n_words, np.int64))
                elif lengths:
                    row, run = t.whole(lengths)
                    maybe = may_hold(among.value, run)
                    row, run = np.unique(np.stack((row[maybe].astype(np.uint64), run[maybe])), axis=1)
                    yield literal(batch, texts.first, row.astype(np.int64), run, np.zeros(len(row), np.int64))
                if among is not None:
                    maybe = may_hold(among.value, hashes)
                    at, hashes = at[maybe], hashes[maybe]
                if not len(at):
                    continue
                row = np.searchsorted(t.offsets, at, "right") - 1 + texts.first
                inside = at[:, None] + np.arange(WINDOW)
                filled = t.slot[inside]
                ends = np.concatenate(([0], np.cumsum(filled.sum(1)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_column).take(pa.array(row)), pa.array(at - t.offsets[row - texts.first]), pa.array(hashes.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(t.value[inside][filled].view(np.int64))),
                     pa.array(np.zeros(len(at), np.int64))],
                    [id_column, "at", "window", "slots", "n_words"])

    return rows.select(F.col(id_column).cast("bigint"), "text").mapInArrow(find, _WINDOWS.format(id=id_column))


def _places(shift: Column, span: Column) -> Column:
    """What a match may be judged with, by how far it is shifted against the item, which is ``span`` words long.

    These are the matches of the same shift, those of two overlapping ranges of shifts, for places
    with some words more or less than the item, and all matches in the document.
    """
    kinds = [shift, F.floor(shift / span), F.floor(shift / span + 0.5), F.lit(0)]
    return F.array(*[F.struct(F.lit(k).alias("kind"), at.cast("bigint").alias("number")) for k, at in enumerate(kinds)])


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Documents that hold a benchmark item, literally or with other numbers, names or units.

    Returns doc_id, item_id, matched (the item's windows found), share of the item's windows,
    n_slots (different values in them) and exact (whether all placeholders have the item's own
    values), for the place in the document that holds most of the item.  Items
    without a window of enough literal words must occur word for word, whatever their length, so an
    item of one common word is found in many documents.  Null texts and texts without words match nothing.
    Repeated rows of one doc_id count as one document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    common = _common_words(benchmark)
    items = materialize(_windows(benchmark, "item_id", common).distinct())
    lengths = [r["n_words"] for r in items.filter("n_words > 0").select("n_words").distinct().collect()]
    found = _windows(docs, "doc_id", common, bit_field(items, "window"), lengths).drop("n_words")
    sizes = items.groupBy("item_id").agg(F.countDistinct("window").alias("n_windows"), (F.max("at") + WINDOW).alias("span"))
    asked = materialize(items.join(sizes, "item_id").withColumnRenamed("at", "item_at"))
    pairs = found.withColumnRenamed("slots", "doc_slots").join(asked, "window")
    filled = F.explode_outer(F.arrays_zip(F.col("slots").alias("asked"), F.col("doc_slots").alias("given")))
    # One row per place, item value and what stands for it; a value filled in two ways is inconsistent.
    values = (pairs.withColumn("place", F.explode(_places(F.col("at") - F.col("item_at"), F.col("span"))))
              .select("doc_id", "item_id", "n_windows", "place", "window", filled.alias("slot"))
              .groupBy("doc_id", "item_id", "n_windows", "place", F.col("slot.asked").alias("asked"))
              .agg(F.collect_set("window").alias("windows"), F.min("slot.given").alias("low"), F.max("slot.given").alias("high")))
    leaks = (values.groupBy("doc_id", "item_id", "n_windows", "place")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("windows")))).alias("matched"),
                  F.sum((F.col("low") != F.col("high")).cast("int")).alias("clashes"),
                  F.count("asked").alias("n_slots"),
                  F.coalesce(F.bool_and((F.col("low") == F.col("asked")) & (F.col("high") == F.col("asked"))), F.lit(True)).alias("exact"))
             .withColumn("share", F.col("matched") / F.col("n_windows"))
             .filter((F.col("share") >= min_share) & (F.coalesce("clashes", F.lit(0)) * 4 <= F.col("n_slots"))))
    return (leaks.groupBy("doc_id", "item_id").agg(F.max(F.struct("matched", "exact", "share", "n_slots")).alias("best"))
            .select("doc_id", "item_id", "best.matched", "best.share", "best.n_slots", "best.exact"))


def drop_leaked_documents(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5, least_words: int = 8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; rows without a doc_id stay.

    Items of fewer than ``least_words`` words (or characters, where a script doesn't part words) drop no
    document, as clean texts hold them by chance.
    """
    long_enough = benchmark.filter(count_words(benchmark["text"]) >= least_words)
    leaked = find_leaks(docs, long_enough, min_share).select(F.col("doc_id").alias(unused_name(docs, "leaked_id"))).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked[leaked.columns[0]], "left_anti")
