"""Draw the documents that resemble a target collection, by importance resampling.

A text's features are its words and pairs of neighbouring words, dealt to buckets by checksum.
Buckets that are more frequent in the target than in the corpus raise a document's weight, and
noise drawn for each document makes the highest scores a weighted sample without replacement.

Words are found with an Aho-Corasick automaton over the distinct words met so far, each between two
delimiters and carrying its CRC-32 and length.  One scan of a text emits the payloads of its words
in order, and the checksum of a pair follows from its two payloads, without hashing the pair.
"""

from __future__ import annotations

import math
import zlib
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framesight.llm.text_kernels import LOWER, Texts, text_chunks
from framesight.session import materialize, ship_package

BUCKETS = 10_000

# A-Z in lower case; everything in ASCII but letters and digits is a delimiter.
_CLEAN = LOWER.copy()
_CLEAN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def _zero_byte_steps(n: int = 31) -> np.ndarray:
    """Tables that carry a CRC-32 over 2**k zero bytes, for k < n; one row for each byte of the checksum."""
    entry = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        entry = (entry >> np.uint32(1)) ^ np.where(entry & 1, np.uint32(0xEDB88320), np.uint32(0))
    every = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    steps = [entry[every & 255] ^ (every >> np.uint32(8))]
    while len(steps) < n:
        steps.append(_carry(_carry(every, steps[-1]), steps[-1]))
    return np.stack(steps)


def _carry(crc: np.ndarray, step: np.ndarray) -> np.ndarray:
    return step[0][crc & 255] ^ step[1][crc >> 8 & 255] ^ step[2][crc >> 16 & 255] ^ step[3][crc >> 24]


_STEPS = _zero_byte_steps()
_SPACE = np.uint32(zlib.crc32(b" "))


def joined_checksum(left: np.ndarray, right: np.ndarray, right_length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings one after the other, from their checksums and the second one's length."""
    left = left.copy()
    for k in range(int(right_length.max(initial=0)).bit_length()):
        at = np.flatnonzero(right_length >> k & 1)
        left[at] = _carry(left[at], _STEPS[k])
    return left ^ right


class WordScanner:
    """Checksums and lengths of the words of texts, by an automaton that learns new words as it goes.

    It holds at most ``most_words`` words of up to 64 bytes; the payloads of others are computed
    where they stand, so the result is the same whatever the automaton knows.
    """

    def __init__(self, most_words: int = 200_000):
        self.most_words = most_words
        self.words = ahocorasick.Automaton()
        self.fresh: dict[bytes, int] = {}

    def _learn(self) -> None:
        for word, payload in self.fresh.items():
            self.words.add_word(f" {word.decode('latin-1')} ", payload)
        self.fresh.clear()
        self.words.make_automaton()

    def scan(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(checksums, lengths, offsets): the words of document i lie between offsets i and i + 1."""
        data = np.insert(_CLEAN[texts.data], texts.offsets, 32)  # a delimiter before every text and at the end
        blank = data == 32
        ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
        starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
        payload = np.full(len(ends), -1, np.int64)
        raw = data.tobytes()
        if len(self.words):
            found = np.fromiter(chain.from_iterable(self.words.iter(raw.decode("latin-1"))), np.int64).reshape(-1, 2)
            payload[np.searchsorted(ends, found[:, 0])] = found[:, 1]
        unknown = np.flatnonzero(payload < 0)
        room = self.most_words - len(self.words)
        for i, start, end in zip(unknown.tolist(), starts[unknown].tolist(), ends[unknown].tolist()):
            word = raw[start:end]
            if (known := self.fresh.get(word)) is None:
                known = zlib.crc32(word) << 31 | len(word)
                if len(word) <= 64 and len(self.fresh) < room:
                    self.fresh[word] = known
            payload[i] = known
        if len(self.fresh) > len(self.words) // 2:
            self._learn()
        return (payload >> 31).astype(np.uint32), payload & 0x7FFFFFFF, np.searchsorted(ends, texts.offsets + np.arange(len(texts.offsets)), "right")


def feature_buckets(crc: np.ndarray, length: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words, then of all pairs of neighbours; and the word that starts each pair."""
    paired = np.ones(len(crc), bool)
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    paired[last] = False
    first = np.flatnonzero(paired)
    left = _carry(crc[first], _STEPS[0]) ^ _SPACE
    pairs = joined_checksum(left, crc[first + 1], length[first + 1])
    return crc % BUCKETS, pairs % BUCKETS, first


def count_buckets(rows: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket; null texts have none."""
    ship_package(rows.sparkSession)

    def count(batches):
        scanner, total = WordScanner(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                words, pairs, _ = feature_buckets(*scanner.scan(texts))
                total += np.bincount(words, minlength=BUCKETS) + np.bincount(pairs, minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in (rows.select(F.col("text").cast("string")).mapInArrow(count, "bucket bigint, n bigint")
                      .groupBy("bucket").agg(F.sum("n")).collect()):  # BUCKETS rows at most
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold logarithm of how much likelier each bucket is in the target, rounded down."""
    s, t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist())])


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the mean gain of the features rounded down (none: 0)."""
    ship_package(docs.sparkSession)

    def weigh(batches):
        scanner = WordScanner()
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                crc, length, offsets = scanner.scan(texts)
                words, pairs, first = feature_buckets(crc, length, offsets)
                per_word = gains[words]
                per_word[first] += gains[pairs]
                total = np.diff(np.concatenate(([0], np.cumsum(per_word)))[offsets])
                n = np.diff(offsets)
                features = np.maximum(2 * n - 1, 0)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(texts.first, len(n)), pa.array(n), pa.array(features),
                                                  pa.array(total // np.maximum(features, 1))], ["doc_id", "n_words", "n_features", "weight"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, so that they resemble ``target``.

    Returns every document's doc_id, n_features, weight, score and rank: 1, 2, 3 ... for the drawn
    ones by descending score, ties by doc_id, and null for the others.  The same seed and doc_id always
    give the same noise.  Repeated rows are weighed and drawn each on their own.  A null doc_id
    counts as an empty one and loses ties last; a null text has no words.  ``target`` needs a column text;
    an empty one favours rare features.  Other columns are ignored.
    """
    gains = bucket_gains(count_buckets(docs), count_buckets(target))
    noise = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = materialize(weigh_documents(docs, gains)
                         .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(noise))).cast("bigint")))
    long_enough = F.col("n_words") >= least_words
    # Scores are whole numbers of a narrow range: one row for each, however many documents there are.
    counts = scored.filter(long_enough).groupBy(F.col("score").alias("at")).agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("at", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("higher"))
    drawn = scored.filter(long_enough).count() * percent // 100
    among = F.row_number().over(Window.partitionBy("score", long_enough).orderBy(F.col("doc_id").asc_nulls_last()))
    place = F.when(long_enough, F.col("higher") + among)
    return (scored.join(counts, F.col("score") == F.col("at"), "left").withColumn("place", place)
            .select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank")))
