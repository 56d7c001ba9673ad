"""Language identification with error-correcting output codes.

Every language gets a binary codeword.  For every bit a character-trigram classifier tells the
languages with a 1 from those with a 0.  The languages' trigram counts over all labelled texts
are the only thing learned, so one pass over the data trains all bits.  A text gets the language
whose codeword has the smallest loss, with reliable bits weighing more; if the second best is
close, the row is flagged as ambiguous.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framesight.llm.text_kernels import LOWER, Texts, text_chunks
from framesight.session import ship_package

TRIGRAM_SLOTS = 1 << 14
UNKNOWN = "und"
AMBIGUOUS_BELOW = 0.75


def trigram_slots(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Slot of the trigram that starts at every byte (digits and punctuation read as spaces),
    and a mask of trigrams that lie within one document and hold a letter."""
    x = LOWER[texts.data]
    letter = ((x >= 97) & (x <= 122)) | (x >= 128)
    x = np.where(letter, x, 32).astype(np.uint32)
    n = len(x)
    slots, valid = np.zeros(n, np.int64), np.zeros(n, bool)
    if n > 2:
        mixed = (x[:-2] * np.uint32(0x9E3779B1)) ^ (x[1:-1] * np.uint32(0x85EBCA77)) ^ (x[2:] * np.uint32(0xC2B2AE3D))
        slots[:-2] = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(18)
        valid[:-2] = letter[:-2] | letter[1:-1] | letter[2:]
        for k in (1, 2):
            cut = texts.offsets[1:] - k
            valid[cut[cut >= 0]] = False
    return slots, valid


def codewords(n: int, extra_bits: int = 15) -> np.ndarray:
    """A codeword of -1 and 1 for each of ``n`` languages, far apart from one another.

    Up to five languages use every way to split them in two; more use the best of several
    random codes.  Every bit has languages on both sides, and no two languages share a code.
    """
    if n < 2:
        return np.ones((n, 1))
    if n <= 5:
        splits = np.arange(2 ** (n - 1) - 1) + 2 ** (n - 1)
        return np.where(splits >> np.arange(n - 1, -1, -1)[:, None] & 1, 1.0, -1.0)
    bits = extra_bits + 4 * int(np.ceil(np.log2(n)))
    best, distance = None, -1
    for seed in range(50):
        rng = np.random.default_rng(seed)
        code = np.stack([rng.permutation(np.where(np.arange(n) < n // 2, 1.0, -1.0)) for _ in range(bits)], 1)
        closest = (bits - (code @ code.T)[~np.eye(n, dtype=bool)].max()) / 2
        if closest > distance:
            best, distance = code, closest
    return best


class LanguageModel:
    """Bit classifiers and codewords, fitted from each language's trigram counts."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        if not languages:
            return
        self.code = codewords(len(languages))
        shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
        one, zero = (np.stack([shares[side].mean(0) if side.any() else np.full(counts.shape[1], 1 / counts.shape[1])
                               for side in (self.code == s).T]) for s in (1, -1))
        weights = np.log(one / zero)
        # What a text of each language scores on each bit per trigram, and how much that varies.
        mean = shares @ weights.T
        spread = np.sqrt(np.maximum(shares @ (weights ** 2).T - mean ** 2, 1e-12))
        centre = ((mean * (self.code == 1)).sum(0) / np.maximum((self.code == 1).sum(0), 1)
                  + (mean * (self.code == -1)).sum(0) / np.maximum((self.code == -1).sum(0), 1)) / 2
        reach = np.maximum(np.abs(mean - centre).mean(0), 1e-9)
        self.weights = ((weights - centre[:, None]) / reach[:, None]).astype(np.float32)
        reliable = (np.abs(mean - centre) / spread).min(0)
        self.bit_weight = reliable / max(reliable.sum(), 1e-12) if len(languages) > 1 else np.ones(1)

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest codeword and its share of the certainty, for every document."""
        slots, valid = trigram_slots(texts)
        grams = np.maximum(texts.per_text(valid), 1)
        slots, offsets = slots[valid], np.concatenate(([0], np.cumsum(valid)))[texts.offsets]
        margins = np.stack([np.diff(np.concatenate(([0.0], np.cumsum(w[slots], dtype=np.float64)))[offsets]) / grams
                            for w in self.weights], 1)
        loss = np.exp(-np.clip(margins[:, None, :] * self.code, -4, 4)) @ self.bit_weight
        # Longer texts make the same difference in loss more certain.
        sure = np.exp(-(loss - loss.min(1, keepdims=True)) * np.sqrt(grams)[:, None])
        sure /= sure.sum(1, keepdims=True)
        best = sure.argmax(1)
        return best, sure[np.arange(len(best)), best]


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Fit the model on all rows that have a ``lang``; rows without text add nothing."""
    ship_package(docs.sparkSession)

    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                labels = batch.column("lang").slice(texts.first, len(texts.offsets) - 1).dictionary_encode()
                slots, valid = trigram_slots(texts)
                label = np.repeat(labels.indices.to_numpy(zero_copy_only=False), np.diff(texts.offsets))
                names = labels.dictionary.to_pylist()
                n = np.bincount(label[valid] * TRIGRAM_SLOTS + slots[valid], minlength=len(names) * TRIGRAM_SLOTS)
                for name, row in zip(names, n.reshape(len(names), TRIGRAM_SLOTS)):
                    total[name] = total.get(name, 0) + row
        for name, row in total.items():
            seen = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(row[seen])],
                                             ["lang", "slot", "n"])

    # One row of fixed width per language comes back.
    sums = (docs.filter(F.col("lang").isNotNull()).select("text", "lang")
            .mapInArrow(count, "lang string, slot bigint, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.collect_list(F.struct("slot", "n")).alias("counts")).orderBy("lang").collect())
    counts = np.zeros((len(sums), TRIGRAM_SLOTS))
    for row, language in zip(counts, sums):
        pairs = np.array(language["counts"], dtype=np.int64)
        row[pairs[:, 0]] = pairs[:, 1]
    return LanguageModel([r["lang"] for r in sums], counts)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred, score between 0 and 1, ambiguous.

    A text that is null or has no letter gets "und" and score 0; so does every text if the
    model was fitted without any labelled row.  Only ``text`` is looked at.
    """
    ship_package(docs.sparkSession)

    def predict(batches):
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                n = len(texts.offsets) - 1
                rows = batch.slice(texts.first, n)
                x = texts.data
                has_letter = texts.per_text((LOWER[x] >= 97) & (LOWER[x] <= 122)) > 0
                for i in np.flatnonzero(~has_letter):
                    has_letter[i] = any(c.isalpha() for c in rows.column("text")[int(i)].as_py() or "")
                if model.languages:
                    best, score = model.predict(texts)
                else:
                    best, score, has_letter = np.zeros(n, int), np.zeros(n), np.zeros(n, bool)
                names = np.array(model.languages + [UNKNOWN], object)
                score = np.where(has_letter, score, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(names[np.where(has_letter, best, -1)], pa.string()), pa.array(score),
                     pa.array(has_letter & (score < AMBIGUOUS_BELOW))], ["doc_id", "lang_pred", "score", "ambiguous"])

    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(predict, "doc_id bigint, lang_pred string, score double, ambiguous boolean"))


def in_fold(doc_id: Column, fold: int, folds: int) -> Column:
    """Whether a document falls in one of ``folds`` parts, chosen by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold
