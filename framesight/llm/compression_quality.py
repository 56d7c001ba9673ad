"""Quality score from compression.

Two zstandard dictionaries are built, one from texts labelled good and one from texts labelled bad.
Every text is compressed with both, in short blocks, so that a long text can't turn into its own
dictionary.  What it takes more with the bad one, per byte of text, tells which kind it resembles.
That difference is calibrated into a probability on labelled texts that the dictionaries haven't
seen.  The calibration also takes the compressed size per byte, since text that repeats itself
compresses equally well with any dictionary.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesight.llm.text_kernels import Texts, text_chunks
from framesight.session import ship_package

BLOCK_BYTES = 1024
SAMPLE_BYTES = 2048
LEVEL = 3
# Added to a text's length, so that a few words give no strong verdict.
PRIOR_BYTES = 40


class CompressionModel(NamedTuple):
    """Dictionaries of bad and good text (None: nothing was labelled so) and the calibration's weights."""

    dictionaries: tuple[bytes | None, bytes | None]
    weights: np.ndarray

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Probability of being good, for rows that ``Sizes.measure`` returned."""
        odds = self.weights[0] + measures @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


class Sizes:
    """Compressors with the two dictionaries, for use within one task."""

    def __init__(self, dictionaries: tuple[bytes | None, bytes | None]):
        self.compressors = []
        for content in dictionaries:
            known = zstandard.ZstdCompressionDict(content) if content else None
            self.compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False))

    def measure(self, texts: Texts) -> np.ndarray:
        """For every text: (size with the bad dictionary - size with the good one) and mean size, per byte."""
        out = np.zeros((len(texts.offsets) - 1, 2))
        bad, good = (c.compress for c in self.compressors)
        data = texts.data.tobytes()
        for i, (start, end) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())):
            as_bad = as_good = 0
            for at in range(start, end, BLOCK_BYTES):
                block = data[at:min(at + BLOCK_BYTES, end)]
                as_bad += len(bad(block))
                as_good += len(good(block))
            out[i] = as_bad - as_good, (as_bad + as_good) / 2
            out[i] /= end - start + PRIOR_BYTES
        return out


def build_dictionary(samples: list[bytes], most_bytes: int = 256 << 10) -> bytes | None:
    """A dictionary of at most ``most_bytes``; where there is too little text to train one, the text itself."""
    total = sum(map(len, samples))
    if not total:
        return None
    try:
        return zstandard.train_dictionary(min(most_bytes, max(1024, total // 4)), samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-most_bytes:]


def fit_odds(measures: np.ndarray, good: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method: the constant and a weight for each measure."""
    x = np.column_stack((np.ones(len(measures)), measures))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (good - p)) - 1e-4 * w
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(w)), slope)
    return w


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = 4000, samples: int = 8000) -> CompressionModel:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, quality: 1 good, 0 bad) marks.

    Uses at most ``per_class`` documents of each kind, chosen by the hash of their doc_id: three
    quarters for the dictionaries, of which at most ``samples`` pieces of 2 KB each come to the
    driver, and one quarter for the calibration, which weighs both kinds by their share of all labels.
    Rows without a quality or a text are left out.  With labels of one kind or none, every
    text gets the share of good labels, each kind counted as seen once more.
    """
    ship_package(docs.sparkSession)
    labels = labels.select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("quality")).filter("quality in (0, 1)")
    counts = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    base = np.array([np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)), 0.0, 0.0])
    if len(counts) < 2:
        return CompressionModel((None, None), base)
    mark = F.xxhash64("labelled")
    chosen = [labels.filter(F.col("quality") == q).orderBy(mark, "labelled").limit(per_class) for q in (0, 1)]
    # The sample's size is a parameter, so it may be broadcast.
    marked = (docs.select("doc_id", "text").filter("text is not null")
              .join(F.broadcast(chosen[0].union(chosen[1]).withColumn("spare", F.pmod(F.shiftright(mark, 20), F.lit(4)) == 0)), F.col("doc_id") == F.col("labelled")))

    def cut(batches):
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                quality = batch.column("quality").slice(texts.first, len(texts.offsets) - 1).to_pylist()
                data = texts.data.tobytes()
                rows = [(q, data[at:min(at + SAMPLE_BYTES, end)]) for q, start, end in zip(quality, texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())
                        for at in range(start, end, SAMPLE_BYTES)]
                yield pa.RecordBatch.from_arrays([pa.array([q for q, _ in rows], pa.int32()), pa.array([p for _, p in rows], pa.binary())], ["quality", "piece"])

    pieces = marked.filter("not spare").select("quality", "text").mapInArrow(cut, "quality int, piece binary")
    dictionaries = tuple(build_dictionary([bytes(r["piece"]) for r in pieces.filter(F.col("quality") == q)
                                           .orderBy(F.xxhash64("piece"), "piece").limit(samples).collect()]) for q in (0, 1))

    def measure(batches):
        sizes = Sizes(dictionaries)
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                m = sizes.measure(texts)
                yield pa.RecordBatch.from_arrays([batch.column("quality").slice(texts.first, len(m)), pa.array(m[:, 0]), pa.array(m[:, 1])], ["quality", "difference", "size"])

    rows = marked.filter("spare").select("quality", "text").mapInArrow(measure, "quality int, difference double, size double").collect()
    rows.sort()
    good = np.array([r["quality"] for r in rows], float)
    if len(set(good)) < 2:
        return CompressionModel((None, None), base)
    weight = np.where(good == 1, counts[1] / good.sum(), counts[0] / (1 - good).sum())
    return CompressionModel(dictionaries, fit_odds(np.array([[r["difference"], r["size"]] for r in rows]), good, weight * len(good) / weight.sum()))


def score_by_compression(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """One row per document: doc_id and score, the probability that the text is good.

    Only ``text`` is looked at, whole; a null text counts as empty, and repeated rows are scored each
    on their own.  Other columns are ignored; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)

    def score(batches):
        sizes = Sizes(model.dictionaries)
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                scores = model.score(sizes.measure(texts))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(texts.first, len(scores)), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(score, "doc_id bigint, score double")
