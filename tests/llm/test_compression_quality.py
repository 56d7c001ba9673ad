import random

from pyspark.sql import functions as F

from framesight.llm.compression_quality import learn_quality, score_by_compression

from .helpers import ODD_TEXTS, documents, prose


def junk(seed: int, n: int) -> str:
    """Invented text of low quality: shouted or with a sign after every word."""
    rng = random.Random(seed)
    return " ".join(w.upper() + "!!" if seed % 2 else w + rng.choice(["***", "$$$"]) for w in prose(seed, n).split())


def labelled(spark, n):
    texts = {k: junk(k, 20 + k % 90) if k % 5 == 0 else prose(k, 20 + k % 90) for k in range(n)}
    docs = documents(spark, texts, extra="quality")
    return docs, docs.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))


def test_held_out_accuracy_and_calibration(spark):
    docs, labels = labelled(spark, 1500)
    model = learn_quality(docs, labels.filter("doc_id % 3 > 0"), per_class=400)
    found = score_by_compression(docs.filter("doc_id % 3 = 0"), model).collect()
    right = [(r["score"] >= 0.5) == (r["doc_id"] % 5 != 0) for r in found]
    assert len(found) == 500 and sum(right) >= 485
    assert abs(sum(r["score"] for r in found) / len(found) - 0.8) < 0.04


def test_odd_texts_get_a_score(spark):
    model = learn_quality(*labelled(spark, 300))
    odd = documents(spark, ODD_TEXTS)
    scores = score_by_compression(odd.union(odd), model).collect()
    assert len(scores) == 2 * len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in scores)
    assert score_by_compression(odd.limit(0), model).count() == 0


def test_labels_of_one_kind_or_none(spark):
    docs, labels = labelled(spark, 50)
    score = lambda some: {round(r["score"], 3) for r in score_by_compression(docs, learn_quality(docs, some)).collect()}
    assert score(labels.limit(0)) == {0.5}
    assert score(labels.filter("quality = 1")) == {round(41 / 42, 3)}
    assert score(labels.withColumn("quality", F.lit(None).cast("int"))) == {0.5}
