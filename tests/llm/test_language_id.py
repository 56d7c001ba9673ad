from pyspark.sql import functions as F

from framesight.llm.language_id import codewords, learn_languages, predict_languages

from .helpers import ODD_TEXTS, documents, prose

ALPHABETS = {"aa": "abcdefg", "bb": "efghijk", "cc": "ijklmno", "dd": "mnopqrs", "ee": "qrstuvw", "ff": "uvwxyza"}


def test_held_out_accuracy(spark):
    texts = {k: prose(k, 40, list(ALPHABETS.values())[k % 6]) for k in range(600)}
    names = F.element_at(F.array(*map(F.lit, ALPHABETS)), (F.col("doc_id") % 6 + 1).cast("int"))
    docs = documents(spark, texts).withColumn("lang", names)
    model = learn_languages(docs.filter("doc_id % 4 != 2"))
    found = predict_languages(docs.filter("doc_id % 4 = 2"), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in found) >= 0.97 * len(found)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_texts_without_letters(spark):
    model = learn_languages(documents(spark, {1: prose(1, 50), 2: prose(2, 50, "xyz")}).withColumn("lang", F.concat(F.lit("l"), "doc_id")))
    found = {r["doc_id"]: r["lang_pred"] for r in predict_languages(documents(spark, ODD_TEXTS | {10: "12 !? 34"}), model).collect()}
    assert {k for k, v in found.items() if v == "und"} == {1, 2, 3, 10}


def test_nothing_to_learn_from(spark):
    docs = documents(spark, {1: "some text"})
    assert [(r["lang_pred"], r["score"]) for r in predict_languages(docs, learn_languages(docs)).collect()] == [("und", 0.0)]


def test_codewords_differ():
    for n in (2, 3, 4, 5, 9, 40):
        code = codewords(n)
        assert len({tuple(row) for row in code}) == n
        assert (abs(code.sum(0)) < n).all()
