from collections import Counter

from framesight.llm.quality_rules import keep_good_documents, score_quality

from .helpers import ODD_TEXTS, WORD, documents, prose


def measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if often[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def corpus():
    texts = {k: prose(k, 60 + k % 50) for k in range(100, 300)}
    texts |= {k: " ".join(w + "***" for w in prose(k, 80).split()) for k in range(300, 320)}
    return texts | {k: " ".join(w.upper() + "!!" for w in prose(k, 80).split()) for k in range(320, 340)} | ODD_TEXTS


def test_measures_and_verdicts(spark):
    texts = corpus() | {9: "a line here\nb\na line here\n\n \na line here " * 3}
    for r in score_quality(documents(spark, texts, "kept")).collect():
        m = measures(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == m
        assert r["base_failed"] == (m[0] < 50 or 100 * m[4] > 50 * m[0])
        assert r["kept"] == (100 <= r["doc_id"] < 300)


def test_kept_rows_are_unchanged(spark):
    docs = documents(spark, corpus(), "quality_probability")
    kept = keep_good_documents(docs)
    assert kept.schema == docs.schema
    assert sorted(kept.collect()) == sorted(docs.filter("doc_id between 100 and 299").collect())


def test_no_documents(spark):
    assert score_quality(documents(spark, {})).count() == 0
