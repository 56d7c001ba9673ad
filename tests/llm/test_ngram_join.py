import collections
import random

import pytest

from framesight.llm import ngram_join
from framesight.llm.ngram_join import join_similar, keep_one_of_each_group

from .helpers import ODD_TEXTS, WORD, documents, prose


def groups(texts: dict, size: int, percent: int) -> dict:
    """(set size, smallest reachable doc_id) by comparing every pair."""
    sets = {}
    for k, t in texts.items():
        words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
        sets[k] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(sets[k]), find(k)) for k in sets}


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_same_groups_as_comparing_every_pair(spark, size, percent):
    texts = dict(ODD_TEXTS)
    for family in range(4):
        words = prose(family, 30 + 60 * family).split()
        for copy in range(45):  # enough near copies for the path of large groups
            changed = list(words)
            for k in range(copy % 5):
                changed[(copy * 7 + k * 11) % len(words)] = f"new{copy}x{k}"
            texts[100 + 100 * family + copy] = " ".join(changed)
    found = join_similar(documents(spark, texts, "component_id"), size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == groups(texts, size, percent)


@pytest.mark.parametrize("block", [ngram_join.BLOCK, 20])
def test_no_link_is_missed_in_a_large_family(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    texts = {}
    for seed in (1, 2):
        rng = random.Random(seed)
        for copy in range(300):  # each two words away from the first text, so few pairs are similar enough
            words = [f"w{seed}x{i}" for i in range(120)]
            for k in rng.sample(range(120), 2):
                words[k] = f"n{copy}x{k}"
            texts[1000 * seed + copy] = " ".join(words)
    found = join_similar(documents(spark, texts), 4, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == groups(texts, 4, 85)


def test_one_document_of_each_group_stays(spark):
    text = prose(1, 80)
    docs = documents(spark, {1: text, 2: text, 3: text + " end", 4: prose(2, 80), 5: None, 6: None})
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert collections.Counter(r["doc_id"] for r in kept.collect()) == {1: 1, 4: 1, 5: 1, 6: 1}


def test_no_documents(spark):
    assert join_similar(documents(spark, {})).count() == 0


def test_no_link_between_short_texts_is_missed(spark):
    rng = random.Random(5)
    texts = {}
    for k in range(15_000):
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(10)]
        texts[2 * k], texts[2 * k + 1] = " ".join(words), " ".join(words[:9])
    found = join_similar(documents(spark, texts), 4, 85)
    assert found.filter("component_id != doc_id - doc_id % 2").count() == 0
