import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from framesight.llm.importance_resampling import BUCKETS, WordScanner, joined_checksum, resample
from framesight.llm.text_kernels import text_chunks

from .helpers import ODD_TEXTS, documents, prose

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % BUCKETS for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_resample(texts, target, percent=25):
    found = {k: features(t) for k, t in texts.items()}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for x in target for b in features(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + BUCKETS) / ((s[b] + 1) * (t.total() + BUCKETS))))
    rows, long_enough = {}, []
    for k, (n, f) in found.items():
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        rows[k] = [k, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
        if n >= 20:
            long_enough.append((-rows[k][3], k))
    for rank, (_, k) in enumerate(sorted(long_enough)[:percent * len(long_enough) // 100], 1):
        rows[k][4] = rank
    return sorted(map(tuple, rows.values()))


def test_equals_plain_version(spark):
    texts = ODD_TEXTS | {k: prose(k, 15 + k % 40, "abcdé日") for k in range(20, 120)} | {130: "Tab\tA-b;c\x00d 12 ç " * 8}
    target = [prose(k, 60) for k in (21, 22, 500)] + [None, ""]
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    found = resample(documents(spark, texts, extra="score").repartition(5), aim)
    assert sorted(map(tuple, found.collect())) == plain_resample(texts, target)


def test_drawn_documents_resemble_the_target(spark):
    speak = lambda seed, topic: " ".join(random.Random(seed).choices(prose(topic, 40).split(), k=80))
    texts = {k: speak(k, min(k % 4, 1)) for k in range(400)}
    aim = spark.createDataFrame([(speak(k, 0),) for k in range(1000, 1050)], "text string")
    drawn = [r["doc_id"] for r in resample(documents(spark, texts), aim).filter("rank is not null").collect()]
    assert len(drawn) == 100 and sum(k % 4 == 0 for k in drawn) > 60


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, {k: prose(k, 30) for k in range(8)})
    twice = resample(docs.union(docs), docs, percent=50).filter("rank is not null")
    assert sorted(r["rank"] for r in twice.collect()) == list(range(1, 9))
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs, docs.limit(0)).filter("rank is not null").count() == 2
    assert resample(docs.withColumn("doc_id", F.lit(None).cast("bigint")), docs).count() == 8


def test_scanner_finds_the_same_words_however_much_it_knows():
    texts = [prose(k, 200, "abc") for k in range(30)] + ["", "x" * 100_000 + " y"]
    want = [w.lower() for t in texts for w in WORDS.findall(t.lower())]
    for most in (0, 10, 10_000):
        scanner = WordScanner(most)
        for _ in range(3):
            crc, length = (np.concatenate(x) for x in list(zip(*(scanner.scan(t) for t in text_chunks(pa.array(texts)))))[:2])
            assert crc.tolist() == [zlib.crc32(w.encode()) for w in want] and length.tolist() == [len(w) for w in want]


def test_joined_checksum():
    parts = [b"left", b"", b"r" * 70_000, "日本".encode()]
    for right in parts:
        whole = joined_checksum(np.array([zlib.crc32(p) for p in parts], np.uint32), np.uint32(zlib.crc32(right)), np.full(4, len(right)))
        assert whole.tolist() == [zlib.crc32(p + right) for p in parts]
