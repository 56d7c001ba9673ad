"""Source mixing, licence notices, personal data, URL lists and fixity audits."""

import datetime as dt
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from framesight.llm.fixity_audit import audit_replicas, record_digest
from framesight.llm.license_scan import TEMPLATES, scan_licenses
from framesight.llm.personal_data import FEATURES, _accepted, find_personal_data
from framesight.llm.source_mixing import mixing_schedule, repeat_documents
from framesight.llm.url_lists import judge_captures

from .helpers import ODD_TEXTS, documents, prose


def test_scarce_sources_are_repeated_up_to_the_limit(spark):
    texts = {k: prose(k, 20) for k in range(2000)}
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") < 1500, "big").when(F.col("doc_id") < 1900, "mid"))
    rows = mixing_schedule(docs, max_repetition=3.0).collect()
    uses = Counter(r["doc_id"] for r in rows)
    assert set(uses) == set(texts)
    tokens = Counter()
    for r in rows:
        tokens[r["source"]] += r["n_tokens"]
        assert 0 <= r["place"] <= 1
    for source, weight in {(r["source"], r["weight"]) for r in rows}:
        assert tokens[source] / sum(tokens.values()) == pytest.approx(weight, rel=0.05)
    assert tokens["big"] == 1500 * 20
    assert sum(uses[k] for k in range(1900, 2000)) / 100 == pytest.approx(3 * (400 / 100) ** -0.0, rel=0.5)


def test_repeated_rows_keep_their_columns(spark):
    docs = documents(spark, ODD_TEXTS, "pass")
    rows = repeat_documents(docs)
    assert rows.columns == docs.columns
    assert {r["doc_id"] for r in rows.collect()} == set(ODD_TEXTS)
    assert mixing_schedule(documents(spark, {})).count() == 0


def test_every_notice_is_found_wherever_it_stands(spark):
    texts = ODD_TEXTS | {100 + i: prose(i, i) + "\n" + notice + "\n" + prose(i + 50, 40) for i, (_, notice) in enumerate(TEMPLATES)}
    texts[99] = prose(3, 30) + " licensed version permission " + prose(4, 30)
    found = {(r["doc_id"], r["notice"]) for r in scan_licenses(documents(spark, texts, "license")).filter("containment = 1").collect()}
    assert found == {(100 + i, notice) for i, (_, notice) in enumerate(TEMPLATES)}


# Addresses and numbers made up for the test.
PERSONAL = ["write to a.b@c.example, x@y or b@c@d.example.org.", "at 1.2.3.4.5.6.7.8 and 300.1.1.1 or 010.0.0.1", "card 4111 1111 1111 1111 and 4111-1111-1111-1112",
            "call +1 (487) 555-7209, +12 or +4912345678901234", "😀 é +44 20 7946 0958 4111111111111111 " * 3]


def plain_spans(text):
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else (2 * int(c) - 9 * (int(c) > 4)) for i, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda v: re.sub("[^0-9]", "", v)
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)]
    spans = [(m.start(), k, name, m.end()) for k, (name, pattern, ok) in enumerate(rules) for m in re.finditer(pattern, text or "") if ok(m[0])]
    return ",".join(f"{name}:{start}:{end}" for start, _, name, end in sorted(spans))


def test_checked_spans_equal_plain_patterns(spark):
    texts = ODD_TEXTS | {100 + k: t for k, t in enumerate(PERSONAL)} | {200: "1" * 50_000, 201: "1 " * 20_000, 202: "a." * 20_000 + "@"}
    for r in find_personal_data(documents(spark, texts, "spans")).collect():
        want = plain_spans(texts[r["doc_id"]])
        assert r["base_spans"] == want
        assert set(filter(None, want.split(","))) <= set(r["spans"].split(","))


def test_more_kinds_are_found_without_telling_words(spark):
    # Numbers made up for the test; every second one follows a word that tells what it is.
    rng = random.Random(5)
    digits = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    kinds = {"local_phone": lambda: rng.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"0{digits(2)} {digits(4)} {digits(4)}", f"{digits(3)}.{digits(3)}.{digits(4)}"]),
             "ipv6": lambda: f"2001:db8:{digits(4)}::{digits(3)}", "account": lambda: rng.choice([f"DE{digits(2)} {digits(4)} {digits(4)} {digits(4)} {digits(4)} {digits(2)}", f"{digits(3)}-{digits(2)}-{digits(4)}"])}
    texts, want = {}, set()
    for k in range(900):
        kind = list(kinds)[k % 3]
        value, start = kinds[kind](), prose(k, 12) + (", phone: " if k % 2 and kind == "local_phone" else ", reach ")
        texts[k] = f"{start}{value}, {prose(k + 1, 12)}"
        want.add((k, f"{kind}:{len(start)}:{len(start) + len(value)}"))
        texts[1000 + k] = f"{prose(k, 9)} {2000 + k % 30}-{10 + k % 3}-{10 + k % 19} {prose(k, 3)} {k},{digits(3)} at 10:{10 + k % 50}:{10 + k % 49} {prose(k, 4)}"
    found = {(r["doc_id"], s) for r in find_personal_data(documents(spark, texts)).collect() for s in r["spans"].split(",") if s}
    assert len(found & want) >= 0.9 * len(want)
    assert len(found - want) <= 0.02 * len(want)


def test_personal_data_of_empty_tables_and_repeated_rows(spark):
    assert find_personal_data(documents(spark, {})).count() == 0
    docs = documents(spark, {1: PERSONAL[0], 2: None})
    rows = [tuple(r) for r in find_personal_data(docs.union(docs)).orderBy("doc_id").collect()]
    assert [r[0] for r in rows] == [1, 1, 2, 2] and rows[0] == rows[1] and rows[2] == rows[3]


def test_texts_full_of_addresses_take_seconds(spark):
    texts = {k: " ".join(f"10.{i % 250}.{i // 250 % 250}.{k}" for i in range(n)) for k, n in enumerate([100, 100_000])}
    started = time.monotonic()
    found = {r["doc_id"]: r["n_ip"] for r in find_personal_data(documents(spark, texts)).collect()}
    assert found == {0: 100, 1: 100_000} and time.monotonic() - started < 120


def test_captures_are_judged_by_the_lists_of_their_time(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    changes = spark.createDataFrame([("ads", "Example.com", True, day(5)), ("ads", "example.com", False, day(10)), ("ads", "example.com", True, day(20)),
                                     ("bad", "x.example.com", True, day(1)), ("bad", None, True, day(1))],
                                    "list_name string, host string, added boolean, changed_at timestamp")
    urls = [("http://example.com/", day(4)), ("http://example.com/", day(5)), ("https://u:p@EXAMPLE.com.:8080/a", day(9)), ("http://example.com", day(10)),
            ("http://x.example.com/q", day(25)), ("http://notexample.com/", day(25)), ("no url", day(25)), (None, day(25)), ("http://example.com/", None)]
    captures = spark.createDataFrame([(i, u, t) for i, (u, t) in enumerate(urls)], "host int, url string, fetched_at timestamp")
    found = {r["host"]: r["blocked_by"] for r in judge_captures(captures, changes).collect()}
    assert found == {0: [], 1: ["ads:example.com"], 2: ["ads:example.com"], 3: [], 4: ["ads:example.com", "bad:x.example.com"], 5: [], 6: [], 7: [], 8: []}


def test_damaged_records_are_located(spark):
    records = (spark.range(3000).selectExpr("concat('a', id % 2) as archive", "id * 20000 as offset", "20000 as length", "cast(id as string) as payload")
               .withColumn("digest", record_digest(F.col("payload"))))
    damaged = (records.filter("offset != 40000").withColumn("digest", F.when(F.col("offset") == 20_000_000, "damaged").otherwise(F.col("digest")))
               .union(spark.createDataFrame([("a0", 7, 1, "", "d")], records.schema)))
    found = {(r["archive"], r["offset"], r["status"]) for r in audit_replicas(records, damaged).collect()}
    assert found == {("a0", 40_000, "missing"), ("a0", 20_000_000, "altered"), ("a0", 7, "unexpected")}
    assert audit_replicas(records, records).count() == 0
    assert audit_replicas(records.limit(0), records.limit(0)).count() == 0


def test_trees_learn_from_all_proposals(spark):
    # Made-up proposals: whatever 20,000 of them have the smallest hashes, only later ones are personal data.
    made = (spark.range(30_000).select(F.col("id").alias("row"), F.lit(0).alias("start"), F.lit("key").alias("kind"), *[F.lit(0.0).alias(f) for f in FEATURES if f != "size"])
            .withColumn("pick", F.xxhash64("row", "start", "kind")))
    last = made.orderBy("pick").limit(20_000).agg(F.max("pick")).first()[0]
    made = made.withColumn("label", (F.col("pick") > last).cast("int")).withColumn("size", F.col("label") * 9.0)
    assert _accepted(made).agg(F.min("label"), F.count("*")).first() == (1, 10_000)
