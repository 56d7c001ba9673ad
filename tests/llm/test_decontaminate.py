from framesight.llm.decontaminate import drop_leaked_documents, find_leaks

from .helpers import ODD_TEXTS, documents, prose

# Questions made up for the test.
ITEMS = {1: "A train leaves the station at 40 km per hour and Anna walks beside it for 3 hours before she turns back home",
         2: prose(900, 40), 3: "too short", 4: None}


def test_literal_and_changed_items(spark):
    changed = ITEMS[1].replace("40 km", "75 miles").replace("Anna", "Robert").replace("3 hours", "12 minutes")
    clash = "Maria has 5 red and 5 blue marbles, then gives 5 of all her marbles to the poor boy next door"
    texts = ODD_TEXTS | {20: prose(1, 60) + " " + ITEMS[1] + " " + prose(2, 60), 21: prose(3, 50) + ". " + changed, 22: prose(4, 90),
                         23: prose(5, 20) + " " + ITEMS[2], 24: clash.replace("5 red", "1 red").replace("5 blue", "2 blue").replace("5 of", "3 of"),
                         25: clash.replace("5", "8")}
    items = spark.createDataFrame(list((ITEMS | {5: clash}).items()), "item_id bigint, text string")
    docs = documents(spark, texts, "item_id")
    found = {(r["doc_id"], r["item_id"]): r["exact"] for r in find_leaks(docs, items).collect()}
    assert found == {(20, 1): True, (21, 1): False, (23, 2): True, (25, 5): False}
    kept = drop_leaked_documents(docs, items)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(texts) - {20, 21, 23, 25}


def test_item_beside_its_template_with_other_values(spark):
    other = ITEMS[1].replace("40 km", "75 km").replace("Anna", "Robert").replace("3 hours", "12 hours")
    texts = {1: ITEMS[1] + ". " + other, 2: other + ". " + prose(1, 30) + ". " + ITEMS[1] + ". " + other.replace("75", "80"), 3: prose(2, 60)}
    items = spark.createDataFrame([(1, ITEMS[1]), (2, other)], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): (r["share"], r["exact"]) for r in find_leaks(documents(spark, texts), items).collect()}
    assert found == {(d, i): (1.0, True) for d in (1, 2) for i in (1, 2)}


def test_changed_names_that_open_sentences(spark):
    # Made up for the test.
    item = "Tom has 5 apples. Ann gives him 3 more. Tom eats 2. How many apples does Tom have left?"
    changed = item.replace("Tom", "Omar").replace("Ann", "Lucía").replace("5", "9")
    items = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    found = find_leaks(documents(spark, {1: prose(1, 30) + ". " + changed, 2: item, 3: prose(2, 60)}), items)
    assert {r["doc_id"]: (r["share"], r["exact"]) for r in found.collect()} == {1: (1.0, False), 2: (1.0, True)}


def test_short_items_and_unspaced_scripts(spark):
    # Made up for the test.
    items = {1: "What is the capital of France?", 2: "12 + 30 = 42, 7 * 6 = 42, 50 - 8 = 42, 84 / 2 = 42", 3: "日本の首都は?", 4: "小明有五个苹果,他又买了三个苹果,现在一共有几个苹果?", 5: "7 " * 90, 6: None, 7: " ?"}
    texts = {10 + k: prose(k, 30) + ". " + (t or "") + " " + prose(k + 10, 30) for k, t in items.items()}
    texts |= {23: "質問。日本の首都は？東京です。", 24: "你好。" + items[4] + "八个。", 30: "What is the capital of Spain?", 31: "日本の人口は?", 32: "7 " * 89}
    found = find_leaks(documents(spark, texts), spark.createDataFrame(list(items.items()), "item_id bigint, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(10 + k, k) for k in range(1, 6)} | {(23, 3), (24, 4)}


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert find_leaks(documents(spark, {1: prose(1, 60)}), items).count() == 0
