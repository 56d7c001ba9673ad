"""The whole pipeline, and stages that meet odd tables."""

import os
import sys
from pathlib import Path

from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline
from framesight.llm.jobs import tokenizer_json
from framesight.llm.source_mixing import count_words, mixing_schedule, repeat_documents
from framesight.llm.token_records import describe_token_records, write_token_records

from .helpers import documents, prose

CLASHING = ["passes", "planned", "spent", "surplus_id", "leaked_id", "of", "history", "place", "n_tokens"]


def corpus(spark):
    texts = {k: prose(k, 120) for k in range(60)}
    texts |= {100: texts[1], 101: texts[2] + " end", 102: "short", 103: texts[3][:300] + " Paris. " + texts[4][:300]}
    return documents(spark, texts).selectExpr("*", *[f"1 as {c}" for c in CLASHING])


ITEM = "A made up question of the test asks which of nine blue lamps beside the old harbour goes out first"


def test_whole_pipeline(spark, tmp_path):
    docs = corpus(spark).withColumn("text", F.when(F.col("doc_id") == 5, F.concat("text", F.lit(" " + ITEM))).otherwise(F.col("text")))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, "Paris")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = [r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()]
    assert set(found) == set(range(60)) - {5} | {103}
    assert found != sorted(found)


def test_stages_keep_the_columns_of_documents(spark, tmp_path):
    docs = corpus(spark)
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_unspaced_scripts_count_by_character(spark):
    texts = {"two words": 2, "日本 の首都": 5, "日本 x-y": 3, "": 1, None: 1}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", count_words(F.col("text")).alias("n")).collect()
    assert {r["text"]: r["n"] for r in rows} == texts


def test_schedule_equals_repeated_rows(spark):
    docs = corpus(spark).withColumn("source", F.when(F.col("doc_id") < 6, "scarce").otherwise("plenty"))
    docs = docs.union(docs.filter("doc_id = 7"))
    uses = lambda rows: {(r["doc_id"], r["count"]) for r in rows.groupBy("doc_id").count().collect()}
    assert uses(mixing_schedule(docs)) == uses(repeat_documents(docs))
    assert {n for d, n in uses(repeat_documents(docs)) if d < 6} == {2} and (7, 2) in uses(repeat_documents(docs))


def test_random_order_keeps_every_record(spark, tmp_path):
    docs = corpus(spark)
    one, other = (describe_token_records(write_token_records(docs, tokenizer_json(os.environ["TOKENIZER_DIR"]), 2, f"{tmp_path}/{seed}", seed)) for seed in (None, 3))
    assert sorted(map(tuple, one.drop("start").collect())) == sorted(map(tuple, other.drop("start").collect()))
