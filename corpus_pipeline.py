"""From raw documents to token records for training, one stage after the other.

Each stage takes (spark, docs, tables_root) and returns a DataFrame; ``run`` writes it as Parquet
in the shared checkpoint folder and hands what it reads back to the next stage, so a lost
executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framesight.llm import decontaminate, ngram_join, quality_rules, source_mixing, token_records
from framesight.llm.jobs import END_OF_TEXT, tokenizer_json
from framesight.session import new_work_dir
from framesight.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, similarity of 0.8 or more."""
    return ngram_join.keep_one_of_each_group(docs, words_per_shingle=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontaminate.drop_leaked_documents(docs, read_table(spark, tables_root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Repeat documents of scarce sources, each up to twice."""
    return source_mixing.repeat_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Write token records in random order, which mixes the sources, and return a row for each, as read back from the files."""
    manifest = token_records.write_token_records(docs, tokenizer_json(), END_OF_TEXT, new_work_dir(spark, "tokens"), seed=1)
    return token_records.describe_token_records(manifest)


STAGES = [
    ("quality rules", keep_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token records", write_tokens),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_root, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{new_work_dir(spark, f'stage-{k}')}/documents"
        stage(spark, docs, tables_root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
