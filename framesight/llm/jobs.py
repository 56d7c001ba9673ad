"""The corpus operators applied to a folder of tables.

Every job takes (spark, tables_root) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framesight.llm import (
    compression_quality,
    decontaminate,
    importance_resampling,
    language_id,
    license_scan,
    ngram_join,
    personal_data,
    quality_rules,
    source_mixing,
    token_records,
)
from framesight.session import new_work_dir
from framesight.sources.tables import read_table

END_OF_TEXT = 2


def tokenizer_json(folder: str | None = None) -> str:
    """The byte-level tokenizer's definition, read once and sent to the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures, base rules and the weakly supervised verdict of every document."""
    return quality_rules.score_quality(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the three quarters that aren't held out."""
    docs = read_table(spark, root, "documents")
    held_out = language_id.in_fold(docs["doc_id"], 2, 4)
    model = language_id.learn_languages(docs.filter(~held_out))
    return (language_id.predict_languages(docs, model)
            .selectExpr("doc_id", "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2 as held_out", "lang_pred", "score", "ambiguous"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token records and report every record as read back."""
    manifest = token_records.write_token_records(read_table(spark, root, "documents"), tokenizer_json(), END_OF_TEXT,
                                                 new_work_dir(spark, "tokens"))
    return token_records.describe_token_records(manifest)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold an item of the benchmark, also with other numbers, names or units."""
    return decontaminate.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, similarity of 0.85 or more."""
    return ngram_join.join_similar(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Schedule all documents so that scarce sources are repeated up to twice."""
    return source_mixing.mixing_schedule(read_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document; the checked spans also as a digest, to compare runs by."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_scan.scan_licenses(read_table(spark, root, "documents"))


def compression_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by compression, learned from the four fifths of the labels that aren't held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = compression_quality.learn_quality(docs, labels.filter(~language_id.in_fold(labels["doc_id"], 0, 5)))
    return (compression_quality.score_by_compression(docs, model)
            .select("doc_id", language_id.in_fold(F.col("doc_id"), 0, 5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the texts of ``benchmark``; the others have no rank."""
    return importance_resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
