"""The corpus operators applied to stored tables: each job takes the session
and the folder that holds them. Tokenizer files are looked up in the folder
that ``TOKENIZER_DIR`` names."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from arcflow.llm import (
    byte_bpe,
    decision_list,
    decontamination,
    language_id,
    licences,
    packing,
    quality_classifier,
    shingle_join,
    token_prefixes,
    vector_links,
    warc,
)
from arcflow.session import checkpoint_dir, new_run_id, output_path, table_path


#: Rows that go to a Python worker at a time. Whole texts are large, and the
#: default of 10,000 rows can take hundreds of MB in each worker.
TEXTS_PER_BATCH = "1000"


def use_small_batches(spark: SparkSession) -> None:
    """Sets the session's Arrow batch size for tables of whole texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _table(spark, tables_dir, "documents")
    return token_prefixes.token_budget_report(docs, tokenizer_file("word_bpe_49k.json"))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return quality_classifier.score_held_out_quality(docs, labels)


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language_id.predict_held_out_languages(_table(spark, tables_dir, "documents"))


def packed_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _table(spark, tables_dir, "documents")
    return packing.packed_sequences(docs, tokenizer_file("byte_bpe_50k.json"))


def bpe_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _table(spark, tables_dir, "documents")
    return byte_bpe.encoding_digests(docs, tokenizer_file("byte_bpe_50k.json"))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return decision_list.judge_quality(docs, labels)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shingle_join.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def vector_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vector_links.vector_link_groups(_table(spark, tables_dir, "embeddings"))


def web_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    captured = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return warc.archive_pages(
        _table(spark, tables_dir, "pages"), output_path(spark, "web_archive", new_run_id()), captured
    )


def licences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licences.scan_licences(_table(spark, tables_dir, "documents"))


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, benchmark = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    return decontamination.contamination_report(docs, benchmark)
