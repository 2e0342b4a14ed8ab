"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the
folder of the stored tables. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcflow.llm import language_id, packing, quality_classifier, shingle_join
from arcflow.llm.jobs import tokenizer_file, use_small_batches
from arcflow.session import checkpoint_dir, new_run_id, output_path, table_path

#: What a document needs even where nothing is known about good ones.
HAS_LETTER = r"text RLIKE '\\p{L}'"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter and those unlike all known languages, such
    as random letters or encoded data. If no document has a known
    language, only those without a letter go."""
    use_small_batches(spark)
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs.where(HAS_LETTER)
    return language_id.identify_languages(docs, model).where("lang_fits").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier, taught by ``labels``, rejects. If the
    labels teach it no rule, only documents without a letter go."""
    use_small_batches(spark)
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = quality_classifier.fit_rule_ensemble(*quality_classifier.labelled_statistics(docs, labels))
    if not model.rules:
        return docs.where(HAS_LETTER)
    return quality_classifier.score_quality(docs, model).where("quality_ok").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    use_small_batches(spark)
    return shingle_join.without_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences of 2048 tokens."""
    use_small_batches(spark)
    return packing.packed_sequences(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is stored in the shared
    folder before the next stage reads it."""
    checkpoint_dir(spark)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = output_path(spark, "corpus_pipeline", new_run_id())
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
