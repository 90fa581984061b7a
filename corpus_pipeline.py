"""Pipeline that turns raw documents into packed training sequences.

Every stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All stages but the
last preserve their input columns, regardless of name, and every stage accepts an empty table. See the operators in
`gaugehouse.llm` for details on edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.llm.decontamination import drop_contaminated
from gaugehouse.llm.frames import read_table, store
from gaugehouse.llm.language import filter_by_language_confidence, fit_language_model
from gaugehouse.llm.near_duplicates import drop_near_duplicates
from gaugehouse.llm.packing import pack_documents
from gaugehouse.llm.secret_scan import bootstrap_tagger, redact_secrets


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop null, letterless or unknown-language texts."""
    return filter_by_language_confidence(docs, fit_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all rows with the lowest id in each near-duplicate cluster, plus rows with a null id."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents that contain a benchmark passage. Rows with a null text or id are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, keeping every row. Null texts and rows without secrets are unchanged."""
    return redact_secrets(docs, bootstrap_tagger(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences, returning one row per chunk with its ids. Null text counts as empty."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
