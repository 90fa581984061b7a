"""Queries that run the operators with production settings on the tables in a data directory.

The directory contains the Parquet tables `documents` (doc_id, text, lang), `benchmark` (item_id, text) and `embeddings`
(vec_id, embedding). Long texts and id lists are returned as digests, so that two runs are cheap to compare.
"""

import logging
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.llm.decontamination import find_contamination
from gaugehouse.llm.frames import read_table
from gaugehouse.llm.language import identify_languages, fit_language_model
from gaugehouse.llm.near_duplicates import cluster_near_duplicates
from gaugehouse.llm.neighbours import nearest_neighbours
from gaugehouse.llm.packing import pack_documents
from gaugehouse.llm.pseudonyms import pseudonymize
from gaugehouse.llm.repeated_passages import remove_repeated_passages
from gaugehouse.llm.secret_scan import (
    PATTERNS,
    TAGGED_KIND,
    bootstrap_tagger,
    scan_secrets,
)

# Spark redacts this value in its logs because the config key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.gaugehouse.pseudonyms.secret"
DEMO_PSEUDONYM_KEY = "a public key for trial runs"

# DuckDB reference implementations of two of the queries, used in tests.
REPEATED_PASSAGES_SQL = (
    Path(__file__)
    .with_name("sql")
    .joinpath("repeated_passages.sql")
    .read_text(encoding="utf-8")
)
BENCHMARK_OVERLAP_SQL = (
    Path(__file__)
    .with_name("sql")
    .joinpath("benchmark_overlap.sql")
    .read_text(encoding="utf-8")
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, returning word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each piece's position and a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by 10-word benchmark passages and the benchmark items matched."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the full regex match spans."""
    docs = read_table(spark, data_dir, "documents")

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(docs, bootstrap_tagger(docs), whole_matches=True).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PATTERNS
        ),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != TAGGED_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a weighted similarity of at least 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key in `spark.gaugehouse.pseudonyms.secret`.

    If that config is not set, a public demo key is used and anyone can reverse the result.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set: these pseudonyms protect nothing.", PSEUDONYM_KEY_SETTING
        )
    rewritten = pseudonymize(
        read_table(spark, data_dir, "documents"), key or DEMO_PSEUDONYM_KEY
    )
    return rewritten.selectExpr(
        "doc_id",
        "size(spans) > 0 AS has_pii",
        "bigint(size(spans)) AS n_pii",
        "spans",
        "text",
    )
