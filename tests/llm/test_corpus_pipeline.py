"""The documents, benchmark and credential in this file are synthetic test data."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gaugehouse.__main__ import main
from gaugehouse.llm.__main__ import QUERIES
from gaugehouse.llm.frames import store
from gaugehouse.llm.tokens import TOKEN_DTYPE, read_vocabulary
from tests.llm.corpus import documents, random_text
from tests.support import rows

BENCHMARK_ITEM = random_text(100, 30)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def make_corpus(spark, docs: list[tuple]):
    return documents(spark, docs).selectExpr("*", "bigint(length(text)) AS n_chars")


def test_pipeline_applies_each_stage_and_preserves_clean_and_edge_case_rows(
    spark, folder
):
    clean_docs = [
        (1, random_text(1, 300), "xx"),
        (2, random_text(2, 50_000), "xx"),
        (3, random_text(3, 9), None),
        (None, random_text(4, 9), "xx"),
    ]
    low_quality_docs = [(5, None, "xx"), (6, "", "xx"), (7, "1 2 3", "xx")]
    duplicate_docs = [
        (8, random_text(1, 300), "xx"),
        (8, random_text(1, 300), "xx"),
        (9, random_text(1, 295), "xx"),
    ]
    contaminated_doc = (10, f"{random_text(5, 200)} {BENCHMARK_ITEM}", "xx")
    doc_with_secret = (11, f'{random_text(6, 99)} token = "{"3f9a" * 10}"', "xx")
    docs = make_corpus(
        spark,
        [
            *clean_docs,
            *low_quality_docs,
            *duplicate_docs,
            contaminated_doc,
            doc_with_secret,
        ],
    )
    # Deliberately corrupt the document containing the secret by appending an invalid UTF-8 byte.
    docs = docs.withColumn(
        "text", F.expr("IF(doc_id = 11, concat(text, string(X'FF')), text)")
    )
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], [{5, 6, 7}, {8, 9}, {10}, set()], strict=True
    ):
        stage_output = store(stage(spark, docs, folder))
        assert stage_output.dtypes == docs.dtypes
        assert rows(stage_output, "doc_id") == [
            row for row in rows(docs, "doc_id") if row[0] not in dropped_ids
        ]
        docs = stage_output
    assert docs.where("n_chars <> length(text)").isEmpty()

    tokenizer = Tokenizer.from_str(read_vocabulary())
    token_ids_by_doc = defaultdict(list)
    for doc_id, _, token_bytes in rows(
        corpus_pipeline.packing(spark, docs, folder), "doc_id", "start", "ids"
    ):
        token_ids_by_doc[doc_id] += np.frombuffer(token_bytes, TOKEN_DTYPE).tolist()
    expected = {doc_id: text for doc_id, text, _ in clean_docs} | {
        11: f'{random_text(6, 99)} token = "[SECRET]"\ufffd'
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


def test_pipeline_handles_empty_input(spark, folder):
    make_corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_cli_runs_single_operator(spark, folder):
    make_corpus(spark, [(1, "two words")]).write.parquet(f"{folder}/documents.parquet")
    argv = [
        "packed_pieces",
        folder,
        "--save",
        f"{folder}/pieces",
        "--log-level",
        "WARNING",
    ]
    assert main(argv, QUERIES) == 0
    assert rows(spark.read.parquet(f"{folder}/pieces"), "doc_id", "doc_tokens") == [
        (1, 3)
    ]
