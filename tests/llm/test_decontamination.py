import re
from random import Random

import pytest

from gaugehouse.llm import queries
from gaugehouse.llm.decontamination import find_contamination
from gaugehouse.llm.phrase_index import (
    END_OF_TEXT,
    build_index,
    document_lengths,
    find_phrases,
)
from gaugehouse.operators import narrowing
from tests.llm.corpus import documents, random_text
from tests.support import assert_same_rows, rows, run_duckdb_query


def benchmark(spark, items: list[tuple]):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_matches(docs: list[tuple], phrases: list[list[str]], slop: int):
    for phrase_id, phrase in enumerate(phrases):
        for doc_id, text in docs:
            words = dict(enumerate(text.split()))
            for start in range(-slop, len(words)):
                shifts = [
                    next(
                        (
                            shift
                            for shift in range(slop + 1)
                            if words.get(start + offset + shift) == term
                        ),
                        None,
                    )
                    for offset, term in enumerate(phrase)
                ]
                if None not in shifts and 0 in shifts:
                    yield phrase_id, len(phrase), doc_id, start, max(shifts)


@pytest.mark.parametrize("slop", [0, 2])
def test_exact_and_sloppy_phrase_search_matches_brute_force_without_broadcast(
    spark, monkeypatch, setting, slop
):
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_BYTES", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = Random(0)
    docs = [(n, " ".join(rng.choices("aaabbcde", k=n))) for n in range(40)]
    phrases = [rng.choices("abcdez", k=1 + n % 6) for n in range(30)]
    phrases_df = spark.createDataFrame(
        list(enumerate(phrases)), "phrase_id long, terms array<string>"
    )
    actual = rows(find_phrases(build_index(documents(spark, docs)), phrases_df, slop))
    assert actual == sorted(brute_force_matches(docs, phrases, slop))
    assert {spread for *_, spread in actual} == set(range(slop + 1))


def test_index_stores_word_positions_and_end_of_text_markers(spark):
    texts = [
        "x".join(map(chr, [*range(300), 0x1F642])),
        "",
        " ?! ",
        "one",
        "...one, two\n",
    ]
    index = build_index(documents(spark, list(enumerate(texts))))
    tokenized = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode())
        for text in texts
    ]
    postings = [
        (n, *posting)
        for n, words in enumerate(tokenized)
        for posting in enumerate([*words, END_OF_TEXT])
    ]
    assert rows(index, "doc_id", "position", "term") == postings
    assert rows(document_lengths(index)) == list(enumerate(map(len, tokenized)))


def test_contamination_handles_window_bounds_letter_case_and_edge_case_rows(spark):
    twelve_words = "a b c d e f g h i j k l"
    items = [
        (10, twelve_words),
        (10, twelve_words),
        (9, "K, l!"),
        (11, "été"),
        (12, None),
        (13, "?!"),
        (None, "nameless item"),
    ]
    docs = [
        (1, "x A-b c_d e f g h i J x"),
        (2, "a b c d e f g h i x"),
        (3, f"{random_text(0, 100_000)} {twelve_words}"),
        (4, "ÉTÉ éTé"),
        (5, "a nameless item"),
        (5, "a nameless item"),
        (6, None),
        (7, ""),
        (None, twelve_words),
    ]
    assert rows(
        find_contamination(documents(spark, docs), benchmark(spark, items))
    ) == [
        (1, 12, 10, ["10"]),
        (2, 10, 0, []),
        (3, 100_012, 12, ["10", "9"]),
        (4, 2, 1, ["11"]),
        (5, 3, 2, []),
        (5, 3, 2, []),
        (6, 0, 0, []),
        (7, 0, 0, []),
        (None, 0, 0, []),
    ]


def test_empty_benchmark_yields_no_contamination(spark):
    assert rows(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    ) == [(1, 2, 0, [])]


def test_benchmark_overlap_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(queries.BENCHMARK_OVERLAP_SQL, small_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, small_dir), expected)
