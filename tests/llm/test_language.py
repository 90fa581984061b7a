import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugehouse.llm import queries
from gaugehouse.llm.frames import read_table
from gaugehouse.llm.language import (
    identify_languages,
    filter_by_language_confidence,
    fit_language_model,
)
from gaugehouse.llm.ppm import ContextTree, byte_grams
from tests.llm.corpus import documents, random_text
from tests.support import rows

# Syllables of two synthetic test languages.
SYLLABLES = {"north": "ka lo mi ne su", "south": "zé pu dri ox wa"}


def reference_bits(training_texts: list[str], text: str, order: int) -> float:
    def iter_contexts(string: str):
        data = b"\xff" * order + string.encode()
        for pos in range(order, len(data)):
            yield [data[pos - length : pos] for length in range(order, -1, -1)], data[
                pos
            ]

    context_counts = defaultdict(Counter)
    for contexts, byte in (
        step for example in training_texts for step in iter_contexts(example)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for context in contexts:
            candidates = {
                symbol: count
                for symbol, count in context_counts[context].items()
                if symbol not in excluded
            }
            if candidates:
                bits -= math.log2(
                    candidates.get(byte, len(candidates))
                    / (sum(candidates.values()) + len(candidates))
                )
            if byte in candidates:
                break
            excluded |= set(candidates)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@settings(deadline=None)
@given(
    st.lists(st.text("abcé", min_size=1), min_size=1, max_size=4),
    st.text("abcdéü"),
    st.integers(0, 6),
)
def test_code_lengths_match_reference_ppm_and_probabilities_sum_to_one(
    training_texts, text, order
):
    def extract_grams(texts: list[str]) -> np.ndarray:
        return byte_grams(pa.array(texts), order)[0].astype(np.int64)

    tree = ContextTree(
        *np.unique(extract_grams(training_texts), return_counts=True), order
    )
    assert tree.code_lengths(extract_grams([text])).sum() == pytest.approx(
        reference_bits(training_texts, text, order)
    )
    next_byte_grams = extract_grams([text + "a"])[-1] >> 8 << 8 | np.arange(256)
    assert np.exp2(-tree.code_lengths(next_byte_grams)).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def labelled(spark):
    docs = [
        (n, random_text(n, 200, syllables=syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    return documents(spark, [*docs, (98, None, "silent"), (99, "unlabelled", None)])


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_identify_languages_handles_edge_cases_and_scores_full_text(spark, model):
    mostly_south = random_text(1, 20_000, syllables=SYLLABLES["north"]) + random_text(
        2, 400_000, syllables=SYLLABLES["south"]
    )
    docs = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, "kalo mi"),
        (4, "kalo mi"),
        (5, mostly_south),
        (None, "zépu"),
    ]
    predictions = rows(
        identify_languages(documents(spark, docs), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [lang for _, lang, _ in predictions] == [
        "und",
        "und",
        "und",
        "north",
        "north",
        "south",
        "south",
    ]
    assert [round(score, 3) for _, _, score in predictions] == [0, 0, 0, 1, 1, 1, 1]
    assert list(model.trees) == ["north", "south"]


def test_confidence_filter_drops_unrecognized_text_and_preserves_columns(spark, model):
    docs_df = documents(
        spark, [(1, "kalo mine"), (2, "выдуманный текст"), (3, None), (4, "404")]
    )
    filtered_df = filter_by_language_confidence(docs_df, model)
    assert filtered_df.columns == docs_df.columns and rows(filtered_df, "doc_id") == [
        (1,)
    ]


def test_language_ties_break_alphabetically(spark):
    tied_df = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert set(
        rows(
            identify_languages(tied_df, fit_language_model(tied_df)),
            "lang_pred",
            "score",
        )
    ) == {("a", 0.5)}


def test_model_size_respects_max_grams(labelled, model):
    capped_model = fit_language_model(labelled, max_grams=300)
    sizes = [
        sum(len(tree.levels[-1].grams) for tree in fitted.trees.values())
        for fitted in (capped_model, model)
    ]
    assert len(capped_model.trees) == 2 and sizes[0] <= 300 < sizes[1]


def assert_reference_predictions(
    predictions: list[tuple], examples: list[tuple], texts: list[str], order: int
) -> None:
    assert len(predictions) == len(texts)
    for (_, lang, score, bits_per_byte), text in zip(predictions, texts):
        bits = {
            label: reference_bits([example], text, order)
            for _, example, label in examples
        }
        assert lang == min(sorted(bits), key=bits.get)
        assert score == pytest.approx(
            1 / sum(2 ** (bits[lang] - other_bits) for other_bits in bits.values())
        )
        assert bits_per_byte == pytest.approx(bits[lang] / len(text.encode()))


def test_rare_labels_do_not_reduce_gram_budget_of_large_language(spark):
    examples = [
        (0, random_text(0, 300), "large"),
        *((n, f"q{n}", f"rare{n}") for n in range(1, 100)),
    ]
    texts = [random_text(1, 30)]
    capped_model = fit_language_model(documents(spark, examples), max_grams=2_000)
    predictions = rows(
        identify_languages(documents(spark, list(enumerate(texts))), capped_model)
    )
    assert_reference_predictions(predictions, examples, texts, 3)
    assert not capped_model.passes


@pytest.mark.parametrize(("order", "max_grams"), [(0, 5), (1, 60), (3, 400), (6, 800)])
def test_model_exceeding_max_grams_preserves_all_counts(spark, order, max_grams):
    examples = [
        (0, random_text(0, 200), "twin"),
        (1, random_text(0, 200), "first twin"),
        (2, "zépu dri", "small"),
        (3, "ox", "z"),
    ]
    texts = [random_text(1, 50), "zépu", "ox", "kalo выдумка\x00!"]
    capped_model = fit_language_model(documents(spark, examples), order, max_grams)
    predictions = rows(
        identify_languages(documents(spark, list(enumerate(texts))), capped_model)
    )
    assert_reference_predictions(predictions, examples, texts, order)
    assert order == 0 or len(capped_model.passes) > 2
    assert all(
        sum(branch.size for branch in branches) <= max_grams
        for branches in capped_model.passes
    )


def test_multi_pass_scoring_matches_single_pass_on_edge_cases(spark, labelled, model):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "404"),
        (4, "kalo mi"),
        (4, "kalo mi"),
        (4, "выдумка"),
        (None, "zépu"),
    ]
    docs_df = documents(spark, edge_cases)
    capped_model = fit_language_model(labelled, max_grams=300)
    actual, expected = (
        rows(identify_languages(docs_df, fitted)) for fitted in (capped_model, model)
    )
    assert actual == [pytest.approx(row) for row in expected]
    assert rows(filter_by_language_confidence(docs_df, capped_model)) == rows(
        filter_by_language_confidence(docs_df, model)
    )
    assert identify_languages(documents(spark, []), capped_model).isEmpty()


def test_empty_tables(spark, model):
    empty_model = fit_language_model(documents(spark, []))
    docs_df = documents(spark, [(1, "words"), (2, "42")])
    assert rows(identify_languages(docs_df, empty_model), "lang_pred") == [
        ("und",),
        ("und",),
    ]
    assert rows(filter_by_language_confidence(docs_df, empty_model), "doc_id") == [(1,)]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(rows(read_table(spark, medium_dir, "documents"), "doc_id", "lang"))
    predictions = rows(
        queries.document_languages(spark, medium_dir), "doc_id", "held_out", "lang_pred"
    )
    assert [row[:2] for row in predictions] == [
        (n, zlib.crc32(str(n).encode()) % 3 == 1) for n in labels
    ]
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang in predictions
                if held_out
            ]
        )
        > 0.99
    )
