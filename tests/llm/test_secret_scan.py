"""All credentials in this file are synthetic test data."""

import hashlib
import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from gaugehouse.llm import queries
from gaugehouse.llm.crf import Crf, compute_gradients, viterbi
from gaugehouse.llm.frames import read_table
from gaugehouse.llm.secret_examples import inject_synthetic_secrets
from gaugehouse.llm.secret_scan import (
    bootstrap_tagger,
    fit_tagger,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import documents, random_text
from tests.support import rows


def path_score(
    emissions: np.ndarray, transitions: np.ndarray, tags, boundary_tags=()
) -> float:
    tag_pairs = pairwise([*boundary_tags, *tags, *boundary_tags])
    return emissions[range(len(tags)), tags].sum() + sum(
        transitions[pair] for pair in tag_pairs
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    bounds = np.array([0, 1, 1, 7, 12])
    emissions = rng.normal(-1, 4, (12, 3)) * [0, 1, 1]
    transitions = rng.normal(0, 1, (3, 3))
    best_paths = [
        max(
            product(range(3), repeat=b - a),
            key=lambda tags: path_score(emissions[a:b], transitions, list(tags), [0]),
        )
        for a, b in pairwise(bounds)
    ]
    assert viterbi(emissions, transitions, bounds).tolist() == [
        tag for tags in best_paths for tag in tags
    ]


def test_log_likelihood_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = Crf(rng.normal(size=(4, 2)), rng.normal(size=(3, 3)))
    features = rng.integers(0, 4, (2, 4, 1))
    tags = np.array([[0], [1], [2], [0]])

    def log_likelihood() -> float:
        emissions = model.emissions(features[..., 0])
        all_scores = [
            path_score(emissions, model.transitions, list(path))
            for path in product(range(3), repeat=4)
        ]
        return path_score(
            emissions, model.transitions, tags[:, 0]
        ) - np.logaddexp.reduce(all_scores)

    for parameter, gradient in zip(model, compute_gradients(model, features, tags)):
        for index in np.ndindex(parameter.shape):
            baseline = log_likelihood()
            parameter[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-3
            )


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(
        documents(spark, [(n, random_text(n, n)) for n in range(300)])
    )


def spans_by_id(
    spark, tagger: Crf, texts: list[str], tagged: bool
) -> list[list[tuple]]:
    results = rows(
        scan_secrets(documents(spark, list(enumerate(texts))), tagger),
        "doc_id",
        "spans",
    )
    return [
        [tuple(span.values()) for span in spans if (span["kind"] == "tagged") == tagged]
        for _, spans in results
    ]


def test_tagger_has_high_precision_and_recall_on_held_out_secrets(spark, tagger):
    examples = [
        inject_synthetic_secrets((random_text(1000 + n, 200), []), Random(1000 + n))
        for n in range(200)
    ]
    spans_per_doc = spans_by_id(
        spark, tagger, [text for text, _ in examples], tagged=True
    )
    predicted = {
        (n, *span[1:]) for n, spans in enumerate(spans_per_doc) for span in spans
    }
    expected = {(n, *span) for n, (_, spans) in enumerate(examples) for span in spans}
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_pattern_boundary_cases(spark, tagger):
    cases = {
        "é🙂 PassWD' : \"abcde.": [("assign", 14, 20)],
        "token=abcde apikey\t= abcdef ſecret=abcdef": [],
        "secret:token abcdef token=token:abcdef": [],
        f"AKIA{'X' * 15} xAKIA{'7' * 16}": [("access", 21, 41)],
        f"{'a' * 23} api_key={'0f' * 12}": [("assign", 32, 56), ("hex", 32, 56)],
    }
    assert spans_by_id(spark, tagger, list(cases), tagged=False) == list(cases.values())


def test_whole_match_includes_keyword_but_redacts_only_value(spark, tagger):
    result = scan_secrets(
        documents(spark, [(1, f'né token = "{"3f9a" * 10}" su')]),
        tagger,
        whole_matches=True,
    ).first()
    assert [tuple(span) for span in result.spans if span.kind != "tagged"] == [
        ("assign", 3, 52),
        ("hex", 12, 52),
    ]
    assert result.redacted == 'né token = "[SECRET]" su'


def test_secret_spans_hashes_whole_match_spans(spark, tmp_path):
    docs = [(1, f"é🙂 API_KEY: {'0f' * 12}"), (2, "token=abcde"), (3, None)]
    documents(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    actual = rows(
        queries.secret_spans(spark, tmp_path),
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )
    spans_digest, empty_digest = (
        hashlib.sha256(payload).hexdigest()
        for payload in (b"assign:3:36,hex:12:36", b"")
    )
    assert actual == [
        (1, 1, 0, 1, spans_digest),
        (2, 0, 0, 0, empty_digest),
        (3, 0, 0, 0, empty_digest),
    ]


def test_redaction_scans_full_text_and_preserves_non_secrets(spark, tagger):
    long_text = random_text(7, 400_000)
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, f'né token = "{"3f9a" * 10}" su', 'né token = "[SECRET]" su'),
        (
            4,
            f"{long_text} ghp_x7Kq2LmN9pRs4TvW8yZa1BcD5eFg3HiJ6kLm",
            f"{long_text} [SECRET]",
        ),
        (5, "kalo 1984 mine", "kalo 1984 mine"),
        (5, "kalo 1984 mine", "kalo 1984 mine"),
        (None, "...", "..."),
    ]
    docs_df = documents(spark, [case[:2] for case in cases], partitions=8)
    redacted_df = redact_secrets(docs_df, tagger)
    assert redacted_df.columns == docs_df.columns
    assert rows(redacted_df, "doc_id", "text") == [
        (doc_id, text) for doc_id, _, text in cases
    ]


def test_tagger_learns_custom_format_from_labelled_rows(spark):
    examples = [
        (f"{n:04} pin {n * 7:04} door {n:04}", [(9, 13)]) for n in range(300)
    ] + [(None, None), ("a", None)]
    pin_tagger = fit_tagger(
        spark.createDataFrame(
            examples, "text string, spans array<struct<start: int, end: int>>"
        )
    )
    assert spans_by_id(spark, pin_tagger, ["5555 pin 9876 door 4321"], tagged=True) == [
        [("tagged", 9, 13)]
    ]


def test_bootstrap_and_scan_handle_empty_input(spark):
    empty_df = documents(spark, [])
    assert scan_secrets(empty_df, bootstrap_tagger(empty_df)).isEmpty()


def test_secret_spans_reports_regex_matches_and_does_not_flag_clean_documents(
    spark, medium_dir
):
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    texts = dict(rows(read_table(spark, medium_dir, "documents"), "doc_id", "text"))
    results = queries.secret_spans(spark, medium_dir).collect()
    assert len(results) == len(texts) and any(row.n_assign for row in results)
    for row in results:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[group]) >= min_length
        )
        expected_spans = [span for _, _, span in spans]
        assert list(row[1:4]) == [
            sum(span.startswith(rule[0]) for span in expected_spans) for rule in rules
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(expected_spans)
