"""Secret detection and redaction using a conditional random field (CRF) token tagger and three fixed regexes."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import cycle, islice
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import (
    flatten_binary_column,
    list_column,
    struct_column,
    make_text_udf,
)
from gaugehouse.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf, viterbi
from gaugehouse.llm.frames import (
    bounded_sample,
    select_id_and_text,
    prepare,
    valid_utf8_text,
)
from gaugehouse.llm.secret_examples import Example, inject_synthetic_secrets
from gaugehouse.llm.secret_features import TABLE_SIZE, find_tokens, token_features

# Maps each kind to a regex that captures the secret and a minimum secret length. Shorter matches are dropped.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED_KIND = "tagged"
SECRET_KINDS = [*PATTERNS, TAGGED_KIND]

PLACEHOLDER = "[SECRET]"
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

# Limits on the number of training examples and on the length of each.
MAX_EXAMPLES = 600
MAX_EXAMPLE_CHARS = 4000


def fit_tagger(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_EXAMPLE_CHARS,
) -> Crf:
    """Train a tagger on a bounded sample of labelled rows: `text`, and secret `spans` with `start` and `end`."""
    examples_df = labelled_df.select(valid_utf8_text(), "spans").where(
        F.length("text") <= max_chars
    )
    rows = bounded_sample(examples_df, "text", max_examples).to_pylist()
    return _fit_on_examples(
        [
            (row["text"], [(span["start"], span["end"]) for span in row["spans"] or ()])
            for row in rows
        ]
    )


def bootstrap_tagger(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_EXAMPLE_CHARS,
) -> Crf:
    """Train a tagger on unlabelled texts: label a bounded sample with the regexes and inject synthetic secrets."""
    sample = bounded_sample(
        select_id_and_text(docs).where(F.length("text") <= max_chars),
        "doc_id",
        max_examples,
    )
    texts = islice(cycle([*sample["text"].to_pylist(), ""]), max_examples)
    rng = Random(0)
    return _fit_on_examples(
        [
            inject_synthetic_secrets(
                (text, [(start, end) for start, _, end in _pattern_spans(text)]), rng
            )
            for text in texts
        ]
    )


def scan_secrets(
    docs: DataFrame, tagger: Crf, *, whole_matches: bool = False
) -> DataFrame:
    """Scan each row's full text and return its `doc_id`, the `spans` of its secrets, and the `redacted` text.

    A span has a `kind` from `SECRET_KINDS`, and a `start` and exclusive `end` in code points. Spans are ordered by
    start and then by kind, and spans of different kinds may overlap. Null or empty text has no spans and is returned
    unchanged. Ids may be null or duplicated, other columns are ignored, and empty input gives an empty result.

    With `whole_matches`, the span of an assignment starts at its keyword. Either way only the value is redacted.
    """
    scanned_df = docs.select(
        "doc_id",
        "text",
        _scan_result_column(docs, tagger, whole_matches).alias("findings"),
    )
    return scanned_df.select(
        "doc_id",
        "findings.spans",
        F.coalesce("findings.redacted", "text").alias("redacted"),
    )


def redact_secrets(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Replace every secret that `scan_secrets` finds in `text` with a placeholder, keeping all rows and columns.

    If an `n_chars` column exists, it is recomputed for the modified texts.
    """
    redacted = _scan_result_column(docs, tagger)["redacted"]
    updates = {"text": redacted, "n_chars": F.length(redacted)}
    return docs.withColumns(
        {
            name: F.coalesce(value, name)
            for name, value in updates.items()
            if name in docs.columns
        }
    )


def _scan_result_column(
    docs: DataFrame, tagger: Crf, whole_matches: bool = False
) -> Column:
    prepare(docs.sparkSession)
    return make_text_udf(
        partial(_scan, tagger, whole_matches), f"spans {SPANS_SCHEMA}, redacted string"
    )(valid_utf8_text())


def _scan(tagger: Crf, whole_matches: bool, texts: pa.Array) -> pa.Array:
    """Return each text's spans and its redacted form, which is null if no secrets were found."""
    secret_spans = [[] for _ in range(len(texts))]
    for row, start, end in _tagged_spans(tagger, texts):
        secret_spans[row].append((start, SECRET_KINDS.index(TAGGED_KIND), end))
    reported_spans = secret_spans.copy()
    has_match = pc.match_substring_regex(
        texts, "|".join(pattern for pattern, _ in PATTERNS.values())
    )
    for row in pc.indices_nonzero(has_match).to_pylist():
        text = texts[row].as_py()
        crf_spans = secret_spans[row]
        secret_spans[row] = sorted([*crf_spans, *_pattern_spans(text)])
        reported_spans[row] = (
            sorted([*crf_spans, *_pattern_spans(text, group=0)])
            if whole_matches
            else secret_spans[row]
        )
    starts, kinds, ends = (
        np.array([span for spans in reported_spans for span in spans], np.int64)
        .reshape(-1, 3)
        .T
    )
    offsets = np.cumsum([0, *map(len, reported_spans)])
    redacted = [
        _redact_spans(texts[row].as_py(), spans) if spans else None
        for row, spans in enumerate(secret_spans)
    ]
    return struct_column(
        spans=list_column(
            offsets, kind=pa.array(SECRET_KINDS).take(kinds), start=starts, end=ends
        ),
        redacted=pa.array(redacted, pa.string()),
    )


def _pattern_spans(text: str, group: int = 1) -> Iterator[tuple[int, int, int]]:
    """Yield (start, kind, end) of `group` for each regex's non-overlapping matches that meet its minimum length."""
    for kind, (pattern, min_length) in enumerate(PATTERNS.values()):
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield match.start(group), kind, match.end(group)


def _tagged_spans(tagger: Crf, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
    """Return (row, start, end) for every run of tokens that Viterbi decoding tags as a secret."""
    data, offsets = _to_newline_terminated_bytes(texts)
    tokens = find_tokens(data, offsets)
    tags = viterbi(
        tagger.emissions(token_features(data, offsets, tokens)),
        tagger.transitions,
        tokens.bounds,
    )
    secret_tokens = np.flatnonzero(tags != OUTSIDE)
    is_span_start = (
        (tags[secret_tokens] == BEGIN)
        | (np.diff(secret_tokens, prepend=-2) > 1)
        | np.isin(secret_tokens, tokens.bounds)
    )
    first_tokens = secret_tokens[is_span_start]
    last_tokens = secret_tokens[np.roll(is_span_start, -1)]
    rows = np.searchsorted(tokens.bounds, first_tokens, side="right") - 1
    text_starts, starts, ends = _to_code_point_offsets(
        data,
        np.array(
            [offsets[rows], tokens.starts[first_tokens], tokens.ends[last_tokens]]
        ),
    )
    return zip(
        rows.tolist(), (starts - text_starts).tolist(), (ends - text_starts).tolist()
    )


def _fit_on_examples(examples: list[Example]) -> Crf:
    data, offsets = _to_newline_terminated_bytes(
        pa.array([text for text, _ in examples], pa.string())
    )
    tokens = find_tokens(data, offsets)
    starts, ends = _to_code_point_offsets(data, np.array([tokens.starts, tokens.ends]))
    tags = np.full(len(starts), OUTSIDE)
    for text_start, (_, spans) in zip(_to_code_point_offsets(data, offsets), examples):
        for start, end in sorted(spans, reverse=True):
            span_tags = tags[
                np.searchsorted(
                    ends, text_start + start, side="right"
                ) : np.searchsorted(starts, text_start + end)
            ]
            span_tags[:1], span_tags[1:] = BEGIN, INSIDE
    return fit_crf(
        np.array(list(token_features(data, offsets, tokens)), np.intp), tags, TABLE_SIZE
    )


def _to_newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts into bytes and offsets, appending a newline to each so that no token spans two texts."""
    return flatten_binary_column(
        pc.binary_join_element_wise(texts.fill_null(""), "", "\n")
    )


def _to_code_point_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)


def _redact_spans(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, cursor = [], 0
    for start, _, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
