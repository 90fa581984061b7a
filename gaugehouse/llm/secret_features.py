"""Batch tokenization and feature extraction for the secret tagger."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gaugehouse.llm.arrays import segment_sums

TABLE_BITS = 18
TABLE_SIZE = 1 << TABLE_BITS

# Byte classes inside tokens, and the relevant classes in the gaps between tokens. Each class maps to one bit.
TOKEN_BYTE_CLASSES = {
    "digit": string.digits.encode(),
    "lower hex": b"abcdef",
    "lower": string.ascii_lowercase[6:].encode(),
    "upper hex": b"ABCDEF",
    "upper": string.ascii_uppercase[6:].encode(),
    "beyond ASCII": bytes(range(128, 256)),
}
GAP_BYTE_CLASSES = {
    "equals": b"=",
    "colon": b":",
    "quote": b"\"'`",
    "space": string.whitespace.encode(),
    "joiner": b"-_",
    "base64": b"+/",
    "dot": b".",
    "at": b"@",
}
DIGIT, ASSIGNMENT = 0b1, 0b11

# Bin edges for token lengths and for the fraction of a document's tokens that have a given property.
LENGTH_BIN_EDGES = (2, 3, 4, 6, 8, 10, 13, 16, 17, 20, 24, 32, 41, 64)
RATIO_BIN_EDGES = (0.02, 0.1, 0.3)


class Tokens(NamedTuple):
    """Maximal alphanumeric runs: their byte ranges in the batch, and per-text offsets into the token arrays."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_tokens(data: np.ndarray, text_offsets: np.ndarray) -> Tokens:
    """Tokenize a buffer of concatenated, newline-terminated texts."""
    is_token_byte = _classify_bytes(data, TOKEN_BYTE_CLASSES) > 0
    boundaries = np.flatnonzero(np.diff(is_token_byte, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Tokens(starts, ends, np.searchsorted(starts, text_offsets))


def token_features(
    data: np.ndarray, text_offsets: np.ndarray, tokens: Tokens
) -> Iterator[np.ndarray]:
    """Yield every token's hashed weight-table index, one array per template. Features never cross text boundaries."""
    for template_id, values in enumerate(
        _evaluate_feature_templates(data, text_offsets, tokens), start=1
    ):
        salted = values.astype(np.uint32, copy=False) + np.uint32(
            template_id * 0x7F4A7C15 % 2**32
        )
        yield salted * np.uint32(0x9E3779B1) >> 32 - TABLE_BITS


def _evaluate_feature_templates(
    data: np.ndarray, text_offsets: np.ndarray, tokens: Tokens
) -> Iterator[np.ndarray]:
    starts, ends, token_offsets = tokens
    lengths = ends - starts
    token_counts = np.diff(token_offsets)
    first_tokens = token_offsets[:-1][token_counts > 0]
    last_tokens = token_offsets[1:][token_counts > 0] - 1

    def lag(values: np.ndarray) -> np.ndarray:
        values = np.roll(values, 1)
        values[first_tokens] = 0
        return values

    def lead(values: np.ndarray) -> np.ndarray:
        values = np.roll(values, -1)
        values[last_tokens] = 0
        return values

    # Shape features: character classes, length, and number of transitions between digits, lower case and upper case.
    classes = np.bitwise_or.reduceat(
        _classify_bytes(data, TOKEN_BYTE_CLASSES), starts
    ).astype(np.uint32)
    length_bins = np.digitize(
        np.arange(LENGTH_BIN_EDGES[-1] + 1), LENGTH_BIN_EDGES
    ).astype(np.uint32)
    shape = classes << 4 | length_bins.take(lengths, mode="clip")
    transitions = np.cumsum((data[1:] ^ data[:-1]) >= 32, dtype=np.int32)
    yield shape
    yield classes << 4 | length_bins.take(
        transitions[ends - 1] - transitions[starts], mode="clip"
    )

    # Context features: the punctuation before and after each token.
    gap_starts = np.roll(starts, 1)
    gap_starts[first_tokens] = text_offsets[:-1][token_counts > 0]
    gap = np.bitwise_or.reduceat(
        _classify_bytes(data, GAP_BYTE_CLASSES),
        np.column_stack([gap_starts, starts]).ravel(),
    )[::2]
    gap = gap.astype(np.uint32)
    shape_with_gap = shape << 8 | gap
    yield gap << 8 | lead(gap)
    yield shape_with_gap
    yield lag(shape) << 8 | gap
    yield lead(shape_with_gap)

    # Lexical features: the first four bytes of each token, case-insensitive.
    padded = np.concatenate([data | 0x20, np.zeros(3, np.uint8)])
    masks = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
    prefix = np.ndarray(len(data), "<u4", padded, strides=1)[starts] & masks.take(
        lengths, mode="clip"
    )
    left_context = lag(prefix) * np.uint32(257) + gap
    yield prefix
    yield prefix * np.uint32(257) + lead(gap)
    yield left_context
    yield lag(left_context) * np.uint32(257) + gap
    yield lead(prefix)

    # Document features: the fraction of tokens that follow an assignment operator, and that contain a digit.
    assignment_bin, digit_bin = (
        np.digitize(
            segment_sums(flags > 0, token_offsets) / np.maximum(token_counts, 1),
            RATIO_BIN_EDGES,
        )
        for flags in (gap & ASSIGNMENT, classes & DIGIT)
    )
    yield classes << 4 | np.repeat(
        (assignment_bin << 2 | digit_bin).astype(np.uint32), token_counts
    )


def _classify_bytes(data: np.ndarray, byte_classes: dict[str, bytes]) -> np.ndarray:
    table = bytearray(256)
    for bit, members in enumerate(byte_classes.values()):
        for byte in members:
            table[byte] = 1 << bit
    return np.frombuffer(data.tobytes().translate(table), np.uint8)
