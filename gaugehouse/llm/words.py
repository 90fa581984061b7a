"""Word splitting and Rabin-Karp hashing of word sequences."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gaugehouse.llm.arrays import sizes_to_offsets

# The bases are odd, so they are invertible modulo 2**64. Each defines a separate polynomial hash.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the words with per-text offsets. Null text has no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def rabin_karp(
    words: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Compute a 64-bit hash of every span `words[start:end]` for each base, at a cost independent of span length."""
    dict_array = words.dictionary_encode()
    distinct_words = dict_array.dictionary.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
        dict_array.indices.to_numpy()
    ]
    span_hashes = []
    for base in HASH_BASES:
        prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(word_hashes * _powers(base, len(word_hashes)), out=prefix_sums[1:])
        inverse_powers = _powers(pow(base, -1, 1 << 64), len(prefix_sums))
        span_hashes.append(
            mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
        )
    return span_hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
