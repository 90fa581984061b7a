"""Byte-level prediction by partial matching (PPM), with escape method C and full exclusion (Moffat, 1990).

An n-gram is a byte and the `order` bytes before it, packed into one integer in big-endian order. The model is
static, so a byte's code length depends only on its n-gram and a whole batch of texts can be scored with lookups.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gaugehouse.llm.arrays import flatten_binary_column

MAX_ORDER = 6


def byte_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's n-gram and the per-text offsets. Texts are left-padded with 0xFF, which UTF-8 never uses."""
    data, offsets = flatten_binary_column(texts)
    data = data.astype(np.uint32 if order < 4 else np.uint64)
    grams = data.copy()
    for lag in range(1, order + 1):
        grams[lag:] |= data[:-lag] << 8 * lag
    for prefix_length in range(1, order + 1):
        positions = offsets[:-1] + prefix_length - 1
        grams[positions[positions < offsets[1:]]] |= _byte_mask(order + 1) - _byte_mask(
            prefix_length
        )
    return grams, offsets


class ContextLevel(NamedTuple):
    """Contexts of one length and their successor bytes. Each statistics array has a trailing 0 for unknown keys."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    successors: np.ndarray
    # Total count of a context's successors in the next shorter context, where they are excluded after an escape.
    excluded: np.ndarray


class ContextTree:
    """Context statistics for every length up to `order`, built from the counts of the highest-order n-grams.

    N-grams that differ in their second-to-last byte share only the empty context, so they can be partitioned by that
    byte. Given the shared level as `root`, a partition's tree codes its n-grams exactly as the full tree would.
    """

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        order: int,
        root: ContextLevel | None = None,
    ):
        self.levels: list[ContextLevel] = [root] if root else []
        for length in range(len(self.levels), order + 1):
            suffixes, inverse = np.unique(
                grams & _byte_mask(length + 1), return_inverse=True
            )
            suffix_counts = np.bincount(inverse, counts)
            contexts, context_indices = np.unique(suffixes >> 8, return_inverse=True)
            if self.levels:
                lower_order_counts = self.levels[-1].counts[
                    _lookup_indices(
                        self.levels[-1].grams, suffixes & _byte_mask(length)
                    )
                ]
            else:
                lower_order_counts = np.ones(len(suffixes))
            context_stats = (
                np.append(np.bincount(context_indices, weights), 0)
                for weights in (suffix_counts, None, lower_order_counts)
            )
            self.levels.append(
                ContextLevel(
                    suffixes, np.append(suffix_counts, 0), contexts, *context_stats
                )
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        num_excluded = np.zeros(len(grams))
        excluded_weight = np.zeros(len(grams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = grams[pending] & _byte_mask(length + 1)
            count = level.counts[_lookup_indices(level.grams, suffixes)]
            context = _lookup_indices(level.contexts, suffixes >> 8)
            escape = level.successors[context] - num_excluded
            total = level.totals[context] - excluded_weight + escape
            # Escaping costs no bits if the context is unknown or all its successors are already excluded.
            bits[pending] += np.log2(
                np.maximum(total, 1) / np.maximum(np.where(count > 0, count, escape), 1)
            )
            pending = pending[count == 0]
            context = context[count == 0]
            num_excluded = level.successors[context]
            excluded_weight = level.excluded[context]
        bits[pending] += np.log2(256 - num_excluded)
        return bits


def _byte_mask(byte_count: int) -> int:
    return (1 << 8 * byte_count) - 1


def _lookup_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in `sorted_keys`, or -1 if it is missing."""
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)
