"""Substring deduplication: remove passages that also occur in a document with a smaller id."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import (
    sizes_to_offsets,
    list_column,
    chunk_slices,
    ranges,
    run_offsets,
)
from gaugehouse.llm.frames import select_id_and_text, keeps_only_its_result
from gaugehouse.llm.tally import (
    LOWEST_DOC_ID,
    Fingerprints,
    SharedOccurrences,
    aggregate_fingerprints,
)
from gaugehouse.llm.words import rabin_karp, split_words

WINDOW_WORDS = 50

INTERVALS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the words covered by any window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. A window is `window` consecutive words of
    the input. Returns one row per input row:

    - `doc_id`, `n_words` and `n_removed`.
    - `removed`: the maximal intervals of removed words, 0-based and end-exclusive.
    - `kept_text`: the remaining words, joined by single spaces.

    Null or empty text has no words. Passages repeated only within one document are kept. Rows with the same id are
    not deduplicated against each other, and rows with a null id are not deduplicated against any row, in either
    direction. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window holds at least one word.")
    texts = select_id_and_text(docs)
    # The intervals grow with the corpus, so use a shuffle hash join instead of a broadcast.
    intervals = _removal_intervals(texts, window).hint("shuffle_hash")
    joined = texts.withColumn("text_hash", F.xxhash64("text")).join(
        intervals, ["doc_id", "text_hash"], "left"
    )
    return joined.selectExpr(
        "doc_id", "text", "coalesce(removed, array()) AS removed"
    ).mapInArrow(
        _remove_intervals,
        f"doc_id long, n_words long, n_removed long, removed {INTERVALS_SCHEMA}, kept_text string",
    )


@keeps_only_its_result
def _removal_intervals(texts: DataFrame, window: int) -> DataFrame:
    schema = f"doc_id long, text_hash long, removed {INTERVALS_SCHEMA}"
    hash_fn = partial(_hash_windows, window)
    merge_fn = partial(_merge_windows, window)
    return aggregate_fingerprints(
        texts, hash_fn, LOWEST_DOC_ID, merge_fn, schema
    ).distinct()


def _hash_windows(window: int, texts: pa.Array) -> Fingerprints:
    words, offsets = split_words(texts)
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    starts = ranges(offsets[:-1], counts)
    return Fingerprints(
        *rabin_karp(words, starts, starts + window), sizes_to_offsets(counts)
    )


def _merge_windows(window: int, repeats: SharedOccurrences) -> pa.Table:
    """Merge overlapping or adjacent duplicate windows into intervals."""
    is_boundary = np.ones(len(repeats.positions) + 1, bool)
    is_boundary[1:-1] = (np.diff(repeats.documents) > 0) | (
        np.diff(repeats.positions) > window
    )
    is_start = is_boundary[:-1]
    is_end = is_boundary[1:]
    offsets = run_offsets(repeats.documents[is_start])
    documents = repeats.documents[is_start][offsets[:-1]]
    return pa.table(
        {
            "doc_id": repeats.doc_ids[documents],
            "text_hash": repeats.text_hashes[documents],
            "removed": list_column(
                offsets,
                start=repeats.positions[is_start],
                end=repeats.positions[is_end] + window,
            ),
        }
    )


def _remove_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
    ):
        words, offsets = split_words(docs["text"])
        starts, ends = (
            field.to_numpy() for field in docs["removed"].flatten().flatten()
        )
        doc_starts = np.repeat(offsets[:-1], docs["removed"].value_lengths().to_numpy())
        keep_mask = np.ones(len(words), bool)
        keep_mask[ranges(doc_starts + starts, ends - starts)] = False
        kept_offsets = sizes_to_offsets(keep_mask)[offsets]
        kept_words = pa.ListArray.from_arrays(
            pa.array(kept_offsets, pa.int32()), words.filter(keep_mask)
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - kept_offsets),
                "removed": docs["removed"],
                "kept_text": pc.binary_join(kept_words, " "),
            }
        )
