"""Cost-balanced sequence packing: build full training sequences with roughly equal compute cost."""

from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import (
    binary_column,
    sizes_to_offsets,
    flatten_binary_column,
    chunk_slices,
    returning_memory,
)
from gaugehouse.llm.frames import sort_deterministically
from gaugehouse.llm.tokens import TOKEN_DTYPE, CachingEncoder, read_vocabulary

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"


class PackingConfig(NamedTuple):
    """Sequence layout and cost model settings."""

    capacity: int = 2048
    end_id: int = 1
    # The length at which attention costs as much as the linear layers: about six times the model's hidden size.
    crossover: float = 6 * 1024
    # Documents are balanced in pools of about this many tokens. Each pool needs less than one sequence of padding.
    pool_tokens: int = 1 << 22

    def cost(self, length):
        """Return the compute cost of a piece that attends only to itself: linear plus quadratic in its length."""
        return length + length * length / self.crossover


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    layout: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each document, append `layout.end_id`, and pack all token ids into sequences without a shuffle.

    Returns one row per piece: `doc_id`, `start` in the document, `length`, `doc_tokens`, `sequence_id`, `offset` in
    the sequence, `cost`, and `ids` as little-endian 32-bit integers. Sequence ids are unique but not consecutive.

    Null or empty text produces only the end token. Ties in document length go to the smaller id. Every row is
    packed, even if its id is null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    if layout.capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    return sort_deterministically(docs).mapInArrow(
        partial(_pack_partition, read_vocabulary(tokenizer_path), layout), PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, layout: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `cost`, attention `boundaries` and padded `ids`."""
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.call_function(
        "rpad",
        ids,
        F.lit(layout.capacity * TOKEN_DTYPE.itemsize),
        F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        "cost",
        F.col("pieces.offset").alias("boundaries"),
        padded.alias("ids"),
    )


def assign_to_sequences(
    lengths: list[int], layout: PackingConfig
) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack documents into the minimum number of sequences, yielding (document, start, length, sequence, offset).

    The longest pending document is assigned to the lowest-cost sequence it fits in. If it fits in none, it fills the
    sequence with the most free space and the remainder is requeued.
    """
    pending = sorted((-length, document, 0) for document, length in enumerate(lengths))
    # Pending lengths never increase, so a sequence moves from `space_heap` (most free space first) to `cost_heap`
    # (lowest cost first) as soon as the current length fits in it.
    space_heap = [
        (-layout.capacity, 0.0, sequence)
        for sequence in range(-(-sum(lengths) // layout.capacity))
    ]
    cost_heap = []
    while pending:
        neg_size, document, start = heappop(pending)
        required_space = -neg_size
        while space_heap and (-space_heap[0][0] >= required_space or not cost_heap):
            neg_size, cost, sequence = heappop(space_heap)
            heappush(cost_heap, (cost, sequence, -neg_size))
        cost, sequence, free_space = heappop(cost_heap)
        length = min(required_space, free_space)
        yield document, start, length, sequence, layout.capacity - free_space
        if length < free_space:
            heappush(
                space_heap, (length - free_space, cost + layout.cost(length), sequence)
            )
        if length < required_space:
            heappush(pending, (length - required_space, document, start + length))


def _pack_partition(
    vocabulary: str, layout: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    next_sequence_id = None
    for pool in _tokenize_into_pools(CachingEncoder(vocabulary), layout, batches):
        if next_sequence_id is None:
            next_sequence_id = pool["row_id"][0].as_py()
        ids, doc_offsets = flatten_binary_column(pool["ids"], TOKEN_DTYPE)
        doc_tokens = np.diff(doc_offsets) + 1
        documents, starts, lengths, sequences, offsets = np.array(
            sorted(assign_to_sequences(doc_tokens.tolist(), layout))
        ).T
        yield pa.record_batch(
            {
                "doc_id": pool["doc_id"].combine_chunks().take(documents),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[documents],
                "sequence_id": next_sequence_id + sequences,
                "offset": offsets,
                "cost": layout.cost(lengths),
                "ids": binary_column(
                    np.insert(ids, doc_offsets[1:], layout.end_id),
                    sizes_to_offsets(lengths),
                ),
            }
        )
        next_sequence_id += sequences.max() + 1


def _tokenize_into_pools(
    encoder: CachingEncoder, layout: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    pool, num_tokens = [], 0
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], layout.pool_tokens // 2)
    ):
        ids = encoder.encode(docs["text"])
        pool.append(docs.select(["doc_id", "row_id"]).append_column("ids", ids))
        num_tokens += ids.total_values_length // TOKEN_DTYPE.itemsize + len(ids)
        if num_tokens >= layout.pool_tokens:
            with returning_memory():
                yield pa.Table.from_batches(pool)
                pool, num_tokens = [], 0
    if pool:
        yield pa.Table.from_batches(pool)
