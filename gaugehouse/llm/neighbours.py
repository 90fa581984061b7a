"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Input tables have the columns `vec_id` and `embedding`. A row is dropped if its id is null, or its vector is null,
empty, all zeros or has a null or non-finite component. Shorter vectors are zero-padded. Rows with duplicate ids are
indexed separately, but queries are deduplicated by id, keeping the maximum vector. Other columns are ignored.
"""

from collections.abc import Iterator
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import sizes_to_offsets, parent_indices, ranges, run_offsets
from gaugehouse.llm.frames import bounded_sample, store
from gaugehouse.llm.multi_index import Codebooks
from gaugehouse.session import configure

ENTRIES_PER_CELL = 32
MAX_CENTROIDS = 1024
MAX_SAMPLE_COMPONENTS = 4 << 20
# A task reranks one block of entries against one lane (salt bucket) of queries. Each has about this many components.
GROUP_COMPONENTS = 2 << 20
QUERY_BATCH_SIZE = 256

SCORED_SCHEMA = "query_id long, vec_id long, score double, cell long"
NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


class VectorIndex(NamedTuple):
    """Vectors with their assigned `cell`. Consecutive cells are packed into blocks, and large cells span several."""

    codebooks: Codebooks
    entries: DataFrame
    cell_sizes: np.ndarray
    first_blocks: np.ndarray
    block_counts: np.ndarray


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96
) -> DataFrame:
    """Index `vectors`, tune the probe count for the target `recall`, and search. Empty input returns no rows."""
    if _filter_valid_vectors(vectors).isEmpty():
        return vectors.sparkSession.createDataFrame([], NEIGHBOURS_SCHEMA)
    index = build_index(vectors)
    return search(
        index, queries, k, estimate_probes_for_recall(index, queries, k, recall)
    )


def build_index(vectors: DataFrame, max_sample: int = 32_768) -> VectorIndex:
    """Fit the codebooks on at most `max_sample` vectors, and materialize all vectors with their assigned cells.

    Requires at least one valid vector.
    """
    vectors = _filter_valid_vectors(vectors)
    num_vectors, dimensions = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not num_vectors:
        raise ValueError("There is no vector to index.")
    sample_size = min(max_sample, MAX_SAMPLE_COMPONENTS // dimensions + 1)
    sample = _to_matrix(
        bounded_sample(vectors, "vec_id", sample_size)["vector"], max(dimensions, 2)
    )
    codebooks = Codebooks.fit(
        sample, min(isqrt(num_vectors // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
    )

    @F.arrow_udf("long")
    def assign_cell(column: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(_to_matrix(column, codebooks.dimensions)))

    entries = store(vectors.withColumn("cell", assign_cell("vector")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    block_rows = min(GROUP_COMPONENTS // dimensions, num_vectors // parallelism) + 1
    first_blocks = sizes_to_offsets(sizes)[:-1] // block_rows
    block_counts = np.maximum(sizes // block_rows, 1)
    return VectorIndex(codebooks, entries, sizes, first_blocks, block_counts)


def estimate_probes_for_recall(
    index: VectorIndex, queries: DataFrame, k: int, recall: float, max_sample: int = 256
) -> int:
    """Estimate how many cells to probe to reach `recall`, using brute-force ground truth for a query sample."""
    sample = bounded_sample(_deduplicate_queries(queries), "vec_id", max_sample)
    query_ids = sample["vec_id"].to_numpy()
    matrix = _to_matrix(sample["vector"], index.codebooks.dimensions)
    scored = index.entries.mapInArrow(
        partial(_brute_force, query_ids, matrix, k), SCORED_SCHEMA
    )
    ground_truth = _top_k_per_query(scored, k).toArrow()
    depths = [np.zeros(0, np.int64)]
    for query_id, query in zip(query_ids, matrix):
        cells = ground_truth["cell"].to_numpy()[
            ground_truth["query_id"].to_numpy() == query_id
        ]
        remaining_cells, depth_by_cell = set(cells.tolist()), {}
        probe_order = enumerate(
            _non_empty_cells(index.codebooks, index.cell_sizes, query), start=1
        )
        while remaining_cells:
            depth, cell = next(probe_order)
            depth_by_cell[cell] = depth
            remaining_cells.discard(cell)
        depths.append([depth_by_cell[cell] for cell in cells.tolist()])
    depths = np.concatenate(depths)
    return int(np.quantile(depths, recall, method="higher")) if len(depths) else 1


def search(index: VectorIndex, queries: DataFrame, k: int, probes: int) -> DataFrame:
    """Return each query's top `k` entries from its `probes` nearest non-empty cells, excluding its own id.

    The columns are `query_id`, `rank` (1-based), `vec_id` and `score`, the double-precision inner product of the
    original vectors. Ties go to the smaller id. Additional cells are probed while a query has too few candidates.
    """
    codebooks, entries, cell_sizes, first_blocks, block_counts = index

    @F.arrow_udf("long")
    def assign_block(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(
            first_blocks[cells.to_numpy()]
            + hashes.to_numpy() % block_counts[cells.to_numpy()]
        )

    def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = cell_sizes.tolist()
        for batch in batches:
            for start in range(0, len(batch), QUERY_BATCH_SIZE):
                query_batch = batch.slice(start, QUERY_BATCH_SIZE)
                matrix = _to_matrix(query_batch["vector"], codebooks.dimensions)
                probe_cells = [
                    _select_probe_cells(codebooks, sizes, query, k, probes)
                    for query in matrix
                ]
                yield _group_probes_by_block(
                    query_batch, probe_cells, first_blocks, block_counts
                )

    def rerank(block_queries: pa.Table, block: pa.Table) -> pa.Table:
        return _rerank(block_queries, block, codebooks.dimensions, k)

    spark = entries.sparkSession
    unique_queries = _deduplicate_queries(queries).repartition(
        spark.sparkContext.defaultParallelism
    )
    probe_plan = store(
        unique_queries.mapInArrow(
            plan_probes,
            "vec_id long, vector array<double>, block long, cells array<long>",
        )
    )
    block_load = F.sum(F.size("cells") + codebooks.dimensions)
    lane_counts = store(
        probe_plan.groupBy("block").agg(
            F.ceil(block_load / GROUP_COMPONENTS).alias("lanes")
        )
    )
    salted_queries = (
        probe_plan.join(lane_counts, "block")
        .withColumn("lane", F.expr("pmod(xxhash64(vec_id), lanes)"))
        .drop("lanes")
    )
    blocks = entries.withColumn(
        "block", assign_block("cell", F.xxhash64("vec_id"))
    ).join(lane_counts, "block")
    blocks = blocks.withColumn("lane", F.expr("explode(sequence(0L, lanes - 1))")).drop(
        "lanes"
    )
    scored = (
        salted_queries.groupBy("block", "lane")
        .cogroup(blocks.groupBy("block", "lane"))
        .applyInArrow(rerank, SCORED_SCHEMA)
    )
    return _top_k_per_query(scored, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    configure(vectors.sparkSession)
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return typed.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as zero-padded rows. Components beyond `dimensions` would only multiply zeros, so are dropped."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ascontiguousarray(matrix[:, :dimensions])


def _non_empty_cells(
    codebooks: Codebooks, cell_sizes, query: np.ndarray
) -> Iterator[int]:
    return filter(cell_sizes.__getitem__, codebooks.traverse(query))


def _select_probe_cells(
    codebooks: Codebooks, cell_sizes: list[int], query: np.ndarray, k: int, probes: int
) -> list[int]:
    cells, num_candidates = [], 0
    for cell in _non_empty_cells(codebooks, cell_sizes, query):
        cells.append(cell)
        num_candidates += cell_sizes[cell]
        if len(cells) >= probes and num_candidates > k:
            break
    return cells


def _group_probes_by_block(
    queries: pa.RecordBatch,
    probe_cells: list[list[int]],
    first_blocks: np.ndarray,
    block_counts: np.ndarray,
) -> pa.RecordBatch:
    """Return one row per query and block, listing the cells to probe in that block."""
    cells = np.concatenate(probe_cells)
    rows = parent_indices(sizes_to_offsets(list(map(len, probe_cells))))
    counts = block_counts[cells]
    cells, rows, blocks = (
        np.repeat(cells, counts),
        np.repeat(rows, counts),
        ranges(first_blocks[cells], counts),
    )
    group_keys = rows * (blocks.max() + 1) + blocks
    order = np.argsort(group_keys)
    offsets = run_offsets(group_keys[order])
    first_indices = order[offsets[:-1]]
    cell_lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), cells[order])
    return (
        queries.take(rows[first_indices])
        .append_column("block", pa.array(blocks[first_indices]))
        .append_column("cells", cell_lists)
    )


def _rerank(queries: pa.Table, block: pa.Table, dimensions: int, k: int) -> pa.Table:
    block = block.sort_by("cell")
    ids = block["vec_id"].to_numpy()
    cells = block["cell"].to_numpy()
    matrix = _to_matrix(block["vector"], dimensions)
    query_ids = queries["vec_id"].to_numpy()
    results = []
    for query_id, query, probe_cells in zip(
        query_ids, _to_matrix(queries["vector"], dimensions), queries["cells"]
    ):
        starts, ends = (
            np.searchsorted(cells, probe_cells.values.to_numpy(), side)
            for side in ("left", "right")
        )
        rows = ranges(starts, ends - starts)
        results.append(
            _top_k_candidates(
                query_id,
                ids[rows],
                _inner_products(matrix[rows], query),
                cells[rows],
                k,
            )
        )
    return _build_scored_table(query_ids, results)


def _brute_force(
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for entries in batches:
        ids, cells = entries["vec_id"].to_numpy(), entries["cell"].to_numpy()
        matrix = _to_matrix(entries["vector"], queries.shape[1])
        results = [
            _top_k_candidates(query_id, ids, _inner_products(matrix, query), cells, k)
            for query_id, query in zip(query_ids, queries)
        ]
        yield from _build_scored_table(query_ids, results).to_batches()


def _inner_products(matrix: np.ndarray, query: np.ndarray) -> np.ndarray:
    # Unlike matmul, einsum rounds the same way in every row, so identical vectors get identical scores.
    return np.einsum("ij,j->i", matrix, query)


def _top_k_candidates(
    query_id: int, ids: np.ndarray, scores: np.ndarray, cells: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    rows = np.flatnonzero(ids != query_id)
    if len(rows) > k:
        rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
    rows = rows[np.lexsort((ids[rows], -scores[rows]))[:k]]
    return ids[rows], scores[rows], cells[rows]


def _build_scored_table(
    query_ids: np.ndarray, found: list[tuple[np.ndarray, ...]]
) -> pa.Table:
    empty_result = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
    ids, scores, cells = map(np.concatenate, zip(empty_result, *found))
    repeated_query_ids = query_ids[
        parent_indices(sizes_to_offsets([len(top_k[0]) for top_k in found]))
    ]
    return pa.table(
        {"query_id": repeated_query_ids, "vec_id": ids, "score": scores, "cell": cells}
    )


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored.withColumn("rank", rank).where(F.col("rank") <= k)
