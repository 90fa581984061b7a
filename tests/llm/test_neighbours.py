import math

import numpy as np
import pytest

from gaugehouse.llm import neighbours, queries
from gaugehouse.llm.frames import read_table
from gaugehouse.llm.multi_index import Codebooks
from gaugehouse.llm.neighbours import (
    build_index,
    nearest_neighbours,
    estimate_probes_for_recall,
    search,
)
from tests.llm.corpus import with_clashing_columns
from tests.support import rows


def make_embeddings_df(spark, embeddings):
    return with_clashing_columns(
        spark.createDataFrame(list(embeddings), "vec_id long, embedding array<double>")
    )


def recall(result_df, matrix: np.ndarray, query_ids, k: int) -> float:
    actual = rows(result_df, "query_id", "vec_id", "score")
    expected_pairs = set()
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        scores[query_id] = -math.inf
        expected_pairs.update(
            (query_id, vec_id)
            for vec_id in np.argsort(-scores, kind="stable")[:k].tolist()
        )
    assert len(actual) == len(expected_pairs)
    assert np.allclose(
        [score for *_, score in actual],
        [matrix[a] @ matrix[b] for a, b, _ in actual],
        1e-12,
        1e-12,
    )
    return len(expected_pairs & {row[:2] for row in actual}) / len(expected_pairs)


def test_traverse_yields_all_cells_ordered_by_summed_distance():
    rng = np.random.default_rng(0)
    first = rng.normal(size=(5, 3))
    second = rng.normal(size=(7, 2))
    query = rng.normal(size=5)
    distances = -np.add.outer(first @ query[:3], second @ query[3:])
    assert (
        list(Codebooks(first, second).traverse(query))
        == np.argsort(distances, axis=None).tolist()
    )


def test_clustered_vectors_with_many_duplicates_need_few_probes(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "GROUP_COMPONENTS", 4000)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40, 16))[rng.integers(0, 40, 6000)] + rng.normal(
        0, 0.2, (6000, 16)
    )
    matrix[::3] = matrix[0]
    embeddings_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    queries_df = embeddings_df.where("vec_id % 5 = 0")
    index = build_index(embeddings_df, max_sample=2000)
    probes = estimate_probes_for_recall(index, queries_df, 10, 0.96)
    assert index.cell_sizes.sum() == 6000 and index.block_counts.max() > 5
    assert probes < np.count_nonzero(index.cell_sizes) / 3
    assert (
        recall(search(index, queries_df, 10, probes), matrix, range(0, 6000, 5), 10)
        > 0.92
    )


def test_search_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    embeddings = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (4, [3.0]),
        (3, [1.0, 1.0, 9.0]),
        (2, [-1.0, 0.0]),
        (None, [5.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*embeddings, *enumerate(invalid_vectors, start=10)]
    )
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id = 1 OR vec_id >= 10")
    )
    assert rows(result_df) == [(1, 1, 3, 3.0), (1, 2, 4, 3.0), (1, 3, 2, -1.0)]


@pytest.mark.parametrize(
    "embeddings, asking",
    [([], "true"), ([(1, [1.0])], "true"), ([(1, [1.0])], "false")],
)
def test_returns_no_rows_without_candidates_or_queries(spark, embeddings, asking):
    embeddings_df = make_embeddings_df(spark, embeddings)
    assert (
        nearest_neighbours(embeddings_df, embeddings_df.where(asking)).collect() == []
    )


def test_embedding_neighbours_meets_recall_target(spark, medium_dir):
    embeddings = rows(
        read_table(spark, medium_dir, "embeddings"), "vec_id", "embedding"
    )
    assert [vec_id for vec_id, _ in embeddings] == list(range(len(embeddings)))
    matrix = np.array([vector for _, vector in embeddings])
    assert (
        recall(
            queries.embedding_neighbours(spark, medium_dir),
            matrix,
            range(0, len(matrix), 20),
            20,
        )
        > 0.9
    )
