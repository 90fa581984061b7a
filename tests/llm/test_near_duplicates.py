import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from gaugehouse.llm import candidate_links, tally
from gaugehouse.llm.near_duplicates import cluster_near_duplicates
from gaugehouse.llm.weighted_minhash import WeightedMinHashSampler
from tests.llm.corpus import documents, random_text, words
from tests.support import rows


def brute_force_clusters(texts: list[str]) -> list[tuple[int, int]]:
    tokenized = [text.lower().split() for text in texts]
    shingle_counts = [
        Counter(tuple(doc[i : i + 5]) for i in range(max(len(doc) - 4, 1)))
        for doc in tokenized
    ]
    doc_freq = Counter(shingle for doc in shingle_counts for shingle in doc)
    weights = [
        {s: n * (1 - math.log(doc_freq[s], len(texts)) / 2) for s, n in doc.items()}
        for doc in shingle_counts
    ]
    totals, cluster_ids = [sum(doc.values()) for doc in weights], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        overlap = sum(
            min(weights[a][s], weights[b][s])
            for s in weights[a].keys() & weights[b].keys()
        )
        if overlap >= 0.8 * (totals[a] + totals[b] - overlap):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


def apply_random_edits(rng: Random, original: list[str], num_edits: int) -> list[str]:
    replacements = {
        pos: f"edit{rng.random()}"
        for pos in rng.sample(range(len(original)), num_edits)
    }
    return [replacements.get(pos, word) for pos, word in enumerate(original)]


@pytest.mark.parametrize("size", [3, 3000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedMinHashSampler(bands=200, samples_per_band=5)
    keys, (left, right) = rng.integers(0, 2**64, size, np.uint64), rng.uniform(
        0.1, 5, (2, size)
    )
    collision_rate = np.mean(
        sampler.sample(keys, left) == sampler.sample(keys[:0:-1], right[:0:-1])
    )
    right[0] = 0
    assert collision_rate == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.05
    )


def test_near_threshold_clusters_match_brute_force_with_small_blocks(
    spark, monkeypatch, setting
):
    setting(tally.BUCKET_BYTES_SETTING, 40_000)
    monkeypatch.setattr(candidate_links, "BLOCK_SHINGLES", 1500)
    rng = Random(3)
    texts = [random_text(n, 30) for n in range(30)]
    for size in (2, 2, 3, 10, 40, 120):
        variants = [words(rng, 150)]
        while len(variants) < size:
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randrange(6))
            )
        texts += map(" ".join, variants)
    texts += ["ka lo " * repeats for repeats in (20, 22, 40)]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 50 < len({cluster_id for _, cluster_id in expected}) < 150
    assert (
        rows(
            cluster_near_duplicates(documents(spark, list(enumerate(texts)))),
            "doc_id",
            "class_id",
        )
        == expected
    )


def test_comparison_rows_scale_linearly_with_cluster_size(spark, monkeypatch):
    monkeypatch.setattr(candidate_links, "BLOCK_SHINGLES", 20_000)
    original_meet = candidate_links._meet
    group_sizes = []

    def record_group_sizes(candidates_df, *args):
        group_sizes.extend(
            count for _, count in candidates_df.groupBy("meeting").count().collect()
        )
        return original_meet(candidates_df, *args)

    monkeypatch.setattr(candidate_links, "_meet", record_group_sizes)
    rng = Random(0)
    original = words(rng, 200)
    texts = [" ".join(apply_random_edits(rng, original, n % 3)) for n in range(1, 3001)]
    assert set(
        rows(
            cluster_near_duplicates(documents(spark, list(enumerate(texts)))),
            "class_id",
        )
    ) == {(0,)}
    assert max(group_sizes) < 100 and sum(group_sizes) < 2 * len(texts)


def test_clustering_handles_edge_cases_and_compares_full_text(spark):
    prefix = random_text(1, 40_000)
    suffix = random_text(2, 40_000)
    docs = [
        (1, None),
        (2, ""),
        (3, "Few words"),
        (4, "few\nWORDS"),
        (4, "few\nWORDS"),
        (5, "few"),
        (None, "few"),
    ]
    docs += [
        (6, f"{prefix} {suffix}"),
        (7, f"{prefix} {random_text(3, 40_000)}"),
        (8, f"{prefix} inserted {suffix}"),
    ]
    assert rows(cluster_near_duplicates(documents(spark, docs))) == [
        (1, 1, False),
        (2, 1, True),
        (3, 3, False),
        (4, 3, True),
        (4, 3, True),
        (5, 5, False),
        (6, 6, False),
        (7, 7, False),
        (8, 6, True),
        (None, None, False),
    ]
