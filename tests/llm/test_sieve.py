import pytest

from gaugehouse.llm import sieve
from gaugehouse.llm.sieve import bloom_prefilter
from tests.support import rows


@pytest.mark.parametrize(
    "max_bytes, most_others", [(1 << 20, 0.02), (1250, 0.11), (1, 1)]
)
def test_no_false_negatives_at_any_bitmap_size(
    spark, monkeypatch, max_bytes, most_others
):
    monkeypatch.setattr(sieve, "MAX_BITMAP_BYTES", max_bytes)
    input_df = spark.range(-50_000, 50_000)
    expected_keys = set(range(-50_000, 50_000, 100))
    matched_keys = [
        key
        for [key] in rows(
            bloom_prefilter(input_df, spark.range(-50_000, 50_000, 100), "id")
        )
    ]
    assert len(matched_keys) == len(set(matched_keys)) and expected_keys <= set(
        matched_keys
    )
    assert len(matched_keys) - len(expected_keys) <= most_others * 99_000


def test_empty_keys_match_no_rows_and_duplicate_keys_do_not_fan_out(spark):
    assert bloom_prefilter(spark.range(100), spark.range(0), "id").isEmpty()
    assert rows(
        bloom_prefilter(spark.range(7, 8), spark.range(5).selectExpr("7L AS id"), "id")
    ) == [(7,)]
