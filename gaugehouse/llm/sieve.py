"""A single-hash Bloom filter for prefiltering a large table, built only from DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 64
MAX_BITMAP_BYTES = 32 << 20
WORDS_PER_ROW = 32


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose `key` is in `keys_df`, plus some false positives, without shuffling `df`.

    The key must have the same type on both sides. The false positive rate is about 1 / `BITS_PER_KEY`. The broadcast
    bitmap is capped at `MAX_BITMAP_BYTES`, so the rate rises beyond 4M keys: to 10% at 28M and 50% at 186M.
    """
    distinct_keys_df = keys_df.select(key).distinct()
    num_bits = min(
        max(distinct_keys_df.count(), 1) * BITS_PER_KEY, 8 * MAX_BITMAP_BYTES
    )
    bit_index = F.expr(f"pmod(xxhash64({key}), {num_bits}) AS bitmap_place")
    row_expr = f"bitmap_place div {64 * WORDS_PER_ROW}"
    word_expr = f"int(bitmap_place div 64 % {WORDS_PER_ROW})"
    mask_expr = "shiftleft(1L, int(bitmap_place % 64))"

    set_bits_df = distinct_keys_df.select(bit_index).selectExpr(
        f"{row_expr} AS bitmap_row", f"{word_expr} AS word", f"{mask_expr} AS mask"
    )
    words = F.array(
        *(F.expr(f"bit_or(IF(word = {n}, mask, 0L))") for n in range(WORDS_PER_ROW))
    )
    bitmap_df = set_bits_df.groupBy("bitmap_row").agg(words.alias("bitmap_words"))
    is_bit_set = F.expr(
        f"bitmap_row = {row_expr} AND (bitmap_words[{word_expr}] & {mask_expr}) <> 0"
    )
    return (
        df.select("*", bit_index)
        .join(F.broadcast(bitmap_df), is_bit_set, "left_semi")
        .drop("bitmap_place")
    )
