"""Exact order statistics from histograms, so cost scales with a group's distinct values rather than its row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.session import materialize

# Number of bits resolved in each radix selection pass.
DIGIT_BITS = 5

# If no part has more rows than this, joining keys directly to their values is cheaper than radix selection.
SMALL_PART_THRESHOLD = 128


def values_at_ranks(
    df: DataFrame, key: Sequence[str], value: str, weight: Column, **ranks: str
) -> DataFrame:
    """Return each key's value count as `total`, and the value at each one-based rank in ascending order.

    Each row represents `weight` equal values. Each rank is a SQL expression over `total`, such as `(total + 1) div 2`.
    """
    window = Window.partitionBy(*key).orderBy(value)
    histogram = df.groupBy(*key, value).agg(F.sum(weight).alias("weight"))
    ranked = histogram.withColumns(
        {
            "reached": F.sum("weight").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "total": F.sum("weight").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    rank_values = [
        F.expr(f"min(IF(reached >= {rank}, {value}, NULL)) AS {name}")
        for name, rank in ranks.items()
    ]
    return ranked.groupBy(*key).agg(F.max("total").alias("total"), *rank_values)


def union_values_at_ranks(
    key_parts: DataFrame, parts: DataFrame, key: Sequence[str], **ranks: str
) -> DataFrame:
    """Like `values_at_ranks` for integers, where each key's values are a union of parts shared with other keys.

    `key_parts` has one row per key and `part`; `parts` has `part`, `value` and `weight`. Radix selection avoids joining
    keys to the values of large parts. Each pass counts every part's values by their next digit and keeps only the digit
    containing the target rank, so a key needs one row per part, rank and pass. Ranks must be between 1 and `total`.
    """
    part_stats = parts.groupBy("part").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.expr("count(*) n")
    )
    min_value, max_value, max_part_rows = part_stats.selectExpr(
        "min(low)", "max(high)", "zeroifnull(max(n))"
    ).first()
    if max_part_rows <= SMALL_PART_THRESHOLD:
        return values_at_ranks(
            key_parts.join(parts, "part"), key, "value", F.col("weight"), **ranks
        )
    digits = range(1 << DIGIT_BITS)
    initial_rank = (
        "CASE name "
        + " ".join(f"WHEN '{name}' THEN {rank}" for name, rank in ranks.items())
        + " END"
    )
    search_state = (
        key_parts.select(*key)
        .distinct()
        .withColumn("name", F.explode(F.lit(list(ranks))))
    )
    search_state = search_state.selectExpr(
        "*", "0L AS prefix", "bigint(NULL) AS total", "bigint(NULL) AS rank"
    )
    for shift in reversed(
        range(0, max((max_value - min_value).bit_length(), 1), DIGIT_BITS)
    ):
        leading_bits = F.shiftright(F.col("value").cast("long") - min_value, shift)
        grouped = parts.withColumn("digit", leading_bits % len(digits)).groupBy(
            "part", F.shiftright(leading_bits, DIGIT_BITS).alias("prefix")
        )
        counts = materialize(
            grouped.agg(
                *(
                    F.expr(f"sum(IF(digit <= {d}, weight, 0)) AS up_to_{d}")
                    for d in digits
                )
            )
        )
        search_state = materialize(
            search_state.join(key_parts, list(key))
            .join(counts, ["part", "prefix"])
            .groupBy(search_state.columns)
            .agg(
                F.expr(
                    f"array({', '.join(f'sum(up_to_{d})' for d in digits)}) AS up_to"
                )
            )
            .withColumn("total", F.expr("coalesce(total, array_max(up_to))"))
            .withColumn(
                "rank",
                F.expr(f"coalesce(rank, greatest(least({initial_rank}, total), 1))"),
            )
            .withColumn("passed", F.expr("filter(up_to, reached -> reached < rank)"))
            .withColumn("prefix", F.expr(f"prefix * {len(digits)} + size(passed)"))
            .withColumn("rank", F.expr("rank - zeroifnull(array_max(passed))"))
            .select(search_state.columns)
        )
    rank_values = [
        F.expr(f"max(IF(name = '{name}', prefix + {min_value}, NULL)) AS {name}")
        for name in ranks
    ]
    return search_state.groupBy(*key).agg(F.max("total").alias("total"), *rank_values)
