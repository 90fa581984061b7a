"""Benchmark decontamination: find training documents that contain passages from test items."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.llm.frames import (
    select_id_and_text,
    keeps_only_its_result,
    store,
    exclude_documents,
)
from gaugehouse.llm.phrase_index import (
    build_index,
    document_lengths,
    find_phrases,
    extract_terms,
)

WINDOW_WORDS = 10


@keeps_only_its_result
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Measure each document's overlap with sliding windows over the benchmark items (`item_id`, `text`).

    A window is `window` consecutive terms of an item, or the whole item if it is shorter. `slop` also allows
    approximate matches, as in `find_phrases`. Returns one row per input row: `doc_id`, `n_words`, `n_hit` (the number
    of words covered by any match), and the matching `item_ids` as sorted strings.

    Null and empty texts have no words in either input. Duplicate items count once; an item with a null id contributes
    to `n_hit` but not to `item_ids`. Rows sharing a `doc_id` are treated as one document, with words merged by
    position, and all get the same result. Rows with a null id are not searched and get zero counts. Other columns
    are ignored. An empty benchmark produces no matches, and empty `docs` produce an empty result.
    """
    index = build_index(docs)
    windows, phrases = _benchmark_windows(benchmark, window)
    matches = find_phrases(index, phrases, slop)

    phrase_items = store(windows.join(phrases, "terms").select("phrase_id", "item_id"))
    matched_items = store(matches.select("doc_id", "phrase_id").distinct()).join(
        phrase_items, "phrase_id"
    )
    item_ids = matched_items.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )

    doc_stats = (
        document_lengths(index)
        .join(_count_covered_words(matches), "doc_id", "left")
        .join(item_ids, "doc_id", "left")
    )
    return (
        select_id_and_text(docs)
        .join(doc_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "zeroifnull(n_words) AS n_words",
            "least(zeroifnull(n_hit), zeroifnull(n_words)) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents in which `find_contamination` matches any word, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, window, slop).where("n_hit > 0")
    )


def _benchmark_windows(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return all item windows as (`item_id`, `terms`) and the distinct windows as (`phrase_id`, `terms`)."""
    if window < 1:
        raise ValueError("A window holds at least one word.")
    items = benchmark.select(
        F.col("item_id").cast("string"),
        extract_terms(F.col("text").cast("string")).alias("terms"),
    )
    starts = F.expr(f"explode(sequence(1, greatest(size(terms) - {window} + 1, 1)))")
    windows = items.where("size(terms) > 0").withColumn("start", starts)
    windows = windows.select(
        "item_id", F.slice("terms", F.col("start"), window).alias("terms")
    )
    return windows, store(
        windows.select("terms")
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )


def _count_covered_words(matches: DataFrame) -> DataFrame:
    """Count the words in the union of each document's matched spans."""
    spans = matches.groupBy("doc_id", "start").agg(
        F.expr("max(start + length + spread) AS stop")
    )
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = F.col("stop") - F.greatest(
        "start", F.max("stop").over(preceding_window), F.lit(0)
    )
    return (
        spans.withColumn("fresh", new_words)
        .where("fresh > 0")
        .groupBy("doc_id")
        .agg(F.sum("fresh").alias("n_hit"))
    )
