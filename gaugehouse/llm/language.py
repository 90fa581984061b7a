"""Language identification: assign each text the language whose context tree encodes it in the fewest bits."""

from collections.abc import Iterator, Sequence
from contextvars import copy_context
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import (
    chunk_slices,
    struct_column,
    segment_sums,
    make_text_udf,
)
from gaugehouse.llm.frames import keeps_only_its_result, prepare, store
from gaugehouse.llm.ppm import MAX_ORDER, ContextTree, byte_grams
from gaugehouse.session import temporary_results

UNDETERMINED = "und"
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


class Branch(NamedTuple):
    """A model shard: the `size` n-grams of a language whose last context byte is in [`first`, `end`)."""

    lang: str
    first: int
    end: int
    size: int


class LanguageModel(NamedTuple):
    """One context tree per language, sorted by language name.

    If the model is too large to load at once, the trees contain only the empty context. All n-grams are then stored
    in the `counts` DataFrame, and each entry of `passes` lists the branches that are loaded together.
    """

    order: int
    trees: dict[str, ContextTree]
    counts: DataFrame | None = None
    passes: Sequence[Sequence[Branch]] = ()


def fit_language_model(
    labelled_df: DataFrame, order: int = 3, max_grams: int = 2_000_000
) -> LanguageModel:
    """Fit a model by counting contexts of up to `order` bytes over the full `text`, per `lang`.

    Counts are never pruned. A model with more than `max_grams` n-grams stays in shared storage, and texts are scored
    in multiple passes. Each pass loads at most `max_grams` n-grams, unless a single language and preceding byte
    account for more. Rows with a null language or no text are ignored, duplicate rows count each time, and empty
    input produces a model with no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}.")
    spark = prepare(labelled_df.sparkSession)
    examples = labelled_df.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).dropna()
    partial_counts = examples.mapInArrow(
        partial(_count_grams, order), "lang string, gram long, count long"
    )
    outer_context = copy_context()
    with temporary_results(spark):
        counts = store(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        if order == 0 or counts.count() <= max_grams:
            return LanguageModel(order, _build_context_trees(counts, order))
        counts = counts.withColumn("previous", F.expr("shiftright(gram, 8) & 255"))
        counts = outer_context.run(store, counts.orderBy("lang", "previous"))
    unigram_counts = counts.groupBy("lang", F.expr("gram & 255").alias("gram")).agg(
        F.sum("count").alias("count")
    )
    return LanguageModel(
        order,
        _build_context_trees(unigram_counts, 0),
        counts,
        _plan_passes(counts, max_grams),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `bits_per_byte` for each row, based only on its full text.

    The score is the language's posterior probability under a uniform prior. Ties are broken by language name. If
    the text is null or has no letters, or the model has no languages, the prediction is `und` with score 0 and null
    `bits_per_byte`. Ids may be null or duplicated, other columns are ignored, and empty input gives an empty result.
    """
    if model.passes:
        predictions = _predict_in_passes(docs, model).hint("shuffle_hash")
        doc_digests = docs.select("doc_id", _text_digest(docs["text"]).alias("digest"))
        return doc_digests.join(predictions, "digest", "left").select(
            "doc_id", "prediction.*"
        )
    return docs.select(
        "doc_id", _prediction_column(docs, model).alias("prediction")
    ).select("doc_id", "prediction.*")


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep rows with a confident language prediction, preserving all columns.

    A row is dropped if it is `und`, if no language reaches `min_score`, or if the best language needs more than
    `max_bits_per_byte`, which defaults to the uncompressed size. A model with no languages cannot score texts, so in
    that case only rows without letters are dropped.
    """
    if not model.trees:
        return docs.where(F.col("text").rlike(r"\p{L}"))

    def is_confident(prediction: Column) -> Column:
        return (prediction["score"] >= min_score) & (
            prediction["bits_per_byte"] <= max_bits_per_byte
        )

    if model.passes:
        confident = _predict_in_passes(docs, model).where(
            is_confident(F.col("prediction"))
        )
        return docs.join(
            confident.hint("shuffle_hash"),
            _text_digest(docs["text"]) == confident["digest"],
            "left_semi",
        )
    return docs.where(is_confident(_prediction_column(docs, model)))


def _group_by_language(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table | pa.RecordBatch]]:
    for lang in sorted(rows["lang"].unique().to_pylist()):
        yield lang, rows.filter(pc.equal(rows["lang"], lang))


def _count_grams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, rows in _group_by_language(batch):
            for chunk in chunk_slices(rows["text"]):
                grams, counts = pc.value_counts(
                    byte_grams(rows["text"][chunk], order)[0]
                ).flatten()
                columns = {
                    "lang": pa.repeat(lang, len(grams)),
                    "gram": grams.cast(pa.int64()),
                    "count": counts,
                }
                yield pa.record_batch(columns)


def _build_context_trees(
    counts: DataFrame, order: int, roots: dict[str, ContextTree] | None = None
) -> dict[str, ContextTree]:
    return {
        lang: ContextTree(
            rows["gram"].to_numpy(),
            rows["count"].to_numpy(),
            order,
            roots and roots[lang].levels[0],
        )
        for lang, rows in _group_by_language(
            counts.select("lang", "gram", "count").toArrow()
        )
    }


def _plan_passes(counts: DataFrame, max_grams: int) -> list[list[Branch]]:
    """Split the model into branches and group them into scoring passes.

    Each language is split using only its own counts, so identical languages sum in the same order and still tie.
    """
    branches = []
    for lang, rows in _group_by_language(
        counts.groupBy("lang", "previous").count().toArrow()
    ):
        sizes = np.bincount(rows["previous"].to_numpy(), rows["count"].to_numpy(), 256)
        branches += [
            Branch(lang, start, end, int(sizes[start:end].sum()))
            for start, end in _split_by_size(sizes, max_grams)
        ]
    return [
        branches[start:end]
        for start, end in _split_by_size(
            [branch.size for branch in branches], max_grams
        )
    ]


def _split_by_size(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Greedily split items into consecutive (start, end) ranges whose total size is within `limit`.

    A range may exceed the limit only if it contains a single non-empty item.
    """
    starts, current_size = [0], 0
    for index, size in enumerate(sizes):
        if current_size and size and current_size + size > limit:
            starts.append(index)
            current_size = 0
        current_size += size
    return pairwise([*starts, len(sizes)])


def _text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256))


@keeps_only_its_result
def _predict_in_passes(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `digest` and `prediction` per distinct text. Each pass scans the texts and stores only code lengths."""
    prepare(docs.sparkSession)
    pass_dfs = (
        store(_run_scoring_pass(docs, model, pass_index))
        for pass_index in range(len(model.passes))
    )
    bits = F.flatten(F.sort_array(F.collect_set(F.struct("number", "bits")))["bits"])
    combined_df = (
        reduce(DataFrame.union, pass_dfs)
        .groupBy("digest", "size", "has_letter")
        .agg(bits.alias("bits"))
    )
    languages = list(model.trees)
    starts = np.array(
        [branch.first for branches in model.passes for branch in branches]
    )

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(
        bits: pa.Array, sizes: pa.Array, has_letter: pa.Array
    ) -> pa.Array:
        branch_bits = bits.flatten().to_numpy().reshape(-1, len(starts)).T
        return _select_best_language(
            languages,
            np.add.reduceat(branch_bits, np.flatnonzero(starts == 0)),
            sizes.to_numpy(),
            has_letter,
        )

    return combined_df.select(
        "digest", predict_language("bits", "size", "has_letter").alias("prediction")
    )


def _run_scoring_pass(
    docs: DataFrame, model: LanguageModel, pass_index: int
) -> DataFrame:
    branches = model.passes[pass_index]
    lang = F.col("lang")
    previous_byte = F.col("previous")
    counts = model.counts.where(
        lang.isin([branch.lang for branch in branches])
        & ((lang != branches[0].lang) | (previous_byte >= branches[0].first))
        & ((lang != branches[-1].lang) | (previous_byte < branches[-1].end))
    )
    score_fn = partial(
        _score_branches,
        model.order,
        _build_context_trees(counts, model.order, model.trees),
        branches,
    )
    scores = make_text_udf(
        score_fn, "bits array<double>, size long, has_letter boolean"
    )(F.col("text").cast("string"))
    scored_df = docs.select(
        _text_digest(F.col("text")).alias("digest"), scores.alias("measured")
    )
    return scored_df.select("digest", F.lit(pass_index).alias("number"), "measured.*")


def _score_branches(
    order: int,
    trees: dict[str, ContextTree],
    branches: Sequence[Branch],
    texts: pa.Array,
) -> pa.Array:
    unique_grams, indices, text_offsets = _dictionary_encode_grams(texts, order)
    previous_bytes, bits = unique_grams >> 8 & 255, []
    for lang, start, end, _ in branches:
        code_lengths = np.zeros(len(unique_grams))
        in_branch = (start <= previous_bytes) & (previous_bytes < end)
        code_lengths[in_branch] = trees[lang].code_lengths(unique_grams[in_branch])
        bits.append(segment_sums(code_lengths[indices], text_offsets))
    list_offsets = pa.array(np.arange(len(texts) + 1) * len(branches), pa.int32())
    bits_by_text = pa.ListArray.from_arrays(list_offsets, np.column_stack(bits).ravel())
    return struct_column(
        bits=bits_by_text, size=np.diff(text_offsets), has_letter=_has_letter(texts)
    )


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    prepare(docs.sparkSession)
    return make_text_udf(partial(_predict, model), _PREDICTION_SCHEMA)(
        F.col("text").cast("string")
    )


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    unique_grams, indices, offsets = _dictionary_encode_grams(texts, model.order)
    bits = [
        segment_sums(tree.code_lengths(unique_grams)[indices], offsets)
        for tree in model.trees.values()
    ]
    return _select_best_language(
        list(model.trees),
        np.array(bits or [np.zeros(len(texts))]),
        np.diff(offsets),
        _has_letter(texts),
    )


def _dictionary_encode_grams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the dictionary index at each byte position, and the text offsets."""
    grams, offsets = byte_grams(texts, order)
    encoded = pa.array(grams).dictionary_encode()
    return (
        encoded.dictionary.to_numpy().astype(np.int64),
        encoded.indices.to_numpy().astype(np.intp),
        offsets,
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


def _select_best_language(
    languages: list[str], bits: np.ndarray, sizes: np.ndarray, has_letter: pa.Array
) -> pa.Array:
    """Build predictions from a matrix of code lengths with shape (languages, texts)."""
    is_determined = has_letter.to_numpy(zero_copy_only=False) & bool(languages)
    min_bits = bits.min(axis=0)
    return struct_column(
        lang_pred=pa.array([UNDETERMINED, *languages]).take(
            np.where(is_determined, 1 + bits.argmin(axis=0), 0)
        ),
        score=is_determined / np.exp2(min_bits - bits).sum(axis=0),
        bits_per_byte=pa.array(min_bits / np.maximum(sizes, 1), mask=~is_determined),
    )
