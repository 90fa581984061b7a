"""A positional inverted index and phrase search, implemented entirely with DataFrame operations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.llm.frames import select_id_and_text, keeps_only_its_result, store
from gaugehouse.llm.sieve import bloom_prefilter
from gaugehouse.operators.narrowing import prefilter_if_broadcastable

# Terms are delimited by runs of non-alphanumeric ASCII. Java matches explicit character lists faster than ranges.
SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Words are never empty, so the empty string is a safe sentinel for the position after a text's last word.
END_OF_TEXT = ""

CANDIDATE_COLUMNS = ["phrase_id", "length", "doc_id", "start"]
POSTING_COLUMNS = ["doc_id", "position", "term"]


def extract_terms(text: Column) -> Column:
    """Split text into an array of terms, lowercasing ASCII letters only."""
    return F.transform(
        F.array_remove(F.split(text, SEPARATOR_PATTERN), ""), _lowercase_ascii
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Materialize the postings in the shared directory: `term`, `doc_id` and 0-based `position`.

    There is one posting per word, plus an `END_OF_TEXT` posting per text. Like the input, the index is partitioned by
    document. Each task writes its own segment, clustered by term, which avoids both a shuffle and skew from
    frequent terms. Rows with a null id or text are dropped.
    """
    # Padding both sides with a separator makes every text split into an empty token, its words, and the end marker.
    tokens = F.split(F.concat(F.lit(" "), "text", F.lit(" ")), SEPARATOR_PATTERN)
    words = (
        select_id_and_text(docs)
        .dropna()
        .select("doc_id", F.posexplode(tokens).alias("piece", "word"))
        .where("piece > 0")
    )
    postings = words.select(
        _lowercase_ascii(F.col("word")).alias("term"),
        "doc_id",
        F.expr("piece - 1 AS position"),
    )
    return store(postings.sortWithinPartitions(F.hash("term")))


def document_lengths(index: DataFrame) -> DataFrame:
    """Return `doc_id` and `n_words` for each indexed document. The scan skips pages with no end marker."""
    end_markers = index.where(F.col("term") == END_OF_TEXT)
    return end_markers.groupBy("doc_id").agg(
        F.max("position").cast("long").alias("n_words")
    )


@keeps_only_its_result
def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all occurrences of `phrases`, each given as a unique `phrase_id` and a `terms` array from `extract_terms`.

    Returns one row per occurrence: `phrase_id`, `length`, `doc_id`, `start` and `spread`. Each term may appear up to
    `slop` words after its expected position, as long as at least one is in its exact position. `spread` is the
    largest such displacement, so 0 means an exact match. In a sloppy match, one word may match two identical terms.

    The posting lists of a phrase's two rarest terms are intersected first. Other terms are probed only at the
    resulting candidates, so a frequent term is never joined with every phrase that contains it.
    """
    if slop < 0:
        raise ValueError("The slop cannot be negative.")
    terms = _rank_terms_by_rarity(index, phrases)
    candidates = store(_find_candidates(index, terms.where("rank <= 2"), slop))

    postings = prefilter_if_broadcastable(
        bloom_prefilter(index, candidates, "doc_id"),
        terms.select("term").distinct(),
        "term",
    )
    probes = candidates.join(terms.drop("length"), "phrase_id").withColumn(
        "delay", _explode_range(0, slop)
    )
    hits = _filter_by_postings(
        probes.withColumn("position", F.expr("start + offset + delay")), postings
    )
    nearest_hits = hits.groupBy(*CANDIDATE_COLUMNS, "offset").agg(
        F.min("delay").alias("delay")
    )
    match_stats = nearest_hits.groupBy(*CANDIDATE_COLUMNS).agg(
        F.count("*").alias("found"),
        F.min("delay").alias("lead"),
        F.max("delay").alias("spread"),
    )
    return match_stats.where("found = length AND lead = 0").select(
        *CANDIDATE_COLUMNS, "spread"
    )


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each phrase's terms with `offset` and `rank`, rarest first. Phrases with an unknown term are dropped."""
    terms = phrases.selectExpr(
        "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
    )
    frequencies = store(index.groupBy("term").count())
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    ranked = terms.join(frequencies.hint("merge"), "term", "left").withColumns(
        {
            "rank": F.row_number().over(rarity_window),
            "lowest": F.first("count").over(rarity_window),
        }
    )
    return store(ranked.where("lowest > 0").drop("count", "lowest"))


def _find_candidates(index: DataFrame, rarest_terms: DataFrame, slop: int) -> DataFrame:
    """Find candidate start positions where a phrase's two rarest terms occur with the expected gap, within `slop`.

    Overlapping phrases usually share the same two terms and gap, so each distinct pair is searched only once.
    A single-term phrase pairs its term with itself.
    """
    anchors = rarest_terms.groupBy("phrase_id", "length").agg(
        F.min_by("term", "rank").alias("anchor"),
        F.min_by("offset", "rank").alias("offset"),
        F.max_by("term", "rank").alias("term"),
        (F.max_by("offset", "rank") - F.min_by("offset", "rank")).alias("gap"),
    )
    anchors = store(anchors)
    join_keys = ["anchor", "term", "gap"]
    postings = store(
        prefilter_if_broadcastable(
            index, rarest_terms.select("term").distinct(), "term"
        )
    )
    probes = postings.selectExpr("term AS anchor", "doc_id", "position AS anchored_at")
    probes = probes.join(
        store(anchors.select(join_keys).distinct()), "anchor"
    ).withColumn("shift", _explode_range(-slop, slop))
    matched_pairs = _filter_by_postings(
        probes.withColumn("position", F.expr("anchored_at + gap + shift")), postings
    )
    starts = matched_pairs.join(anchors, join_keys).withColumn(
        "delay", _explode_range(0, slop)
    )
    return (
        starts.withColumn("start", F.expr("anchored_at - offset - delay"))
        .select(CANDIDATE_COLUMNS)
        .distinct()
    )


def _filter_by_postings(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Keep probes that match a posting. Both sides grow with the corpus, so use a sort-merge join, not a broadcast."""
    return probes.join(postings.hint("merge"), POSTING_COLUMNS, "left_semi")


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _lowercase_ascii(word: Column) -> Column:
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    )
