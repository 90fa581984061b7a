from collections import Counter
from random import Random

from gaugehouse.llm import queries, tally
from gaugehouse.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import documents, random_text
from tests.support import assert_same_rows, rows, run_duckdb_query


def brute_force_deduplicate(docs: list[tuple], window: int) -> list[tuple]:
    tokenized = [(doc_id, (text or "").split()) for doc_id, text in docs]
    postings = {}
    for doc_id, words in tokenized:
        for start in range(len(words) - window + 1):
            postings.setdefault(tuple(words[start : start + window]), set()).update(
                {doc_id} - {None}
            )
    results = []
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_starts = [
            start
            for start in starts
            if min(postings[tuple(words[start : start + window])]) < doc_id
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return results


def run_passage_deduplication(spark, docs: list[tuple], window: int) -> Counter:
    result_df = remove_repeated_passages(documents(spark, docs), window)
    return Counter(rows(result_df, "doc_id", "n_words", "n_removed", "kept_text"))


def test_repetitive_corpus_with_edge_cases_matches_brute_force(spark, setting):
    setting(tally.BUCKET_BYTES_SETTING, 300)
    rng = Random(1)
    docs = [
        (rng.randint(-(2**63), 2**63 - 1), " ".join(rng.choices("abcd", k=n % 60)))
        for n in range(200)
    ]
    docs += [
        docs[50],
        docs[50],
        (docs[51][0], docs[52][1]),
        (None, docs[53][1]),
        (1, None),
        (2, ""),
        (3, " \n\t"),
    ]
    assert run_passage_deduplication(spark, docs, 6) == Counter(
        brute_force_deduplicate(docs, 6)
    )


def test_removes_only_full_window_matches_at_end_of_long_text(spark):
    full = random_text(1, 50)
    partial = random_text(2, 49)
    docs = [
        (1, f"{full} x {partial}"),
        (2, f"{random_text(3, 100_000)} y {partial} y\n{full}"),
        (3, random_text(4, 60) * 3),
    ]
    result = run_passage_deduplication(spark, docs, 50)
    assert result == Counter(brute_force_deduplicate(docs, 50))
    assert [n_removed for _, _, n_removed, _ in result] == [0, 50, 0]


def test_merges_overlapping_and_adjacent_windows(spark):
    docs = [(1, "a b c - d e - f g"), (2, "a b c d e x f g")]
    intervals = [{"start": 0, "end": 5}, {"start": 6, "end": 8}]
    assert rows(
        remove_repeated_passages(documents(spark, docs), 2), "doc_id", "removed"
    ) == [(1, []), (2, intervals)]


def test_empty_input_returns_no_rows(spark):
    assert not run_passage_deduplication(spark, [], 50)


def test_repeated_passages_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.repeated_passages(spark, small_dir),
        run_duckdb_query(queries.REPEATED_PASSAGES_SQL, small_dir),
    )
