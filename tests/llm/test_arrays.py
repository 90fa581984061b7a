import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugehouse.llm import varints
from gaugehouse.llm.arrays import sizes_to_offsets, chunk_slices
from gaugehouse.llm.words import rabin_karp, split_words

TEXTS = st.lists(st.none() | st.text("ab é\t\n\x0b\x1c\xa0", max_size=12), max_size=8)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), max_size=5), max_size=5))
def test_varint_encoding_round_trips(int_lists):
    flattened = [value for values in int_lists for value in values]
    encoded = varints.encode(
        np.array(flattened, np.int64), sizes_to_offsets(list(map(len, int_lists)))
    )
    assert varints.decode(encoded).tolist() == flattened
    assert [
        varints.decode(encoded[row : row + 1]).tolist() for row in range(len(int_lists))
    ] == int_lists


@settings(deadline=None)
@given(TEXTS)
def test_split_words_splits_only_on_ascii_whitespace(texts):
    words, offsets = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        [word.decode() for word in (text or "").encode().split()] for text in texts
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 20))
def test_chunk_slices_cover_each_text_exactly_once(texts, limit):
    assert [
        text
        for chunk in chunk_slices(pa.array(texts, pa.string()), limit)
        for text in texts[chunk]
    ] == texts


@settings(deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "ab"]), max_size=12))
def test_rabin_karp_hashes_match_iff_ngrams_are_equal(words):
    spans = [(start, end) for end in range(len(words) + 1) for start in range(end + 1)]
    ngrams = [tuple(words[start:end]) for start, end in spans]
    for hashes in rabin_karp(pa.array(words, pa.string()), *np.array(spans).T):
        assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))
