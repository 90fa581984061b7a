import os
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugehouse.llm import queries, tokens
from gaugehouse.llm.frames import read_table
from gaugehouse.llm.packing import (
    PackingConfig,
    assemble_sequences,
    assign_to_sequences,
    pack_documents,
)
from gaugehouse.llm.tokens import TOKEN_DTYPE, CachingEncoder, read_vocabulary
from tests.llm.corpus import documents, random_text
from tests.support import rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.,!7éàß語",
    "  ",
    "the",
    "s",
    "'ll",
    "A",
    "<|endoftext|>",
    "🙂",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_vocabulary())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize(
    "file, plain_text",
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_caching_encoder_matches_tokenizer(file, plain_text, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED", 500)
    vocabulary = read_vocabulary(Path(os.environ["TOKENIZER_DIR"], file))
    rng = Random(0)
    encoder = CachingEncoder(vocabulary, plain_text)
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = plain_text
    for _ in range(40):
        texts = [
            None,
            *(
                "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
                for _ in range(100)
            ),
            "",
        ]
        actual = [
            np.frombuffer(ids, TOKEN_DTYPE).tolist()
            for ids in encoder.encode(pa.array(texts)).to_pylist()
        ]
        assert actual == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]


def contiguous_sizes(spans: list[tuple[int, int, int]]) -> dict[int, int]:
    """Return the total length per key, asserting that its (key, start, length) spans are contiguous from 0."""
    sizes = defaultdict(int)
    for key, start, length in sorted(spans):
        assert start == sizes[key] and length > 0
        sizes[key] += length
    return sizes


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), max_size=40), st.integers(1, 20))
def test_assigns_each_token_once_using_fewest_sequences(lengths, capacity):
    pieces = list(assign_to_sequences(lengths, PackingConfig(capacity)))
    assert contiguous_sizes([piece[:3] for piece in pieces]) == dict(enumerate(lengths))
    sizes = contiguous_sizes(
        [(sequence_id, offset, length) for _, _, length, sequence_id, offset in pieces]
    )
    assert len(sizes) == -(-sum(lengths) // capacity) and all(
        size <= capacity for size in sizes.values()
    )


def test_assigns_document_to_lowest_cost_sequence_with_capacity():
    # After packing [9] and [5, 5], the second sequence has more tokens but costs less (60 vs. 90), so it gets the 4.
    assignments = {
        doc: seq
        for doc, _, _, seq, _ in assign_to_sequences(
            [9, 5, 5, 4, 3], PackingConfig(16, crossover=1)
        )
    }
    assert assignments == {0: 0, 1: 1, 2: 1, 3: 1, 4: 0}


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, ids_of):
    config = PackingConfig(capacity=64, pool_tokens=2000)
    docs = [(n, random_text(n, n % 40)) for n in range(200)] + [
        (200, None),
        (201, random_text(0, 20_000)),
        (None, "no id"),
    ]
    pieces = pack_documents(documents(spark, docs), layout=config)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_DTYPE)
        for row in assemble_sequences(pieces, config).collect()
    }
    restored = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in rows(
        pieces, "doc_id", "start", "sequence_id", "offset", "length"
    ):
        restored[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    assert restored == {doc_id: ids_of(text) for doc_id, text in docs}
    assert {len(ids) for ids in sequences.values()} == {64}


def test_packing_keeps_duplicate_rows_and_handles_empty_input(spark):
    assert rows(
        pack_documents(documents(spark, [(1, "a"), (1, "a")], 1)), "offset", "length"
    ) == [(0, 2), (2, 2)]
    assert pack_documents(documents(spark, [])).isEmpty()


def test_packed_pieces_has_correct_checksums_and_minimal_padding(
    spark, small_dir, ids_of
):
    ids_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in rows(
            read_table(spark, small_dir, "documents"), "doc_id", "text"
        )
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        ids = np.array(ids_by_doc[piece.doc_id], TOKEN_DTYPE)
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(ids[piece.start :][: piece.length]),
            len(ids),
        )
    assert contiguous_sizes([piece[:3] for piece in pieces]) == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    sizes = contiguous_sizes(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces]
    ).values()
    assert max(sizes) == 2048 and sum(2048 - size for size in sizes) < 2048
