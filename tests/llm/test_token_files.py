from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pytest
from tokenizers import Tokenizer

from gaugehouse.llm import token_files
from gaugehouse.llm.token_files import END_OF_DOCUMENT, count_tokens, write_token_files
from gaugehouse.llm.tokens import read_vocabulary
from tests.llm.corpus import documents, random_text
from tests.support import rows


def brute_force_document_spans(ids: list[int], end_id: int) -> list[tuple]:
    spans, start = [], 0
    for pos, token in enumerate(ids):
        if token == end_id:
            spans.append((len(spans), start, pos - start, True))
            start = pos + 1
    return spans + [(len(spans), start, len(ids) - start, False)] * (start < len(ids))


@pytest.mark.parametrize("dtype, block_tokens", [("<u2", 1), ("<u4", 7)])
def test_merges_document_spans_across_blocks_and_block_groups(
    spark, tmp_path, monkeypatch, dtype, block_tokens
):
    monkeypatch.setattr(token_files, "BLOCKS_PER_STRETCH", 4)
    files = {
        "empty": [],
        "long and open": [5] * 200 + [1] + [5] * 100,
        "misaligned": [256, 0, 1],
        "only ends": [1, 1, 1],
        "random": np.random.default_rng(0).integers(0, 9, 700).tolist(),
    }
    for name, ids in files.items():
        # Deliberately corrupt the file with a trailing byte that is not a complete token ID.
        (tmp_path / name).write_bytes(np.array(ids, dtype).tobytes() + b"\x01")
    actual = rows(count_tokens(spark, str(tmp_path), 1, dtype, block_tokens))
    assert [(Path(unquote(file)).name, *rest) for file, *rest in actual] == [
        (name, *span)
        for name, ids in files.items()
        for span in brute_force_document_spans(ids, 1)
    ]


def test_token_files_contain_only_ids_and_counts_round_trip(spark, tmp_path):
    tokenizer = Tokenizer.from_str(read_vocabulary())
    tokenizer.encode_special_tokens = True
    docs = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "a <|endoftext|> b"),
        (4, "é"),
        (4, "é"),
        (5, random_text(0, 30_000)),
    ]
    ids_per_doc = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in docs
    ]
    write_token_files(documents(spark, docs, partitions=1), str(tmp_path / "flat"))
    [file] = (tmp_path / "flat").glob("part-*")
    assert np.fromfile(file, "<u2").tolist() == [
        token for ids in ids_per_doc for token in (*ids, END_OF_DOCUMENT)
    ]
    counts_df = count_tokens(spark, str(tmp_path / "flat"), block_tokens=1000)
    assert rows(counts_df, "doc_index", "n_tokens") == list(
        enumerate(map(len, ids_per_doc))
    )


def test_write_fails_when_token_id_overflows_dtype(spark, tmp_path):
    with pytest.raises(Exception, match="must fit"):
        write_token_files(
            documents(spark, [(1, "several words")]),
            str(tmp_path / "flat"),
            end_id=255,
            dtype="u1",
        )


def test_empty_input_writes_no_documents(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "flat"))
    assert count_tokens(spark, str(tmp_path / "flat")).isEmpty()
