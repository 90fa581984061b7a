"""Encoding of texts as token ids, using a vocabulary file from the `tokenizers` library."""

import json
import os
import re
import string
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gaugehouse.llm.arrays import binary_column, sizes_to_offsets, flatten_binary_column

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Token ids are packed into binary values using this dtype.
TOKEN_DTYPE = np.dtype("<u4")

# Maximum number of cached fragments per encoder. On overflow the older half is kept, as it holds the frequent ones.
MAX_REMEMBERED = 1_000_000
FRAGMENT_BATCH_SIZE = 5000

# A fragment that the byte-level pre-tokenizer never splits: Latin letters with an optional leading space.
PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſ]+")


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer file into a string that is shipped with the tasks. The default file is in `$TOKENIZER_DIR`."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


class CachingEncoder:
    """An encoder that caches ids per word. Its output matches the tokenizer's exactly, with no special tokens added.

    A byte-level tokenizer pre-tokenizes with a fixed regex and never merges across the splits, so texts can be split
    at guaranteed boundaries and the ids cached per fragment. Any other kind of tokenizer receives whole texts.
    With `plain_text`, special token strings are encoded as ordinary text.
    """

    def __init__(self, vocabulary: str, plain_text: bool = False):
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_text
        config = json.loads(vocabulary)
        self._splits = (
            _build_split_table() if _uses_byte_level_pretokenizer(config) else None
        )
        self._symbols = _byte_symbols()
        self._added_tokens = "|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self._fragments = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary value of token ids. Null text is treated as empty."""
        data, text_offsets = flatten_binary_column(texts)
        split_offsets = self._cuts(texts, data, text_offsets)
        num_cached = len(self._fragments)
        dict_array = pa.concat_arrays(
            [self._fragments, binary_column(data, split_offsets)]
        ).dictionary_encode()
        uncached_batch_starts = range(
            num_cached, len(dict_array.dictionary), FRAGMENT_BATCH_SIZE
        )
        ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._ask(dict_array.dictionary.slice(start, FRAGMENT_BATCH_SIZE))
                    for start in uncached_batch_starts
                ),
            ]
        )
        if self._splits is not None:
            cache_limit = (
                MAX_REMEMBERED if len(ids) <= MAX_REMEMBERED else MAX_REMEMBERED // 2
            )
            self._fragments, self._ids = (
                dict_array.dictionary[:cache_limit],
                ids[:cache_limit],
            )
        flat_ids, fragment_offsets = flatten_binary_column(
            ids.take(dict_array.indices[num_cached:]), TOKEN_DTYPE
        )
        return binary_column(
            flat_ids, fragment_offsets[np.searchsorted(split_offsets, text_offsets)]
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits is not None:
            is_boundary[1:-1] = self._splits.take(
                data[:-1].astype(np.uint16) << 8 | data[1:]
            )
            if self._added_tokens:
                for row in pc.indices_nonzero(
                    pc.match_substring_regex(texts, self._added_tokens)
                ).to_pylist():
                    is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ask(self, fragments: pa.Array) -> pa.Array:
        strings = [
            fragment.decode(errors="replace")
            for fragment in fragments.to_numpy(zero_copy_only=False)
        ]
        apply_merges = self._tokenizer.model.tokenize
        symbols = self._symbols
        added_token_pattern = re.compile(self._added_tokens or "(?!)")
        # Fast path: a plain word only needs the merge step, which takes a third of the full pipeline's time.
        ids = [
            (
                [
                    token.id
                    for token in apply_merges(
                        text.encode().decode("latin-1").translate(symbols)
                    )
                ]
                if self._splits is not None
                and PLAIN_WORD_PATTERN.fullmatch(text)
                and not added_token_pattern.search(text)
                else self._tokenizer.encode(text, add_special_tokens=False).ids
            )
            for text in strings
        ]
        return binary_column(
            np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE),
            sizes_to_offsets(list(map(len, ids))),
        )


def _uses_byte_level_pretokenizer(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_byte_level
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
    )


def _byte_symbols() -> str:
    """Build the byte-to-Unicode table: visible bytes map to themselves, others to consecutive code points from 256."""
    substitutes = map(chr, count(256))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


def _build_split_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that the byte-level pre-tokenizer always splits.

    It splits before whitespace that follows non-whitespace, and after an ASCII letter that ends a word.
    """
    whitespace_last_bytes = {
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    }
    letters = set(string.ascii_letters.encode())
    splits = np.zeros((256, 256), bool)
    splits[
        np.ix_(
            list(set(range(256)) - whitespace_last_bytes),
            list(string.whitespace.encode()),
        )
    ] = True
    splits[np.ix_(list(letters), list(set(range(128)) - letters))] = True
    return splits.ravel()
