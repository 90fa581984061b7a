"""Format-preserving pseudonymization of PII, without a lookup table or a shuffle."""

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import blake2b

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import struct_column, make_text_udf
from gaugehouse.llm.feistel import FeistelCipher
from gaugehouse.llm.frames import select_id_and_text
from gaugehouse.llm.personal_formats import CANDIDATE_PATTERN, PII_FORMATS

SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
REWRITTEN_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Return each row's `doc_id`, pseudonymized `text` and pseudonym `spans` (`kind`, `start`, exclusive `end`).

    Valid card numbers, IBANs, social security numbers, phone numbers, IPv4 addresses, dates from 1900 to 2099 and
    email local parts are each replaced with a valid value in the same format. Only dates with a month name or
    without leading zeros may change length; spans refer to the output text. For a given key, the mapping is
    deterministic across documents and runs, and distinct values in the same format never collide.
    Anyone with the key can reverse the mapping, so the result is not anonymized.

    Null or empty text is returned unchanged with no spans. Ids may be null or duplicated, other columns are ignored,
    and empty input returns no rows.
    """
    return _rewrite(docs, key, inverse=False)


def reidentify(docs: DataFrame, key: str) -> DataFrame:
    """Reverse `pseudonymize` using the same key. The output schema is the same.

    This can fail only if a pseudonym happens to combine with adjacent digits to form another valid value.
    """
    return _rewrite(docs, key, inverse=True)


def _rewrite(docs: DataFrame, key: str, inverse: bool) -> DataFrame:
    if not key:
        raise ValueError("Pseudonyms need a key.")
    rewrite_udf = make_text_udf(
        partial(_rewrite_texts, FeistelCipher(blake2b(key.encode()).digest(), inverse)),
        REWRITTEN_SCHEMA,
    )
    rewritten = select_id_and_text(docs).withColumn("rewritten", rewrite_udf("text"))
    return rewritten.select(
        "doc_id", F.coalesce("rewritten.text", "text").alias("text"), "rewritten.spans"
    )


def _rewrite_texts(feistel: FeistelCipher, texts: pa.Array) -> pa.Array:
    """Return each rewritten text and its spans. The text is null if nothing was replaced."""
    pattern = re.compile(CANDIDATE_PATTERN)
    substitute = lru_cache(maxsize=4096)(partial(_substitute, feistel))
    rewritten = [None] * len(texts)
    spans = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist():
        text = texts[row].as_py()
        parts = []
        input_pos = 0
        output_pos = 0
        for match in _valid_matches(pattern, text):
            prefix = text[input_pos : match.start()]
            pseudonym = substitute(match.lastgroup, match[0])
            parts += [prefix, pseudonym]
            input_pos = match.end()
            output_pos = output_pos + len(prefix) + len(pseudonym)
            spans[row].append(
                (match.lastgroup, output_pos - len(pseudonym), output_pos)
            )
        if parts:
            rewritten[row] = "".join([*parts, text[input_pos:]])
    return struct_column(
        text=pa.array(rewritten, pa.string()),
        spans=pa.array(spans, pa.list_(SPAN_TYPE)),
    )


def _valid_matches(pattern: re.Pattern, text: str) -> Iterator[re.Match]:
    """Yield the matches that pass validation.

    Invalid matches are rescanned because a valid value may start inside one, e.g. when a year precedes a card number.
    """
    position = 0
    while match := pattern.search(text, position):
        if PII_FORMATS[match.lastgroup].is_valid(match[0]):
            yield match
            position = match.end()
        else:
            position = match.start() + 1


def _substitute(feistel: FeistelCipher, kind: str, value: str) -> str:
    _, is_valid, encode = PII_FORMATS[kind]
    number, domain_size, decode = encode(value)
    return decode(
        feistel.permute(
            number, domain_size, kind, lambda candidate: is_valid(decode(candidate))
        )
    )
