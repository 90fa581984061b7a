"""All PII and keys in this file are synthetic test data."""

import re
from datetime import date, timedelta

import pytest

from gaugehouse.llm import queries
from gaugehouse.llm.date_spellings import DATE_FORMATS, parse_date, format_date
from gaugehouse.llm.feistel import FeistelCipher
from gaugehouse.llm.frames import read_table
from gaugehouse.llm.personal_formats import PII_FORMATS
from gaugehouse.llm.pseudonyms import pseudonymize, reidentify
from tests.llm.corpus import documents, random_text
from tests.support import rows

VALUES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "ssn",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "12/31/1999": "date",
    "203.0.113.77": "ip",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "Zoé.Kalo34@mail.example": "email",
}
NON_PII_TEXT = "4111111111111112 DE88370400440532013000 000-12-3456 2023-02-29 1899-12-31 256.1.1.1 1.2.3.4.5 v4.0, 1984"


def rewritten(spark, texts: list[str], key: str = "one key") -> list[tuple]:
    return [
        row[1:]
        for row in rows(pseudonymize(documents(spark, list(enumerate(texts))), key))
    ]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_cipher_is_an_invertible_permutation(size):
    permuted = [
        FeistelCipher(b"key").permute(number, size, "tweak") for number in range(size)
    ]
    assert sorted(permuted) == list(range(size))
    assert [
        FeistelCipher(b"key", inverse=True).permute(n, size, "tweak") for n in permuted
    ] == list(range(size))


def test_pseudonyms_are_valid_and_preserve_format(spark):
    for (value, kind), (text, spans) in zip(
        VALUES.items(), rewritten(spark, [f"né ({value})." for value in VALUES])
    ):
        pseudonym = text.removeprefix("né (").removesuffix(").")
        assert spans == [{"kind": kind, "start": 4, "end": 4 + len(value)}]
        assert pseudonym != value and PII_FORMATS[kind].is_valid(pseudonym)
        assert [(c.isdigit(), c.islower(), c.isupper()) for c in pseudonym] == [
            (c.isdigit(), c.islower(), c.isupper()) for c in value
        ]
        assert re.sub(r"\w", "", pseudonym) == re.sub(r"\w", "", value)


def test_pseudonyms_are_consistent_across_documents_and_formats_but_differ_by_key(
    spark,
):
    pseudonyms = dict(zip(VALUES, (text for text, _ in rewritten(spark, list(VALUES)))))
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert pseudonyms["29.02.2024"].split(".")[::-1] == pseudonyms["2024-02-29"].split(
        "-"
    )
    assert re.findall(r"\d+", pseudonyms["+1 (202) 555-0143"]) == [
        "1",
        *pseudonyms["202-555-0143"].split("-"),
    ]
    assert not set(pseudonyms.values()) & {
        text for text, _ in rewritten(spark, list(VALUES), "another key")
    }


def test_date_pseudonyms_preserve_format_and_are_unique_and_reversible(spark):
    days = [date(1999, 12, 1) + timedelta(n) for n in range(200)]
    values = [
        text
        for date_format in DATE_FORMATS
        for day in days
        if (text := format_date(day, date_format))
    ]
    assert {
        "31/12/1999",
        "2/29/2000",
        "1.5.2000",
        "03 Jan 2000",
        "3 May 2000",
        "March 3, 2000",
    } <= set(values)
    pseudonymized_df = pseudonymize(
        documents(spark, [(1, " or ".join(values))]), "one key"
    )
    [(_, text, spans)] = rows(pseudonymized_df)
    pseudonyms = [text[span["start"] : span["end"]] for span in spans]
    assert pseudonyms == text.split(" or ") and len(set(pseudonyms)) == len(values)
    assert [parse_date(value)[1] for value in pseudonyms] == [
        parse_date(value)[1] for value in values
    ]
    assert rows(reidentify(pseudonymized_df, "one key"), "text") == [
        (" or ".join(values),)
    ]


def test_textual_and_numeric_dates_map_to_same_date(spark):
    results = rewritten(
        spark,
        ["1985-03-07", "7 March 1985", "March 7, 1985", "07-Mar-1985", "1985/03/07"],
    )
    [day] = {parse_date(text)[0] for text, _ in results}
    assert day != date(1985, 3, 7)


def test_detects_card_preceded_by_number(spark):
    [(text, spans)] = rewritten(spark, ["until 2027 4111 1111 1111 1111"])
    assert spans == [{"kind": "card", "start": 11, "end": 30}]
    assert text.startswith("until 2027 ") and "4111 1111" not in text


def test_invalid_values_and_null_or_empty_texts_are_unchanged(spark):
    assert rewritten(spark, [NON_PII_TEXT, None, ""]) == [
        (NON_PII_TEXT, []),
        (None, []),
        ("", []),
    ]
    assert rewritten(spark, []) == []


def test_reidentify_restores_long_texts_and_edge_case_rows(spark):
    mixed_text = ", ".join([*VALUES, NON_PII_TEXT, "2001-09-09T01:46:40Z"])
    docs = [
        (1, mixed_text),
        (1, mixed_text),
        (2, f"{random_text(0, 400_000)} {mixed_text}"),
        (None, mixed_text),
    ]
    pseudonymized_df = pseudonymize(documents(spark, docs), "one key")
    assert {len(spans) for _, _, spans in rows(pseudonymized_df)} == {len(VALUES) + 1}
    assert rows(reidentify(pseudonymized_df, "one key"), "doc_id", "text") == docs


def test_pseudonymized_documents_replaces_all_pii_and_preserves_other_text(
    spark, medium_dir, setting
):
    setting(queries.PSEUDONYM_KEY_SETTING, "one key")
    pii_regex = re.compile(
        r"[\w.]+@[\w.]+|\d{16}|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}"
    )

    def find_pii(text: str) -> set[str]:
        """Return PII matches, excluding 16-digit numbers that fail the card checksum."""
        return {
            value
            for value in pii_regex.findall(text)
            if not value.isdigit() or PII_FORMATS["card"].is_valid(value)
        }

    originals = rows(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    result_df = queries.pseudonymized_documents(spark, medium_dir)
    for (_, old), (_, new, has_pii) in zip(
        originals, rows(result_df, "doc_id", "text", "has_pii"), strict=True
    ):
        assert has_pii == bool(find_pii(old)) and not find_pii(old) & find_pii(new)
        assert new == old or pii_regex.sub("", new) == pii_regex.sub("", old)
    assert rows(reidentify(result_df, "one key"), "doc_id", "text") == originals
