"""PII formats: detection patterns, validators and integer encodings.

An encoding maps a value to an integer in `range(size)` and back, so permuting the integers permutes values with the
same format and validity. Punctuation and letter case do not affect the integer.
"""

import re
import string
from collections.abc import Callable, Sequence
from datetime import date
from math import prod
from typing import NamedTuple

from gaugehouse.llm.date_spellings import DATE_PATTERN, parse_date, format_date

LATIN_UPPERCASE = "".join(filter(str.isupper, map(chr, range(0xC0, 0x100))))
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    LATIN_UPPERCASE.lower(),
    LATIN_UPPERCASE,
)
OCTETS_BY_WIDTH = {
    width: [str(n) for n in range(256) if len(str(n)) == width] for width in (1, 2, 3)
}
FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()


class FormatEncoding(NamedTuple):
    """A value's encoded `number`, its format's domain `size`, and a function that decodes numbers in that domain."""

    number: int
    size: int
    write: Callable[[int], str]


class PiiFormat(NamedTuple):
    """A regex that finds candidates, a validator for them, and an integer encoder for the valid ones."""

    pattern: str
    is_valid: Callable[[str], bool]
    numbering: Callable[[str], FormatEncoding]


def _encode_mixed_radix(
    fields: Sequence[str], choices: Sequence[Sequence[str]]
) -> FormatEncoding:
    """Encode `fields` as a mixed-radix integer, given the allowed values for each field."""
    number = 0
    for field, options in zip(fields, choices):
        number = number * len(options) + options.index(field)

    def decode(encoded: int) -> str:
        decoded_fields = []
        for options in reversed(choices):
            encoded, index = divmod(encoded, len(options))
            decoded_fields.append(options[index])
        return "".join(reversed(decoded_fields))

    return FormatEncoding(number, prod(map(len, choices)), decode)


def _encode_digits(value: str, fixed: int = 0) -> FormatEncoding:
    return _encode_mixed_radix(
        value,
        [
            string.digits if c.isdigit() and i >= fixed else c
            for i, c in enumerate(value)
        ],
    )


def _encode_phone(value: str) -> FormatEncoding:
    """Encode at most the last ten digits, always preserving a delimited country code."""
    digit_positions = [i for i, character in enumerate(value) if character.isdigit()]
    country_code = re.match(r"(\+[0-9]{1,3}(?![0-9]))?", value)
    return _encode_digits(value, max(digit_positions[-10:][0], country_code.end()))


def _encode_email(value: str) -> FormatEncoding:
    local_part, separator, domain = value.rpartition("@")
    choices = [
        next((alphabet for alphabet in ALPHABETS if c in alphabet), c)
        for c in local_part
    ]
    return _encode_mixed_radix(
        [*local_part, separator + domain], [*choices, [separator + domain]]
    )


def _encode_ip_address(value: str) -> FormatEncoding:
    fields = re.split(r"(\.)", value)
    return _encode_mixed_radix(
        fields,
        [field if field == "." else OCTETS_BY_WIDTH[len(field)] for field in fields],
    )


def _encode_date(value: str) -> FormatEncoding:
    parsed_date, date_format = parse_date(value)

    def decode(encoded: int) -> str:
        return format_date(date.fromordinal(FIRST_DAY + encoded), date_format)

    return FormatEncoding(
        parsed_date.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, decode
    )


def _is_date(value: str) -> bool:
    parsed = parse_date(value)
    return parsed is not None and FIRST_DAY <= parsed[0].toordinal() <= LAST_DAY


def _passes_luhn(value: str) -> bool:
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        len(compact) >= 15
        and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_ip_address(value: str) -> bool:
    return all(octet in OCTETS_BY_WIDTH[len(octet)] for octet in value.split("."))


def _is_phone_number(value: str) -> bool:
    return 8 <= sum(map(str.isdigit, value)) <= 15


# Order matters: if two patterns match at the same position, the first takes precedence.
PII_FORMATS = {
    "email": PiiFormat(
        r"\w[\w.%+-]{0,63}@[\w-]+(?:\.[\w-]+)+",
        lambda value: len(value) <= 254,
        _encode_email,
    ),
    "iban": PiiFormat(
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        _is_iban,
        _encode_digits,
    ),
    "card": PiiFormat(
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
        _passes_luhn,
        _encode_digits,
    ),
    "ssn": PiiFormat(
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _is_social_security_number, _encode_digits
    ),
    "date": PiiFormat(DATE_PATTERN, _is_date, _encode_date),
    "ip": PiiFormat(
        r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _is_ip_address, _encode_ip_address
    ),
    "phone": PiiFormat(
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[0-9]{1,3}(?: ?\([0-9]{1,4}\))?(?:[ -]?[0-9]){6,12}",
        _is_phone_number,
        _encode_phone,
    ),
}

# A match must not be part of a longer word or dotted number, but may be followed by an ISO 8601 time.
CANDIDATE_PATTERN = (
    r"(?<!\w)(?<![0-9]\.)(?:"
    + "|".join(
        f"(?P<{kind}>{pii_format.pattern})" for kind, pii_format in PII_FORMATS.items()
    )
    + r")(?:(?!\w|\.[0-9])|(?=T[0-9]{2}:))"
)
