"""Parse dates in common formats, and render other dates in the detected format."""

import re
from datetime import date

MONTHS = "January February March April May June July August September October November December".split()
MONTH_NUMBERS = {name[:3]: number for number, name in enumerate(MONTHS, start=1)}

# `mm` and `dd` are zero-padded; `m` and `d` are not.
FIELD_PATTERNS = {
    "year": "[0-9]{4}",
    "month": "|".join(MONTHS),
    "mon": "|".join(MONTH_NUMBERS),
    "mm": "[0-9]{2}",
    "m": "[1-9][0-9]?",
    "dd": "[0-9]{2}",
    "d": "[1-9][0-9]?",
}

# Formats are tried in order until one yields a valid date, so 03/04/2001 is in March and 13/04/2001 is in April.
DATE_FORMATS = (
    "{year}-{mm}-{dd}",
    "{year}/{mm}/{dd}",
    "{dd}.{mm}.{year}",
    "{d}.{m}.{year}",
    "{mm}/{dd}/{year}",
    "{m}/{d}/{year}",
    "{dd}/{mm}/{year}",
    "{d}/{m}/{year}",
    "{dd}-{mm}-{year}",
    "{dd}-{mon}-{year}",
    "{d} {month} {year}",
    "{d} {mon} {year}",
    "{dd} {month} {year}",
    "{dd} {mon} {year}",
    "{month} {d}, {year}",
    "{mon} {d}, {year}",
)


def _format_to_regex(fmt: str, group_template: str) -> str:
    fields = {
        name: group_template.format(name=name, pattern=pattern)
        for name, pattern in FIELD_PATTERNS.items()
    }
    return fmt.replace(".", r"\.").format(**fields)


DATE_PATTERN = "|".join(_format_to_regex(fmt, "(?:{pattern})") for fmt in DATE_FORMATS)
_FORMAT_REGEXES = {
    fmt: re.compile(_format_to_regex(fmt, "(?P<{name[0]}>{pattern})"))
    for fmt in DATE_FORMATS
}


def parse_date(text: str) -> tuple[date, str] | None:
    """Parse the entire string and return the date and its format, or None if it is not a valid date."""
    for fmt, regex in _FORMAT_REGEXES.items():
        if match := regex.fullmatch(text):
            month = MONTH_NUMBERS.get(match["m"][:3]) or int(match["m"])
            try:
                return date(int(match["y"]), month, int(match["d"])), fmt
            except ValueError:
                continue
    return None


def format_date(day: date, fmt: str) -> str:
    """Format a date, returning an empty string if it would not round-trip to the same date and format."""
    name = MONTHS[day.month - 1]
    text = fmt.format(
        year=day.year,
        month=name,
        mon=name[:3],
        mm=f"{day.month:02}",
        m=day.month,
        dd=f"{day.day:02}",
        d=day.day,
    )
    return text if parse_date(text) == (day, fmt) else ""
