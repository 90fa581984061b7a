"""Synthetic labelled examples for training the secret tagger when no labelled corpus exists.

Random strings in well-known credential formats, along with hard negatives, are injected into real text.
"""

import re
import string
from random import Random

ALPHABETS = {
    "digits": string.digits,
    "hex": string.digits + "abcdef",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase + string.digits,
    "mixed": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "base64url": string.ascii_letters + string.digits + "-_",
}
TEMPLATE_CHOICES = {
    "secret_name": "password passwd pwd passphrase secret client_secret token auth_token api_key apiKey access_key "
    "private_key credential DB_PASSWORD SECRET_KEY",
    "name": "name user host mode path format level count timeout version title status encoding max_tokens",
    "word": "true false none default production localhost getUserName HttpRequestHandler read_only utf8 sha256 x86_64",
}
ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    "{}: {}",
    '{} = "{}"',
    "{}='{}'",
    '"{}": "{}",',
)

# Template syntax: {alphabet:min_length:max_length} is a random string, {choice} is a word from TEMPLATE_CHOICES,
# and « and » delimit the secret. A (name, value) tuple is rendered with one of ASSIGNMENT_TEMPLATES.
SECRET_TEMPLATES = (
    "«AKIA{upper:16:16}»",
    "«ASIA{upper:16:16}»",
    "«AIza{base64url:34:34}{mixed:1:1}»",
    "«ghp_{mixed:36:36}»",
    "«glpat-{mixed:20:20}»",
    "«sk-{mixed:32:48}»",
    "«sk_live_{mixed:24:32}»",
    "«xoxb-{digits:11:13}-{digits:11:13}-{mixed:24:24}»",
    "«eyJ{mixed:17:33}.eyJ{mixed:30:90}.{base64url:42:42}{mixed:1:1}»",
    "«{hex:32:64}»",
    "«{mixed:28:60}»",
    "Authorization: Bearer «{mixed:20:50}»",
    "Authorization: Basic «{mixed:16:40}»==",
    "postgres://{lower:3:8}:«{mixed:8:20}»@{lower:3:9}.example/{lower:3:8}",
    ("{secret_name}", "«{mixed:8:32}»"),
    ("{secret_name}", "«{lower:5:10}{digits:1:4}»"),
    ("{secret_name}", "«{hex:16:40}»"),
    ("{secret_name}", "«{mixed:4:4}{base64:32:32}{mixed:4:4}»"),
)
HARD_NEGATIVE_TEMPLATES = (
    "{hex:8:8}-{hex:4:4}-{hex:4:4}-{hex:4:4}-{hex:12:12}",
    "{digits:1:19}",
    "{digits:4:4}-{digits:2:2}-{digits:2:2}T{digits:2:2}:{digits:2:2}:{digits:2:2}Z",
    "{digits:1:3}.{digits:1:3}.{digits:1:3}.{digits:1:3}",
    "+{digits:1:2} ({digits:3:3}) {digits:3:3}-{digits:4:4}",
    "v{digits:1:2}.{digits:1:2}.{digits:1:2}-rc{digits:1:1}",
    "#{hex:6:6}",
    "{lower:3:12}.{digits:1:3}@{lower:3:8}{digits:0:1}.example.com",
    "https://{lower:3:10}.example/{lower:3:10}/{word}?page={digits:1:3}",
    "{lower:16:36}",
    "{word}",
    "the {secret_name} {lower:2:9}",
    ("{name}", "{word}"),
    ("{name}", "{digits:1:6}"),
    ("{name}", "{lower:3:12}"),
)

Example = tuple[str, list[tuple[int, int]]]


def inject_synthetic_secrets(example: Example, rng: Random) -> Example:
    """Insert random secrets and hard negatives between words, and return the updated text and secret spans."""
    text, spans = example
    candidate_offsets = [0, *(match.end() for match in re.finditer(r"\s", text))]
    for offset in sorted(
        rng.choices(candidate_offsets, k=rng.choice((0, 1, 2, 4, 8, 16, 32))),
        reverse=True,
    ):
        annotated = _fill_template(
            rng.choice(SECRET_TEMPLATES + HARD_NEGATIVE_TEMPLATES), rng
        ) + rng.choice("  \n")
        snippet = annotated.replace("«", "").replace("»", "")
        text = text[:offset] + snippet + text[offset:]
        spans = [
            (
                start + len(snippet) * (start >= offset),
                end + len(snippet) * (end > offset),
            )
            for start, end in spans
        ]
        if "«" in annotated:
            spans.append(
                (offset + annotated.index("«"), offset + annotated.index("»") - 1)
            )
    return text, spans


def _fill_template(template: str | tuple[str, str], rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[1] in TEMPLATE_CHOICES:
            return rng.choice(TEMPLATE_CHOICES[match[1]].split())
        return "".join(
            rng.choices(
                ALPHABETS[match[1]], k=rng.randint(int(match[2]), int(match[3]))
            )
        )

    if isinstance(template, tuple):
        template = rng.choice(ASSIGNMENT_TEMPLATES).format(*template)
    return re.sub(r"\{(\w+)(?::(\d+):(\d+))?\}", fill_placeholder, template)
