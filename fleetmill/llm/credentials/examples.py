"""Generate training examples for an unlabeled corpus by inserting synthetic secrets and hard negatives into its text.

All credentials here are randomly generated and grant no access.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from fleetmill.llm.credentials.patterns import find_pattern_matches


@dataclass(frozen=True)
class Example:
    """A labeled text with the (start, end) span of each secret and an optional source file path."""

    text: str
    secrets: Sequence[tuple[int, int]]
    path: str | None = None


# In a template, <name min-max> expands to between min and max random characters from the named alphabet.
_ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "digits": string.digits,
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "caps": string.ascii_uppercase + string.digits,
    "small": string.ascii_lowercase + string.digits,
    "mixed": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "urlsafe": string.ascii_letters + string.digits + "-_",
}

# Keys that are recognizable by format alone, regardless of context.
_KEY_TEMPLATES = (
    "<mixed 24-48>",
    "<base64 32-64>",
    "<urlsafe 32-48>",
    "<hex 32-64>",
    "<HEX 32-64>",
    "AKIA<caps 16-16>",
    "<lower 2-4>_<mixed 30-40>",
    "sk_live_<mixed 24-32>",
    "sk-<mixed 32-48>",
    "xoxb-<digits 11-13>-<digits 11-13>-<mixed 24-24>",
    "AIza<urlsafe 35-35>",
    "eyJ<mixed 17-33>.eyJ<mixed 30-70>.<urlsafe 43-43>",
)
# Passwords, which can be distinguished from other strings only by context.
_PASSWORD_TEMPLATES = (
    "<mixed 10-20>",
    "<small 10-24>",
    "<upper 1-1><lower 4-8><digits 2-4>",
    "<hex 16-24>",
)
_SECRET_CONTEXTS = (
    'password = "{}"',
    "passwd: {}",
    "DB_PASS={}",
    "pwd={};",
    "the password is {}",
    "passphrase: {}",
    "--password {}",
    'token = "{}"',
    "API_KEY={}",
    '"client_secret": "{}",',
    "secret_key = '{}'",
    "access_key: {}",
    "private_key={}",
    "credentials: {}",
    "Authorization: Bearer {}",
    "x-api-key: {}",
    "postgres://<lower 4-8>:{}@db.example.com/<lower 3-8>",
)

# Hard negatives: harmless strings that resemble secrets.
_NON_SECRET_TEMPLATES = (
    "<hex 8-8>-<hex 4-4>-<hex 4-4>-<hex 4-4>-<hex 12-12>",
    "commit <hex 7-12>",
    "#<hex 6-6>",
    "0x<HEX 4-16>",
    "<digits 1-20>",
    "<digits 4-4>-<digits 2-2>-<digits 2-2>T<digits 2-2>:<digits 2-2>:<digits 2-2>Z",
    "<digits 1-3>.<digits 1-3>.<digits 1-3>.<digits 1-3>",
    "+<digits 1-2> (<digits 3-3>) <digits 3-3>-<digits 4-4>",
    "v<digits 1-2>.<digits 1-2>.<digits 1-2>-rc<digits 1-1>",
    "<upper 2-4>-<upper 2-3> <digits 1-1>.<digits 1-1>",
    "<upper 2-4>-<digits 3-8>",
    "<lower 2-16>.<digits 1-3>@<lower 3-8><digits 0-2>.example.com",
    "https://www.example.org/<lower 2-10>/<digits 2-6>/<lower 4-9>-<lower 4-9>.html?page=<digits 1-2>",
    "/usr/<lower 3-7>/<lower 4-9><digits 1-2>/<lower 4-12>.py",
    "<lower 3-6><upper 1-1><lower 3-9><upper 1-1><lower 3-9><upper 1-1><lower 3-9>()",
    "<lower 3-8>_<lower 3-8>_<lower 3-12><digits 0-2>",
    "<upper 3-8>_<upper 3-8>_<upper 3-12>",
    "<lower 16-40>",
    "<upper 16-30>",
    "the password is <lower 4-9> and the token <lower 3-9>",
)
_NON_SECRET_CONTEXTS = (
    "{}",
    "{}",
    "{}",
    "({})",
    'name = "{}"',
    "id: {}",
    '"<lower 3-9>": "{}",',
    "<upper 3-9>={}",
)
_EXAMPLE_PATHS = (
    None,
    None,
    None,
    "notes.txt",
    "README.md",
    "app.py",
    "index.js",
    "config.yaml",
    "data.json",
    ".env",
)


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples by cycling through ``passages``. Regex pattern matches are also labeled as secrets."""
    rng = random.Random(seed)
    return [
        _generate_example(passages[i % len(passages)] if passages else "", rng)
        for i in range(count)
    ]


def _generate_example(passage: str, rng: random.Random) -> Example:
    def render_random_template(templates: Sequence[str]) -> str:
        def expand_placeholder(placeholder: re.Match) -> str:
            return "".join(
                rng.choices(
                    _ALPHABETS[placeholder[1]],
                    k=rng.randint(int(placeholder[2]), int(placeholder[3])),
                )
            )

        return re.sub(r"<(\w+) (\d+)-(\d+)>", expand_placeholder, rng.choice(templates))

    words = passage.split(" ")
    for _ in range(2):
        words.insert(
            rng.randint(0, len(words)),
            render_random_template(_NON_SECRET_CONTEXTS).format(
                render_random_template(_NON_SECRET_TEMPLATES)
            ),
        )
    insert_index = rng.randint(0, len(words))

    is_key = rng.random() < 0.65
    secret = render_random_template(_KEY_TEMPLATES if is_key else _PASSWORD_TEMPLATES)
    context_prefix, context_suffix = render_random_template(
        _NON_SECRET_CONTEXTS if is_key and rng.random() < 0.6 else _SECRET_CONTEXTS
    ).split("{}")
    separator = rng.choice("  \n")
    leading_text = (
        " ".join(words[:insert_index]) + separator
    ).lstrip() + context_prefix
    text = (
        leading_text
        + secret
        + context_suffix
        + separator
        + " ".join(words[insert_index:])
    ).rstrip()
    pattern_spans = [match.span("value") for _, match in find_pattern_matches(text)]
    return Example(
        text,
        [*pattern_spans, (len(leading_text), len(leading_text) + len(secret))],
        rng.choice(_EXAMPLE_PATHS),
    )
