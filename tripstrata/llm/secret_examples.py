"""Generate training examples for the secret tagger by injecting synthetic secrets into real texts.

Real secrets are too rare in a sample to train on, and regex rules only label the secret types they already cover.
"""

from __future__ import annotations

import random
import re
import string
import uuid

LETTERS_AND_DIGITS = string.ascii_letters + string.digits
INJECTIONS_PER_TEXT = 4

# Variable names for secret and non-secret values, and templates for the assignment syntax.
SECRET_NAMES = "password db_password passwd pwd passphrase secret client_secret token api_key access_key auth".split()
NON_SECRET_NAMES = "id request_id name user host path url version date order file contact class type mode".split()
ASSIGNMENT_TEMPLATES = (
    "{}=|",
    "{} = |",
    '{} = "|"',
    "{}: |",
    '"{}": "|",',
    "{}='|'",
    "{} is |",
    "--{} |",
)


def inject_secrets(text: str, rng: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """Insert synthetic secrets and hard negatives between words, and return the new text and the secret spans."""
    boundaries = [0, *(match.end() for match in re.finditer(r"\s", text))]
    words = re.findall("[A-Za-z]{3,12}", text) or NON_SECRET_NAMES
    augmented, spans, cursor = "", [], 0
    for offset in sorted(rng.choices(boundaries, k=INJECTIONS_PER_TEXT)):
        is_secret = rng.random() < 0.5
        value, name = (
            _generate_secret(rng, words)
            if is_secret
            else _generate_non_secret(rng, words)
        )
        cased_name = rng.choice([name, name.upper()])
        prefix, suffix = (
            rng.choice(ASSIGNMENT_TEMPLATES).format(cased_name).split("|")
            if name
            else ("", "")
        )
        augmented += text[cursor:offset] + prefix
        if is_secret:
            spans.append((len(augmented), len(augmented) + len(value)))
        augmented = (
            augmented + value + suffix + rng.choice([" ", " ", "\n", ". ", ", "])
        )
        cursor = offset
    return augmented + text[cursor:], spans


def _generate_secret(rng: random.Random, words: list[str]) -> tuple[str, str]:
    """Return a secret value and its variable name. Keys may be unnamed, but passwords are only detectable by name."""

    def random_string(
        min_length: int, max_length: int, alphabet: str = LETTERS_AND_DIGITS
    ) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    name = rng.choice(SECRET_NAMES)
    passwords = [
        random_string(8, 15),
        rng.choice(words).title()
        + random_string(2, 4, string.digits)
        + random_string(1, 4),
    ]
    keys = [
        random_string(20, 64),
        random_string(20, 64, LETTERS_AND_DIGITS + "+/") + random_string(0, 2, "="),
        random_string(2, 4, string.ascii_lowercase)
        + random_string(1, 1, "_-")
        + random_string(20, 48),
        ".".join(random_string(16, 48, LETTERS_AND_DIGITS + "_-") for _ in range(3)),
    ]
    if rng.random() < 0.3:
        return rng.choice(passwords), name
    return rng.choice(keys), rng.choice([name, ""])


def _generate_non_secret(rng: random.Random, words: list[str]) -> tuple[str, str]:
    parts = rng.choices(words, k=rng.randint(2, 5))
    numbers = rng.sample(range(1, 256), 4)
    values = [
        str(uuid.UUID(int=rng.getrandbits(128))),
        ".".join(map(str, numbers[: rng.randint(2, 4)])),
        f"{1900 + numbers[0]}-{numbers[1] % 12 + 1:02}-{numbers[2] % 28 + 1:02}"
        + rng.choice(["", "T08:30:00Z"]),
        f"+{numbers[0] % 99} ({numbers[1] + 200}) {numbers[2] + 200}-{numbers[3] + 1000}",
        f"{parts[0]}.{numbers[0]}@{parts[1]}{numbers[1] % 10}.example.com",
        f"https://example.com/{'/'.join(parts)}/{numbers[0]}",
        f"{parts[0]}{rng.choice(['', '-', '_'])}{numbers[0]}",
        rng.choice(["", "_", "-", "/"]).join(parts),
        "".join(word.title() for word in parts),
        "_".join(parts).upper(),
    ]
    if rng.random() < 0.15:
        return parts[0].lower(), rng.choice(SECRET_NAMES)
    return rng.choice(values), rng.choice([rng.choice(NON_SECRET_NAMES), ""])
