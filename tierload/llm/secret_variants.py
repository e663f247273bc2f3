"""Generate synthetic keys and identifiers so the model does not just relearn the labelling rules."""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Sequence

import numpy as np

from tierload.llm.char_cnn import Example

MIN_VARIANTS = 1_500

# Character sets commonly used for secret keys.
KEY_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.digits + "ABCDEF",
)

# Words commonly found in code identifiers, file names and URLs.
NAME_WORDS = (
    "account add all api app archive array backup buffer build by cache check class client column "
    "com config count create customer data date default document download element error event "
    "exception export factory file find first format from function get group handler header html "
    "http id image index input invoice item java json key last layer length library linux list "
    "load log main manager map max message model name network new node null number object of on "
    "order org output page parse path point product project python query quick read release "
    "report request response result search server service set size source string system table "
    "test the time to type update user util value version view window with work write"
).split()


def augment_with_variants(
    secrets: list[Example], benign: list[Example], rng: np.random.Generator
) -> tuple[list[Example], list[Example]]:
    """Return both classes, each extended with `max(len(secrets), MIN_VARIANTS)` synthetic examples.

    Keys use a variety of character sets, often with an issuer prefix. Identifiers are built from
    common words or words from the examples' contexts. Both get contexts sampled from either class.
    """
    contexts = [(before, after) for before, _, after in secrets + benign]
    context_words = (
        re.findall(r"[a-z]{3,}", " ".join(map(" ".join, contexts)).lower())
        or NAME_WORDS
    )

    def choose(items: Sequence):
        return items[rng.integers(len(items))]

    def generate_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            rng.choice(list(alphabet), rng.integers(min_length, max_length + 1))
        )

    def generate_key() -> str:
        prefix_parts = [
            generate_string(string.ascii_lowercase, 2, 5),
            choose([choose(NAME_WORDS), generate_number()]),
        ]
        parts = [
            *prefix_parts[: rng.integers(3)],
            generate_string(choose(KEY_ALPHABETS), 20, 64),
        ]
        return choose("_-").join(parts)

    def generate_number() -> str:
        return generate_string(string.digits, 1, choose([1, 2, 4, 12]))

    def generate_name() -> str:
        words = choose([context_words, NAME_WORDS])
        separator = choose(["", "", "", "_", "-", ".", "/"])
        case_fn = (
            choose([str.lower, str.lower, str.upper, str.title])
            if separator
            else str.title
        )
        parts = [case_fn(choose(words)) for _ in range(rng.integers(1, 5))]
        for _ in range(rng.integers(len(parts) == 1, 3)):
            acronym = choose([str.lower, str.upper])(
                generate_string(string.ascii_lowercase, 1, 4)
            )
            extra_part = choose(
                [generate_number(), acronym, acronym + generate_number()]
            )
            parts.insert(rng.integers(len(parts) + 1), extra_part)
        name = separator.join([choose([str, str.lower])(parts[0]), *parts[1:]])
        return name if rng.integers(5) else name + choose("./_") + generate_name()

    def generate_id() -> str:
        digits = choose(["", "-", ".", "/"]).join(
            generate_string(string.digits, 3, 5) for _ in range(4)
        )
        timestamp = "20{}-{}-{}T{}".format(*rng.integers(10, 30, 4))
        return choose([digits, timestamp, str(uuid.UUID(bytes=rng.bytes(16)))])

    def add_context(value: str) -> Example:
        filler = [
            " ".join(choose(context_words) for _ in range(rng.integers(5)))
            for _ in range(2)
        ]
        before, after = choose(
            choose([contexts or [("", "")], [(f"{filler[0]} ", f" {filler[1]}")]])
        )
        return before, value, after

    variant_indices = range(max(len(secrets), MIN_VARIANTS))
    return (
        secrets + [add_context(generate_key()) for _ in variant_indices],
        benign
        + [
            add_context(
                choose([generate_name, generate_name, generate_name, generate_id])()
            )
            for _ in variant_indices
        ],
    )
