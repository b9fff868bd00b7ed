"""Synthetic test texts and pure Python reference implementations of the shared definitions."""

from __future__ import annotations

import random
import re
import string

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    *(
        "key",
        "KEY_",
        "row",
        "bundle",
        "kept",
        "keep_id",
        "group",
        "count",
        "value",
        "first",
    ),
    *(
        "matches",
        "prediction",
        "sketch",
        "toxic",
        "is_good",
        "weights",
        "_salt_0",
        "a.b",
    ),
)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words. Texts with different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply ``n_edits`` random word substitutions, deletions or insertions to the text."""
    rng = random.Random(seed)
    words = split_words(text)
    for edit_index in range(n_edits):
        position = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[position : position + n_deleted] = [
            f"new{seed}x{edit_index}"
        ] * n_inserted
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWER))


def min_non_null_id(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


EDGE_CASE_DOCUMENTS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-2, "one"),
    (-1, "Ünïcode stays joined \x1c 文字 😀 \x00 İ"),
    (None, None),
    (None, generate_text(901, 60)),
    (None, generate_text(902, 60)),
    (2**40, generate_text(903, 50)),
    (2**40, generate_text(903, 50)),
    (2**40, generate_text(904, 50)),
    (2**41, generate_text(905, 30_000)),
    (2**42, "x" * 20_000),
]
