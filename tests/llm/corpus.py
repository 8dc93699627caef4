"""Synthetic test texts generated from random syllables."""

import random

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "an be ca de en fa ge ha in ju ke la me na on pe qu ra se ta un ve wa ze é ñu".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "\x00",
    "naïve 日本語 🙂 ▁ İß end",
    "a" * 3000,
]


def words(seed, count):
    """Generate ``count`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed, count):
    """Generate a text of ``count`` random words in twelve-word sentences."""
    return " ".join(
        word + "." * (position % 12 == 11)
        for position, word in enumerate(words(seed, count))
    )


def edited(text, seed, num_edits):
    """Return the text with words randomly replaced, inserted or deleted."""
    rng, tokens = random.Random(seed), text.split(" ")
    for word in words(f"edit {seed}", num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = [word] * rng.randint(
            len(tokens) < 2, 1
        )
    return " ".join(tokens)


def add_conflicting_columns(df, *names):
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in ("row", "key", "id", "size", "odd.name", *names)
        }
    )
