"""Small synthetic corpora and the simple tokenization shared by the brute-force reference implementations."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql.functions import lit

from revtide.frames import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "one two",
    "Ünï\xa0çode \x00 \x1c 😀",
    "a " * 300,
    "z" * 5000,
]
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "key row words spans rest score label draw weight n_tokens n_words host path rule verdict payload original "
    "record_id query block candidate copy rank member digest held_out toxicity selected token_ids kept_bytes a.b"
).split()


def documents(spark, rows, num_partitions=3):
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def split_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(
        pattern,
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )


def generate_text(rng: random.Random, n_words, vocabulary=2000):
    """Generate text with a heavily skewed word frequency distribution."""
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text, n_edits, vocabulary=2000):
    """Return the text with random word insertions, substitutions and deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2), vocabulary
        ).split()
    return " ".join(words)


def generate_near_duplicate_corpus(seed, n_texts=160, vocabulary=2000):
    """Generate rows with near-duplicate chains, shared passages, edge-case texts, and null and duplicate IDs."""
    rng = random.Random(seed)
    shared_passage = generate_text(rng, 25, vocabulary)
    texts = [generate_text(rng, 60, vocabulary)]
    while len(texts) < n_texts:
        new_text = generate_text(rng, rng.choice([1, 2, 4, 8, 30, 120]), vocabulary)
        near_duplicate = apply_random_edits(
            rng, rng.choice(texts), rng.randrange(4), vocabulary
        )
        texts.append(
            rng.choice(
                [
                    new_text,
                    f"{new_text} {shared_passage}",
                    near_duplicate,
                    near_duplicate,
                    near_duplicate.upper(),
                ]
            )
        )
    texts += 2 * EDGE_CASE_TEXTS
    rng.shuffle(texts)
    rows = [(7 * i - 50, text) for i, text in enumerate(texts)]
    return [
        *rows,
        *rows[:5],
        (rows[6][0], texts[7]),
        (None, texts[8]),
        (None, None),
        (2**62, texts[9]),
    ]
