"""Helpers for generating synthetic test texts and rows."""

import random

DOCS_SCHEMA = "doc_id long, text string"
LONG_TEXT_WORD_COUNT = 60_000


def generate_text(seed, word_count, vocabulary=5000):
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(word_count))


def perturb_text(text, fraction, seed=0):
    """Replace the given fraction of words, chosen at random, with new unique words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), round(fraction * len(words))):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def make_edge_case_rows():
    """Return (doc_id, text) rows that cover edge cases.

    Includes null, empty, blank, very long and non-ASCII texts, null and duplicate IDs, and a
    duplicate row.
    """
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n "),
        (903, generate_text(903, LONG_TEXT_WORD_COUNT)),
        (
            904,
            "Ünï çödé 😀 漢字\u00a0and\u2003more\x1f\x00 it's IT'S 12,345.6\n\n  end ",
        ),
        (905, "z" * 20_000),
        (906, generate_text(906, 40)),
        (906, generate_text(906, 40)),
        (907, generate_text(907, 40)),
        (907, generate_text(908, 40)),
        (None, generate_text(909, 40)),
    ]


def with_conflicting_columns(df, *column_names):
    """Add placeholder columns to test name collisions with an operator's own columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in column_names))
