"""Synthetic documents for testing the training-data operators."""

import random
from collections import Counter

from hirelake.llm.corpus import SCHEMAS
from tests.support import create_df, rows

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "doc key row node digest score words term position length start piece offset findings host "
    "wrapper count failed_bits canonical sections state conversation salt rank toxic shard"
).split()


def generate_text(seed, n_words, vocabulary=5000):
    """Generate `n_words` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bakolimuse")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def with_clashing_columns(df):
    names = [name for name in [*CLASHING_COLUMNS, "a.b"] if name not in df.columns]
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def documents(spark, values):
    """Create documents from (id, text) pairs, with extra columns to expose name collisions."""
    records = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in values
    ]
    return with_clashing_columns(create_df(spark, SCHEMAS["documents"], records))


def create_benchmark_df(spark, values):
    return with_clashing_columns(create_df(spark, SCHEMAS["benchmark"], values))


def to_row_counts(df, *columns):
    """Collect the rows of `df` into a Counter."""
    return Counter(rows(df, *columns))


LONG_TEXT = generate_text("long", 120_000, vocabulary=50_000)

# Nulls, empty and blank texts, a duplicate row, an ID with two texts, and a very long text.
EDGE_CASE_DOCS = [
    (900, None),
    (901, ""),
    (902, " \n\t"),
    (None, generate_text("no id", 30)),
    (903, generate_text("twice", 30)),
    (903, generate_text("twice", 30)),
    (904, generate_text("one", 30)),
    (904, generate_text("other", 40)),
    (905, "Ünï🚀cödé ΣΑΣ 漢字 é\r\n<|endoftext|> it's ~ a~\x00\x1c1234"),
    (906, LONG_TEXT),
]
