"""Synthetic documents and helpers for the corpus tests."""

import random
import re
import string

from pyspark.sql.functions import lit

from tests.support import make_df

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = {
    "north": "sk vor tr ung hei ms ö ldr".split(),
    "south": "la mi ta no ción ra be ü".split(),
    "east": "да не ли ко ст ры".split(),
}
# Names the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "id row size score draw before lot node group label tokens number place target shard slot"
    " fingerprint ids kept copies n_tokens lang_pred digest section distance a.b"
).split()


def generate_text(seed, length=80, language="north"):
    """Generate a deterministic text of ``length`` words."""
    rng = random.Random(f"{language} {seed}")
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(length)
    )
    return " ".join(map("".join, words))


LONG_TEXT = generate_text("long", 200_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "42 !?",
    "  Two WORDS É\x00\x1c ▁ 😀 東京\r\n",
    "a" * 5_000,
    LONG_TEXT,
]


def split_words(text):
    """Split on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def documents(spark, rows):
    """Build a DataFrame from (id, text, language, source) tuples, padding short ones with nulls."""
    return make_df(spark, "documents", rows)


def with_clashing_columns(df):
    """Add a string column for each name in ``CLASHING_COLUMNS`` missing from ``df``."""
    extra_columns = (
        lit("extra").alias(name) for name in CLASHING_COLUMNS if name not in df.columns
    )
    return df.select("*", *extra_columns)


def make_edge_case_documents(spark):
    """Build a DataFrame of edge-case texts with a duplicate row, a null id and clashing columns."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (None, EDGE_CASE_TEXTS[3]),
    ]
    return with_clashing_columns(documents(spark, rows))


def assert_passed_through(result, docs, *added_columns):
    """Assert that all input rows and columns are preserved and each added column appears once."""
    assert sorted(result.columns) == sorted({*docs.columns, *added_columns})
    passthrough = [f"`{name}`" for name in docs.columns if name not in added_columns]
    expected, actual = (
        sorted(df.select(*passthrough).collect(), key=repr) for df in (docs, result)
    )
    assert actual == expected
