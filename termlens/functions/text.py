"""Column expressions for tokenizing text.

Text is split on spaces and line feeds only. Each piece is lowercased and stripped of leading and
trailing non-letters, so ``2Pac`` becomes ``pac``, ``don't`` is unchanged and ``123`` is dropped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    replace,
    split,
)

SEPARATOR = r"[ \n]"
LETTER = r"\p{L}"
TOKEN = r"\p{L}(?:[^ \n]*\p{L})?"
# Anchored at the start of a piece, so that a long run without letters is scanned only once.
PIECE_WITH_LETTER = r"(?<![^ \n])[^ \n\p{L}]*+\p{L}[^ \n]*+"

# One-to-one mappings for letters whose Unicode lowercase is two characters or context-dependent.
LOWERCASE_OVERRIDES = {"İ": "i", "Σ": "σ"}


def lowercase(text: Column | str) -> Column:
    """Lowercase text with a one-to-one, context-independent character mapping."""
    for upper, lower in LOWERCASE_OVERRIDES.items():
        text = replace(text, lit(upper), lit(lower))
    return F.lower(text)


def pieces(text: Column | str) -> Column:
    """Split text on separators without normalizing it, keeping empty strings."""
    return split(text, SEPARATOR)


def extract_raw_tokens(text: Column | str) -> Column:
    """Extract the pieces that contain a letter, without normalizing them."""
    return regexp_extract_all(text, lit(PIECE_WITH_LETTER), 0)


def normalize(piece: Column | str) -> Column:
    """Normalize a piece to its token, or to an empty string if it has no letters."""
    return regexp_extract(lowercase(piece), TOKEN, 0)


def tokens(text: Column | str) -> Column:
    """Tokenize text in a single pass, preserving token order."""
    return regexp_extract_all(lowercase(text), lit(TOKEN), 0)


def has_token(text: Column | str) -> Column:
    """Check whether text contains a token, short-circuiting at the first letter."""
    return regexp_like(text, lit(LETTER))


def first_words(term: str, count: Column | int = 1) -> Column:
    """Return the first ``count`` words of a term."""
    return call_function("substring_index", col(term), lit(" "), lit(count))


def last_words(term: str, count: Column | int = 1) -> Column:
    """Return the last ``count`` words of a term."""
    return first_words(term, -count)
