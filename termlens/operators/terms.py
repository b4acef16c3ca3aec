"""Explode texts into pieces, tokens and terms. A term is an n-gram of tokens from one text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    posexplode,
    size,
)

from termlens.functions.text import extract_raw_tokens, normalize, pieces, tokens


def explode_pieces(
    docs: DataFrame, keep_cols: Sequence[str] = (), text: str = "lyrics"
) -> DataFrame:
    """Return one row per delimited ``piece``, including empty ones, with its 1-based ``pos``."""
    return _explode_with_position(docs, keep_cols, pieces(text))


def explode_tokens(
    docs: DataFrame, keep_cols: Sequence[str] = (), text: str = "lyrics"
) -> DataFrame:
    """Return one row per ``token``, with its 1-based ``pos`` and source ``piece``."""
    return _explode_with_position(docs, keep_cols, extract_raw_tokens(text)).withColumn(
        "token", normalize("piece")
    )


def count_token_spellings(docs: DataFrame, text: str = "lyrics") -> DataFrame:
    """Return each distinct raw spelling (``piece``) with its normalized ``token`` and ``total``."""
    raw_tokens = docs.select(explode(extract_raw_tokens(text)).alias("piece"))
    counts = raw_tokens.groupBy("piece").agg(count("*").alias("total"))
    return counts.select("piece", normalize("piece").alias("token"), "total")


def _explode_with_position(
    docs: DataFrame, keep_cols: Sequence[str], parts: Column
) -> DataFrame:
    exploded = docs.select(*keep_cols, posexplode(parts).alias("pos", "piece"))
    return exploded.withColumn("pos", col("pos") + 1)


def window_columns(window_size: int) -> list[str]:
    """Return the names of the columns that ``token_windows`` adds."""
    return [f"word_{offset}" for offset in range(window_size)]


def token_windows(
    docs: DataFrame,
    window_size: int,
    keep_cols: Sequence[str] = (),
    text: str = "lyrics",
) -> DataFrame:
    """Return a sliding window of ``window_size`` tokens per token, null-padded past the text's end.

    This zips shifted copies of the token array. Unlike a lambda over positions, it supports code
    generation and cannot cause Spark to re-tokenize the text for every token.
    """
    shifted = [
        F.slice("tokens", offset + 1, size("tokens")).alias(name)
        for offset, name in enumerate(window_columns(window_size))
    ]
    tokenized = docs.select(*keep_cols, tokens(text).alias("tokens"))
    return tokenized.select(*keep_cols, inline(arrays_zip(*shifted)))


def explode_terms(
    docs: DataFrame,
    ns: Sequence[int],
    keep_cols: Sequence[str] = (),
    text: str = "lyrics",
) -> DataFrame:
    """Return one row of ``n`` and ``term`` per occurrence, for all n-gram sizes in one pass."""
    if tuple(ns) == (1,):
        return docs.select(
            *keep_cols, lit(1).alias("n"), explode(tokens(text)).alias("term")
        )
    terms = array(*(_concat_words(window_columns(n)) for n in ns))
    return (
        token_windows(docs, max(ns), keep_cols, text)
        .select(*keep_cols, posexplode(terms).alias("slot", "term"))
        .filter(col("term").isNotNull())
        .select(*keep_cols, lit(list(ns))[col("slot")].alias("n"), "term")
    )


def _concat_words(words: Sequence[str]) -> Column:
    """Concatenate the word columns with spaces, returning null if any is null."""
    return concat(words[0], *(part for word in words[1:] for part in (lit(" "), word)))
