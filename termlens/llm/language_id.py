"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's training sample. Each
phrase costs the bits needed to encode an offset into that sample, which estimates cross-entropy
and makes samples of different sizes comparable. The lowest-cost language is predicted.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from termlens.llm import arrays
from termlens.llm.cross_parsing import Blocks, count_phrases, build_automaton_edges
from termlens.llm.frames import make_text_udf, with_kernel_columns

UNDETERMINED = "und"
LETTER = r"\p{L}"
# Matches any run of characters other than letters and marks, except a single space.
NON_LETTERS = r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]"
# The per-language tables are rebuilt for every slice, so use larger slices to amortise the cost.
PARSE_SLICE_BYTES = 2 * arrays.SLICE_BYTES
# Texts above this fraction of the sample budget are used only if shorter ones leave room.
LONG_SHARE = 1 / 32

# Cross-validation folds. Each fold of a sample is parsed against the rest to measure its fit.
CV_FOLDS = 4
# Blocks with fewer phrases per byte are near-duplicates and not representative of unseen text.
COPY_RATE = 1 / 16
# A language's max phrases per byte is TOLERANCE times the USUAL_SHARE quantile of its block rates.
TOLERANCE, USUAL_SHARE = 1.25, 0.9
# Short texts are noisier, so a phrase count may exceed its limit by this multiple of sqrt(limit).
CHANCE_ROOTS = 1.5

AUTOMATON_SCHEMA = "lang string, size bigint, max_rate double, edges array<int>"
RESULT_SCHEMA = "lang_pred string, score double, bits_per_byte double, coverage double"


@dataclass(frozen=True)
class LanguageIdModel:
    """The trained ``languages`` in ascending order, and their broadcast automata.

    ``max_rates`` holds each language's maximum phrases per byte for long texts.
    """

    languages: tuple[str, ...]
    automata: Broadcast
    max_rates: tuple[float, ...]


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase and space-pad each text, collapsing runs of non-letters into a single space."""
    padded = pc.binary_join_element_wise(
        "", texts.fill_null("").cast(pa.string()), "", " "
    )
    normalized = pc.replace_substring_regex(pc.utf8_lower(padded), NON_LETTERS, " ")
    return normalized.cast(pa.binary()).to_pylist()


def _estimate_max_rate(sample: bytes) -> float:
    """Estimate a language's maximum phrases per byte by cross-validation on its sample.

    One synthetic block with no matches is included, so smaller samples get a looser threshold.
    """
    rates = [1.0]
    boundaries = sorted(
        {len(sample) * fold // CV_FOLDS for fold in range(CV_FOLDS + 1)}
    )
    for start, stop in pairwise(boundaries):
        held_out = Blocks.of_texts([sample[start:stop]])
        fold_rates = (
            count_phrases(
                held_out, build_automaton_edges(sample[:start] + sample[stop:])
            )
            / held_out.sizes
        )
        rates += fold_rates[fold_rates >= COPY_RATE].tolist()
    return TOLERANCE * np.quantile(rates, USUAL_SHARE)


def _fit_language(rows: pa.Table) -> pa.Table:
    # Texts end up separated by two spaces. No normalised text has those, so no phrase spans texts.
    sample = b"".join(normalize_texts(rows.sort_by("draw")["text"].combine_chunks()))
    metadata = {
        "lang": rows["lang"][:1],
        "size": [len(sample)],
        "max_rate": [_estimate_max_rate(sample)],
    }
    return pa.table({**metadata, "edges": [build_automaton_edges(sample).ravel()]})


def _sample_training_texts(
    labelled: DataFrame, max_rows: int, max_bytes: int, max_languages: int
) -> DataFrame:
    """Sample the training texts and return their ``lang`` and ``draw`` keys.

    Each language's texts are hashed into ``max_rows`` buckets, keeping one candidate per bucket.
    This avoids skew across languages and bounds the number of rows collected to the driver.
    """
    size = octet_length("text")
    candidate = F.min(struct(size > LONG_SHARE * max_bytes, "draw", size))
    buckets = labelled.filter(size <= max_bytes).groupBy(
        "lang", pmod("draw", max_rows).alias("lot")
    )
    candidates = (
        buckets.agg(candidate).drop("lot").limit(max_languages * max_rows + 1).collect()
    )
    if len({lang for lang, _ in candidates}) > max_languages:
        raise ValueError(f"there are more languages than max_languages={max_languages}")
    used_bytes, selected = Counter(), []
    for lang, (_, text_hash, length) in sorted(candidates):
        if used_bytes[lang] + length <= max_bytes:
            used_bytes[lang] += length
            selected.append({"lang": lang, "draw": text_hash})
    schema = pa.schema({"lang": pa.string(), "draw": pa.int64()})
    return labelled.sparkSession.createDataFrame(pa.Table.from_pylist(selected, schema))


def fit_language_id(
    docs: DataFrame,
    *,
    max_rows: int = 1024,
    max_bytes: int = 64 * 1024,
    max_languages: int = 256,
    lang: str = "lang",
    text: str = "text",
) -> LanguageIdModel:
    """Fit each language on up to ``max_rows`` full texts totalling at most ``max_bytes``.

    Texts are sampled by hash, so duplicates count once. Rows with no label, no letters or a text
    longer than ``max_bytes`` are skipped. More than ``max_languages`` labels raises ``ValueError``.
    Each language's automaton uses at most 36 bytes per byte of its sample.
    """
    labelled = docs.select(col(lang).cast("string"), text, xxhash64(text))
    labelled = (
        labelled.toDF("lang", "text", "draw").dropna().filter(col("text").rlike(LETTER))
    )
    sample_keys = broadcast(
        _sample_training_texts(labelled, max_rows, max_bytes, max_languages)
    )
    sample = labelled.join(sample_keys, ["lang", "draw"], "left_semi").distinct()
    fitted = (
        sample.groupBy("lang").applyInArrow(_fit_language, AUTOMATON_SCHEMA).toArrow()
    )
    names, sizes, max_rates, edges = fitted.sort_by("lang").columns
    automata = {
        name.as_py(): (size.as_py(), flat_edges.values.to_numpy().reshape(3, -1))
        for name, size, flat_edges in zip(names, sizes, edges, strict=True)
    }
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(automata)
    return LanguageIdModel(
        tuple(automata), broadcast_automata, tuple(max_rates.to_pylist())
    )


def _identify_batch(texts: pa.Array, automata: Broadcast) -> pa.Array:
    blocks = Blocks.of_texts(normalize_texts(texts))
    lengths = blocks.per_text(blocks.sizes)

    # The last candidate is the undetermined fallback, selected only when no language applies.
    phrases = np.tile(lengths, (len(automata.value) + 1, 1))
    bits = np.full(phrases.shape, np.finfo(float).max)
    for i, (size, edges) in enumerate(automata.value.values()):
        phrases[i] = blocks.per_text(count_phrases(blocks, edges))
        # A phrase is encoded as an offset into the sample, or as one of 256 literal bytes.
        bits[i] = phrases[i] * np.log2(size + 256)

    has_letter = pc.match_substring_regex(texts.fill_null(""), LETTER)
    is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(automata.value)
    best = np.where(is_scorable, bits.argmin(axis=0), len(automata.value))
    min_bits = bits.min(axis=0)
    return arrays.records(
        lang_pred=pa.array([*automata.value, UNDETERMINED]).take(best),
        score=is_scorable / np.exp2(min_bits - bits).sum(axis=0),
        bits_per_byte=pa.array(min_bits / lengths, mask=~is_scorable),
        coverage=1 - phrases[best, np.arange(len(texts))] / lengths,
    )


def identify_languages(
    docs: DataFrame, model: LanguageIdModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language predicted from each row's full text alone.

    ``score`` is that language's probability among the trained languages, and ``bits_per_byte`` is
    its cross-entropy. ``coverage`` is the fraction of bytes that extend a phrase, which is low if
    the text matches no trained language.

    Texts that are null or have no letters get ``und``, zero score and coverage, and null entropy,
    as does every text if the model is empty. Ties are broken by ascending language label.
    Duplicate rows get identical results, and empty input returns no rows.
    """
    kernel = partial(_identify_batch, automata=model.automata)
    return with_kernel_columns(docs, text, kernel, RESULT_SCHEMA, PARSE_SLICE_BYTES)


def _recognise_batch(
    texts: pa.Array,
    automata: Broadcast,
    max_rates: tuple[float, ...],
    min_coverage: float,
) -> pa.Array:
    blocks = Blocks.of_texts(normalize_texts(texts))
    counts = np.array(
        [count_phrases(blocks, edges) for _, edges in automata.value.values()]
    )
    phrases = blocks.per_text(counts.min(axis=0))
    sizes = blocks.sizes
    phrase_limit = blocks.per_text(np.take(max_rates, counts.argmin(axis=0)) * sizes)
    is_within_limit = phrases <= phrase_limit + CHANCE_ROOTS * np.sqrt(phrase_limit)
    has_min_coverage = 1 - phrases / blocks.per_text(sizes) >= min_coverage
    has_letter = pc.match_substring_regex(texts.fill_null(""), LETTER)
    return pc.and_(has_letter, pa.array(is_within_limit & has_min_coverage))


def is_recognised(
    model: LanguageIdModel, min_coverage: float = 0.4, *, text: str = "text"
) -> Column:
    """Return whether a text is in any trained language, even if it is too short to tell which.

    The text must fit nearly as well as the language's held-out sample, and reach ``min_coverage``.
    Each block is scored against its best-matching language, so texts may mix trained languages.
    An empty model only rejects texts with no letters.
    """
    if not model.languages:
        return coalesce(col(text).rlike(LETTER), lit(False))
    thresholds = {"max_rates": model.max_rates, "min_coverage": min_coverage}
    kernel = partial(_recognise_batch, automata=model.automata, **thresholds)
    return make_text_udf(kernel, "boolean", PARSE_SLICE_BYTES)(text)
