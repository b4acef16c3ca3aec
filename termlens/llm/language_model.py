"""Document scoring with a context-mixing model and an add-one smoothed unigram baseline.

Both are fitted on all training texts. Word counts grow with the corpus, so they stay a DataFrame.
The number of common words is bounded, so those are broadcast and only rare words are joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from termlens.llm import arrays, context_mixing
from termlens.llm.byte_contexts import END_OF_TEXT
from termlens.llm.context_mixing import Predictors
from termlens.llm.frames import with_kernel_columns
from termlens.sources.scratch import materialize, materialize_and_measure

# Common words have a relative frequency of at least 1 / MAX_COMMON_WORDS, which bounds their
# number. They must also be at most MAX_COMMON_BYTES long.
MAX_COMMON_WORDS, MAX_COMMON_BYTES = 2**21, 24
# Bytes of text per batch when pre-aggregating word counts ahead of the Spark aggregation.
COUNTING_BYTES = 16 * arrays.SLICE_BYTES
# Every lookup rehashes all common words, so use larger slices to amortise the cost.
LOOKUP_BYTES = 8 * arrays.SLICE_BYTES


@dataclass(frozen=True)
class LanguageModel:
    """Bit predictors, training counts (``token``, ``uses``), token total and vocabulary size."""

    predictors: Predictors
    counts: DataFrame
    tokens: int
    distinct_tokens: int


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_size(batches, "text", COUNTING_BYTES):
        texts = batch["text"]
        words = [
            arrays.lowercase_words(texts[row_slice])[0]
            for row_slice in arrays.slices(texts)
        ]
        word_counts = pc.value_counts(pa.chunked_array(words))
        yield pa.record_batch(word_counts.flatten(), names=["token", "uses"])
        yield pa.record_batch(
            {"token": pa.array([END_OF_TEXT], texts.type), "uses": [len(texts)]}
        )
        pa.default_memory_pool().release_unused()


def fit_language_model(
    docs: DataFrame,
    contexts: tuple[tuple[int, int], ...] = context_mixing.CONTEXTS,
    *,
    text: str = "text",
) -> LanguageModel:
    """Fit the model on all texts. Tokens are ASCII-lowercased words plus an end-of-text token.

    Null texts are treated as empty, and rows are not deduplicated. Empty input gives an untrained
    model with probability 0.5 for every bit and an empty vocabulary.
    """
    counts, metrics = materialize_and_measure(
        docs.select(text)
        .toDF("text")
        .mapInArrow(_count_tokens, "token string, uses bigint")
        .groupBy("token")
        .agg(F.sum("uses").alias("uses")),
        tokens=zeroifnull(F.sum("uses")),
        distinct=count("*"),
    )
    predictors = context_mixing.fit_predictors(docs, contexts, text=text)
    return LanguageModel(predictors, counts, metrics["tokens"], metrics["distinct"])


def _lookup_common_tokens(texts: pa.Array, common: Broadcast) -> pa.Array:
    """Return each text's baseline contribution from common tokens, and its remaining tokens."""
    (words, counts), (common_tokens, log_counts) = (
        arrays.lowercase_words(texts),
        common.value,
    )
    tokens = pa.concat_arrays([words, pa.array([END_OF_TEXT], words.type)])
    tokens = tokens.take(
        np.insert(np.arange(len(words)), arrays.offsets(counts)[1:], len(words))
    )
    vocab_idx = pc.index_in(tokens, common_tokens).fill_null(-1).to_numpy()
    doc_idx = arrays.parent_indices(counts + 1)
    is_common = vocab_idx >= 0
    n_common = np.bincount(doc_idx[is_common], minlength=len(texts))
    return arrays.records(
        n_tokens=counts + 1,
        n_common=n_common,
        common_logs=np.bincount(
            doc_idx[is_common], log_counts[vocab_idx[is_common]], len(texts)
        )
        * 1.0,
        rare=arrays.lists(tokens.filter(~is_common), counts + 1 - n_common),
    )


def _broadcast_common_tokens(model: LanguageModel) -> Broadcast:
    is_common = col("uses") >= max(model.tokens / MAX_COMMON_WORDS, 2)
    common = model.counts.filter(
        is_common & (octet_length("token") <= MAX_COMMON_BYTES)
    ).toArrow()
    lookup = common["token"].combine_chunks(), np.log10(common["uses"].to_numpy() + 1)
    return model.counts.sparkSession.sparkContext.broadcast(lookup)


def score_documents(
    docs: DataFrame, model: LanguageModel, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score every row, replacing the text column with score columns.

    ``score`` is the log10 probability of the full text under context mixing, and ``bits_per_byte``
    is its code length. ``base_score`` is the log10 probability of its ``n_tokens`` tokens under the
    unigram baseline, trained on ``train_tokens`` tokens. ``n_known`` counts in-vocabulary tokens.

    Null and empty texts are scored as just end-of-text. Scores depend only on the text and model,
    so identical texts score the same. Duplicate rows are kept, and empty input returns no rows.
    """
    passthrough = struct(lit(0).alias("n_tokens"), "*").dropFields(text)
    df = (
        docs.drop("n_tokens")
        .select(passthrough, key, text)
        .toDF("row", "doc_id", "text")
    )
    schema = "n_tokens bigint, n_common bigint, common_logs double, rare array<string>"
    lookup_kernel = partial(
        _lookup_common_tokens, common=_broadcast_common_tokens(model)
    )
    df = with_kernel_columns(df, "text", lookup_kernel, schema, LOOKUP_BYTES)
    df = context_mixing.with_code_lengths(df, model.predictors)
    df = materialize(
        df.drop("text").withColumn("number", monotonically_increasing_id())
    )
    rare_stats = (
        df.select("number", explode("rare").alias("token"))
        .join(model.counts, "token")
        .groupBy("number")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("uses") + 1)).alias("rare_logs")
        )
    )
    log_count_sum = col("common_logs") + zeroifnull("rare_logs")
    log_denominator = math.log10(model.tokens + model.distinct_tokens + 1)
    scored = (
        col("row")
        .withField("n_tokens", col("n_tokens"))
        .withField("n_known", col("n_common") + zeroifnull("n_rare"))
        .withField("train_tokens", lit(model.tokens).cast("bigint"))
        .withField("base_score", log_count_sum - col("n_tokens") * log_denominator)
        .withField("score", -col("bits") * math.log10(2))
        .withField("bits_per_byte", col("bits") / col("n_bytes"))
    )
    return (
        df.join(rare_stats, "number", "left")
        .select(scored.alias("row"))
        .select("row.*")
    )
