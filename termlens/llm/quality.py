"""Quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Each word and its character n-grams are hashed to learned embeddings. These are mean-pooled per
document and passed to a softmax layer that predicts the label. Both layers are trained jointly by
stochastic gradient descent on a bounded sample. Scoring needs no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from termlens.llm import arrays
from termlens.llm.frames import make_text_udf, with_prefix_sum
from termlens.sources.scratch import materialize, release
from termlens.sources.sizes import estimate_costly_step_partitions

LABELS = (0, 1)
# Sentinel tokens are whitespace, so they cannot collide with words. END terminates every text.
# DITTO replaces a consecutive duplicate word, since mean pooling would otherwise hide repetition.
END, DITTO = "\n", "\t"
FEATURE_BAG_SCHEMA = "buckets array<int>, shares array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sample limits for the classifier.

    Attributes:
        max_rows: Maximum number of labelled training documents, sampled by a seeded hash.
        max_bytes: Maximum total text size of the sample. Texts are never truncated.
        buckets: Number of hash buckets for words and n-grams.
        dimensions: Embedding dimension.
        gram_lengths: Character n-gram lengths, including a boundary marker at each end of a word.
        steps: Number of single-document SGD steps, capped at ``max_epochs`` epochs.
        rate: Initial learning rate, which decays linearly to 0.
    """

    max_rows: int = 4_000
    max_bytes: int = 16 * 1024**2
    buckets: int = 2**18
    dimensions: int = 8
    gram_lengths: tuple[int, ...] = (2, 3, 4)
    steps: int = 12_000
    max_epochs: int = 20
    rate: float = 0.3
    seed: int = 1


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. ``logits`` holds each bucket's embedding times the output weights."""

    training: TrainingConfig
    logits: Broadcast

    def score(self, text: Column | str = "text") -> Column:
        """Return the predicted probability of label 1."""
        kernel = partial(_predict_scores, logits=self.logits, training=self.training)
        return make_text_udf(kernel, "double")(text)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the token ids that index into it, and the token count per text."""
    words, counts = arrays.words(texts)
    encoded = words.dictionary_encode()
    offsets = arrays.offsets(counts)
    vocabulary = pa.concat_arrays(
        [encoded.dictionary.cast(pa.string()), pa.array([END, DITTO])]
    )
    end_id = len(vocabulary) - 2
    ditto_id = len(vocabulary) - 1
    token_ids = np.insert(encoded.indices.to_numpy(), offsets[1:], end_id)
    token_ids[1:][
        (token_ids[1:] == token_ids[:-1]) & (token_ids[1:] != end_id)
    ] = ditto_id
    return vocabulary, token_ids, counts + 1


def _hash_features(
    tokens: pa.Array, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Hash tokens and their n-grams, returning each feature's bucket and source token index."""
    padded = pc.binary_join_element_wise("", tokens, "", " ")
    code_points = np.frombuffer(
        str(arrays.to_utf8_buffers(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    token_idx = arrays.parent_indices(pc.utf8_length(padded).to_numpy())
    hash_parts = [arrays.hash_strings(tokens)]
    idx_parts = [np.arange(len(tokens))]
    ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
    for length in range(1, max(training.gram_lengths, default=0) + 1):
        ngram_hashes = arrays.mix64(ngram_hashes[:-1] + code_points[length - 1 :])
        if length in training.gram_lengths:
            is_within_token = token_idx[: len(ngram_hashes)] == token_idx[length - 1 :]
            hash_parts.append(ngram_hashes[is_within_token])
            idx_parts.append(token_idx[: len(ngram_hashes)][is_within_token])
    return (np.concatenate(hash_parts) % training.buckets).astype(
        np.int32
    ), np.concatenate(idx_parts)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _predict_scores(
    texts: pa.Array, logits: Broadcast, training: TrainingConfig
) -> pa.Array:
    vocabulary, token_ids, counts = _tokenize(texts)
    buckets, token_idx = _hash_features(vocabulary, training)
    text_starts = arrays.offsets(counts)[:-1]

    def sum_per_text(values: np.ndarray | None) -> np.ndarray:
        return np.add.reduceat(np.bincount(token_idx, values)[token_ids], text_starts)

    logit_sums = np.array(
        [sum_per_text(label_logits[buckets]) for label_logits in logits.value]
    )
    return pa.array(_softmax(logit_sums / sum_per_text(None))[LABELS.index(1)])


def _bags(texts: pa.Array, training: TrainingConfig) -> pa.Array:
    """Return each text's distinct feature ``buckets`` and their relative frequency, ``shares``."""
    all_buckets, all_freqs = [], []
    for i in range(len(texts)):
        vocabulary, token_ids, _ = _tokenize(texts[i : i + 1])
        buckets, token_idx = _hash_features(vocabulary, training)
        buckets, inverse = np.unique(buckets, return_inverse=True)
        counts = np.bincount(
            inverse, np.bincount(token_ids, minlength=len(vocabulary))[token_idx]
        )
        all_buckets.append(buckets)
        all_freqs.append((counts / counts.sum()).astype(np.float32))
    return arrays.records(buckets=pa.array(all_buckets), shares=pa.array(all_freqs))


def _train_sgd(
    examples: list[tuple[np.ndarray, np.ndarray, int]], training: TrainingConfig
) -> np.ndarray:
    """Train on one document at a time, and return the logits by label and bucket.

    Embedding updates are scaled so that the step size of the mean is independent of text length.
    """
    rng = np.random.default_rng(training.seed)
    shape = (training.buckets, training.dimensions)
    embeddings = (rng.uniform(-1, 1, shape) / training.dimensions).astype(np.float32)
    output_weights = np.zeros((len(LABELS), training.dimensions), np.float32)
    epochs = [rng.permutation(len(examples)) for _ in range(training.max_epochs)]
    order = np.concatenate(epochs)[: training.steps]
    for step, example_idx in enumerate(order):
        buckets, freqs, label = examples[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        error = _softmax(output_weights @ mean)
        error[label] -= 1
        error *= training.rate * (1 - step / len(order))
        embeddings[buckets] = vectors - np.outer(
            freqs / (freqs @ freqs), error @ output_weights
        )
        output_weights -= np.outer(error, mean)
    return output_weights @ embeddings.T


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Sample up to ``max_rows`` documents, with ``label``, ``text`` and the sort key ``draw``."""
    valid_labels = labels.filter(col("label").isin(*LABELS)).distinct()
    valid_labels = valid_labels.join(docs.select("id"), "id", "left_semi")
    sort_key = xxhash64(lit(training.seed), "id")
    sampled_labels = valid_labels.orderBy(sort_key, "id", "label").limit(
        training.max_rows
    )
    sampled_docs = docs.join(broadcast(sampled_labels), "id").distinct()
    return sampled_docs.withColumn(
        "draw", xxhash64(lit(training.seed), "id", "label", "text")
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Train a binary classifier that predicts label 0 or 1 from the text alone.

    Other labels, null labels and labels with no matching document are ignored, and rows are
    deduplicated. Null text is treated as empty. With no labels, every score is 0.5. Training is
    deterministic.
    """
    docs = docs.select(key, coalesce(text, lit(""))).toDF("id", "text")
    labels = labels.select(key, col(label).try_cast("int")).toDF("id", "label")
    size = octet_length("text")
    sample = materialize(
        _sample_training_docs(docs, labels, training).filter(size <= training.max_bytes)
    )
    capped = with_prefix_sum(sample, size).filter(
        col("before") + size <= training.max_bytes
    )
    bag = make_text_udf(partial(_bags, training=training), FEATURE_BAG_SCHEMA)(
        "text"
    ).alias("bag")
    bags = capped.repartition(estimate_costly_step_partitions(sample)).select(
        "draw", "label", bag
    )
    features = bags.select("draw", "label", "bag.*").toArrow()
    release(sample)
    examples = [
        (
            features["buckets"][i].values.to_numpy(),
            features["shares"][i].values.to_numpy(),
            LABELS.index(features["label"][i].as_py()),
        )
        for i in pc.sort_indices(features["draw"]).to_pylist()
    ]
    logits = _train_sgd(examples, training)
    return QualityModel(training, docs.sparkSession.sparkContext.broadcast(logits))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, *, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, 1 if ``score >= threshold``.

    The score depends only on the full text, so duplicate rows get the same score. Null and empty
    texts are scored on the end-of-text token alone. Empty input returns no rows.
    """
    score = model.score(text)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )
