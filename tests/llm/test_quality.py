"""Tests for the quality classifier on held-out documents."""

import math
import re

import pytest
import xxhash

from termlens.llm import queries
from termlens.llm.quality import TrainingConfig, fit_quality, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, collect_rows

LABEL_SCHEMA = "doc_id bigint, quality int"
FAST_TRAINING = TrainingConfig(buckets=2**14, steps=2_000)


def make_example(seed):
    """Generate synthetic text. Every third seed gives low-quality text: all caps or a repeated word."""
    text = generate_text(seed, 40)
    if seed % 3:
        return text
    return text.upper().replace(" ", "!! ") if seed % 2 else f"{text.split()[0]} " * 40


@pytest.fixture(scope="module")
def labelled(spark):
    docs = documents(
        spark,
        [
            *((n, make_example(n)) for n in range(150)),
            (1, make_example(1)),
            (150, None),
        ],
    )
    edge_case_labels = [(1, 1), (2, None), (4, 7), (None, 0), (999, 0), (150, 0)]
    return docs, make_df(
        spark,
        LABEL_SCHEMA,
        [*((n, int(n % 3 > 0)) for n in range(150)), *edge_case_labels],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality(*labelled, FAST_TRAINING)


def test_classifies_held_out_documents_correctly(spark, model):
    held_out_df = documents(spark, [(n, make_example(n)) for n in range(1000, 1090)])
    rows = score_quality(held_out_df, model).collect()
    assert all(row.predicted == (row.doc_id % 3 > 0) for row in rows)


def gram_hash(gram):
    value = 0
    for character in gram:
        value = (value + ord(character)) % 2**64
        # The shifts and multipliers of the SplitMix64 finalizer.
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * multiplier % 2**64
    return value


def reference_score(text, logits):
    """Compute the softmax of the mean word and n-gram logits without vectorization."""
    words, hashes = re.findall(r"[^\x20\x09-\x0D]+", text or ""), []
    tokens = [
        "\t" if words[i - 1 : i] == [word] else word for i, word in enumerate(words)
    ]
    for token in [*tokens, "\n"]:
        hashes.append(xxhash.xxh3_64_intdigest(token.encode()))
        for length in FAST_TRAINING.gram_lengths:
            ngrams = (
                f" {token} "[i : i + length] for i in range(len(token) + 3 - length)
            )
            hashes += map(gram_hash, ngrams)
    neg_logit, pos_logit = (
        sum(row[h % FAST_TRAINING.buckets] for h in hashes) / len(hashes)
        for row in logits
    )
    return math.exp(pos_logit) / (math.exp(pos_logit) + math.exp(neg_logit))


def test_scores_match_reference_forward_pass(spark, model):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(make_example(n) + make_example(n + 1)[:150] for n in range(2000, 2012)),
    ]
    scored_rows = sorted(
        score_quality(documents(spark, enumerate(texts)), model).collect()
    )
    expected = [reference_score(text, model.logits.value.tolist()) for text in texts]
    assert [row.score for row in scored_rows] == pytest.approx(expected, rel=1e-9)


def test_training_does_not_depend_on_partitioning(labelled, model):
    retrained_model = fit_quality(
        *(df.repartition(3) for df in labelled), FAST_TRAINING
    )
    assert (retrained_model.logits.value == model.logits.value).all()


def test_long_text_is_not_truncated(spark, model):
    prefix = generate_text("start", 500)
    docs = documents(spark, [(0, prefix), (1, f"{prefix} {make_example(3) * 400}")])
    assert collect_rows(score_quality(docs, model), "doc_id", "predicted") == [
        (0, 1),
        (1, 0),
    ]


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    result = score_quality(docs, model)
    assert_passed_through(result, docs, "score", "predicted")
    scores = dict(collect_rows(result, "doc_id", "score"))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1] == scores[2]
    assert scores[3] == scores[None]
    assert collect_rows(score_quality(documents(spark, []), model)) == []


@pytest.mark.parametrize("bound", [{"max_rows": 0}, {"max_bytes": 10}])
def test_empty_training_sample_scores_half_and_threshold_is_inclusive(labelled, bound):
    docs, labels = labelled
    model = fit_quality(
        docs.dropna(subset="text"), labels, TrainingConfig(buckets=16, **bound)
    )
    assert set(collect_rows(score_quality(docs, model, 0.5), "score", "predicted")) == {
        (0.5, 1)
    }


def test_document_quality(spark, medium_dir):
    labels = queries.read_table(spark, medium_dir, "labels")
    held_out_df = (
        queries.document_quality(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    outcomes = collect_rows(held_out_df, "quality", "predicted")
    assert len(outcomes) > 50
    assert sum(label == predicted for label, predicted in outcomes) >= 0.97 * len(
        outcomes
    )
