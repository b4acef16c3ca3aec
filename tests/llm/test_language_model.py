"""Tests for the context-mixing probability model and the word baseline's parity with SQL."""

import math
import random
import string
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from termlens.llm import byte_contexts, context_mixing, language_model, mixer, queries
from termlens.llm.context_mixing import with_code_lengths
from termlens.llm.mixer import DEFAULT_MIXER_CONFIG, MixerConfig
from tests.llm.bitwise import CONTEXT_BYTES, BitwiseModel, padded
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    open_tables,
    collect_rows,
)

SMALL_TABLES = ((1, 12), (3, 13), (5, 14))
TRAINING_ROWS = [(n, generate_text(n, 300)) for n in range(60)]


@pytest.fixture(scope="module")
def model(spark):
    return language_model.fit_language_model(
        documents(spark, TRAINING_ROWS), SMALL_TABLES
    )


def compute_encoded_bits(
    spark, predictors, texts, partitions=1, learning=DEFAULT_MIXER_CONFIG
):
    docs = documents(spark, enumerate(texts)).repartition(partitions)
    code_lengths = (
        with_code_lengths(docs, predictors, learning).select("doc_id", "bits").collect()
    )
    return [bits for _, bits in sorted(code_lengths)]


@pytest.mark.parametrize(
    "learning", [DEFAULT_MIXER_CONFIG, MixerConfig(step_bytes=1, rate=0.02)]
)
def test_scores_match_bitwise_reference(spark, learning):
    duplicate = generate_text("twice", 150)
    repetitive = "la " * 500
    train_texts = [
        *(generate_text(n, 200) for n in range(8)),
        duplicate,
        f"So {duplicate}",
        repetitive,
        repetitive,
        None,
        "",
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        generate_text("new", 100),
        generate_text(1, 30, "east") * 4,
        duplicate,
        repetitive + repetitive,
    ]
    texts += [
        f"{duplicate[:400]}?{duplicate[400:]}",
        duplicate[:300],
        duplicate[700:].upper(),
    ]
    docs = documents(spark, enumerate(train_texts))
    reference = BitwiseModel(train_texts, (1, 4))
    predictors = context_mixing.fit_predictors(docs, ((1, 6), (4, 8)))
    expected = [reference.bits(text, learning) for text in texts]
    assert compute_encoded_bits(
        spark, predictors, texts, learning=learning
    ) == pytest.approx(expected, rel=1e-9)


def test_unseen_phrase_compresses_well_when_repeated(spark, model):
    phrase = "quick zebra jumps: 314159"
    single_bits, repeated_bits = compute_encoded_bits(
        spark, model.predictors, [phrase, phrase * 400]
    )
    assert single_bits > 6 * len(phrase)
    assert repeated_bits < 0.2 * 400 * len(phrase)


def test_only_duplicate_documents_have_low_bits_per_byte(spark):
    rows = [*TRAINING_ROWS, *((-1 - n, text) for n, text in TRAINING_ROWS[:10])]
    docs = documents(spark, rows)
    scored_rows = language_model.score_documents(
        docs, language_model.fit_language_model(docs)
    ).collect()
    assert all((row.bits_per_byte < 0.5) == (row.doc_id < 10) for row in scored_rows)
    reference = BitwiseModel([text for _, text in rows], (1, 3, 5))
    for row in sorted(scored_rows)[18:22]:
        assert row.score == pytest.approx(
            -reference.bits(dict(rows)[row.doc_id]) * math.log10(2)
        )


def test_probabilities_of_distinct_texts_sum_to_just_below_one(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 2))) for _ in range(4000)]
    predictors = context_mixing.fit_predictors(
        documents(spark, enumerate(texts)), SMALL_TABLES
    )
    assert (
        0.95
        < sum(
            2**-bits
            for bits in compute_encoded_bits(spark, predictors, sorted(set(texts)))
        )
        <= 1
    )


def test_unseen_text_in_training_language_compresses_best(spark, model):
    in_domain = generate_text("unseen", 200)
    texts = [
        in_domain,
        generate_text(1, 200, "south"),
        "".join(random.Random(1).sample(in_domain, len(in_domain))),
    ]
    bits_and_texts = zip(
        compute_encoded_bits(spark, model.predictors, texts), texts, strict=True
    )
    bits_per_byte = [bits / len(text.encode()) for bits, text in bits_and_texts]
    assert bits_per_byte[0] < 2 < 4 < min(bits_per_byte[1:])


def test_mixer_and_probability_map_both_adapt_online(spark, model):
    both, mixer_only, neither = (
        compute_encoded_bits(
            spark, model.predictors, [generate_text(1, 500, "south")], learning=config
        )
        for config in (
            MixerConfig(),
            MixerConfig(map_inertia=1e12),
            MixerConfig(rate=0, map_inertia=1e12),
        )
    )
    assert both < mixer_only < neither


def test_scores_are_independent_of_partitioning_and_batching(spark, model, monkeypatch):
    texts = [generate_text(f"split {n}", 40 * n) for n in range(20)]
    expected = compute_encoded_bits(spark, model.predictors, texts)
    for name, value in {
        "PAGE_CONTEXTS": 2,
        "FLUSH_BYTES": 1,
        "COUNTING_BYTES": 5000,
    }.items():
        monkeypatch.setattr(byte_contexts, name, value)
    for name, value in {"BATCH_BYTES": 15_000, "READ_BYTES": 3000}.items():
        monkeypatch.setattr(context_mixing, name, value)
    monkeypatch.setattr(mixer, "GROUP_BYTES", 48)
    repartitioned_df = documents(spark, TRAINING_ROWS).repartition(5)
    predictors = context_mixing.fit_predictors(repartitioned_df, SMALL_TABLES)
    assert compute_encoded_bits(spark, predictors, texts, partitions=3) == expected


def test_partial_counts_sum_correctly_across_flushes(monkeypatch):
    texts = [*EDGE_CASE_TEXTS[:-1], "\0" * 9, *(text for _, text in TRAINING_ROWS[:9])]
    expected = Counter()
    for data in map(padded, texts):
        expected.update(data[i - 3 : i + 1] for i in range(CONTEXT_BYTES, len(data)))
    monkeypatch.setattr(byte_contexts, "COUNTING_BYTES", 1000)
    monkeypatch.setattr(byte_contexts, "FLUSH_BYTES", 3000)
    batch = pa.record_batch({"text": pa.array(texts)})
    output_batches = list(byte_contexts.count_followers(iter([batch]), [3]))
    actual = Counter()
    for row in pa.Table.from_batches(output_batches).to_pylist():
        context = row["context"].to_bytes(8, "little")[:3]
        actual.update(
            {
                context + bytes([packed % 256]): packed >> 8
                for packed in row["followers"]
            }
        )
    assert len(output_batches) > 2
    assert actual == expected


def test_batched_scores_match_per_text_reference(spark, model):
    texts = [
        generate_noise(n, string.ascii_lowercase + " ", 5 * (n % 200))
        for n in range(700)
    ]
    reference = BitwiseModel([text for _, text in TRAINING_ROWS], (1, 3, 5))
    expected = [reference.bits(text) for text in texts[::37]]
    assert compute_encoded_bits(spark, model.predictors, texts)[::37] == pytest.approx(
        expected, rel=1e-9
    )


def generate_noise(seed, alphabet, length):
    """Generate synthetic random text in which nearly every high-order context is unique."""
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_unrelated_contexts_do_not_share_counts(spark):
    texts = [generate_text("unseen", 200)]
    bits = []
    for length in (0, 100_000):
        # After the start of the document, the digits share no context with the prose.
        rows = [*TRAINING_ROWS, (-1, "0" + generate_noise(1, string.digits, length))]
        predictors = context_mixing.fit_predictors(documents(spark, rows), SMALL_TABLES)
        bits.append(compute_encoded_bits(spark, predictors, texts))
    assert bits[0] == bits[1]


def test_all_contexts_are_retained_and_used_regardless_of_broadcast_size(spark):
    train_texts = [
        generate_text(1, 300),
        generate_noise(2, string.ascii_lowercase, 5_000),
    ]
    texts = [
        *train_texts,
        *train_texts,
        generate_text(2, 50),
        generate_noise(3, string.ascii_lowercase, 500),
        "",
        None,
    ]
    padded_texts = ["\n" * 7 + text for text in train_texts]
    expected_contexts = {
        data[end - order : end]
        for data in map(str.encode, padded_texts)
        for end in range(7, len(data) + 1)
        for order in (0, 3, 7)
    }
    results = []
    for bits in (0, 8, 20):
        contexts = ((0, bits), (3, bits), (7, bits))
        predictors = context_mixing.fit_predictors(
            documents(spark, enumerate(train_texts)), contexts
        )
        assert predictors.counts.count() == len(expected_contexts)
        assert len(predictors.common.value.keys) <= 3 * 2**bits * 2
        results.append(compute_encoded_bits(spark, predictors, texts))
    assert results[0] == results[1] == results[2]


def test_texts_are_shuffled_once(spark, model):
    plan = get_executed_plan(
        with_code_lengths(documents(spark, TRAINING_ROWS), model.predictors)
    )
    assert plan.count("ReusedExchange") == 1


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    rows = language_model.score_documents(docs, model).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert (
            row.n_tokens
            == len(
                split_words(EDGE_CASE_TEXTS[3 if row.doc_id is None else row.doc_id])
            )
            + 1
        )
        assert -math.inf < row.score < 0
        assert row["a.b"] == row.number == "extra"
    assert (
        len({(row.score, row.base_score) for row in rows if row.doc_id in (0, 1, 2)})
        == 1
    )
    assert (
        collect_rows(language_model.score_documents(documents(spark, []), model)) == []
    )


def test_model_fit_on_empty_corpus_uses_eight_bits_per_byte(spark):
    model = language_model.fit_language_model(documents(spark, []), SMALL_TABLES)
    scored_df = language_model.score_documents(documents(spark, [(1, "a b")]), model)
    metrics = collect_rows(
        scored_df, "n_known", "train_tokens", "base_score", "bits_per_byte"
    )
    assert metrics == [(0, 0, 0, 8)]


def test_document_likelihoods(spark, small_dir):
    db = open_tables(small_dir)
    scored_df = queries.document_likelihoods(spark, small_dir)
    db.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    assert_matches_sql(
        scored_df.drop("score", "bits_per_byte"), db, queries.WORD_BASELINE_SQL
    )
    assert scored_df.filter("held_out").approxQuantile("bits_per_byte", [0.5], 0)[0] < 3
