"""Tests for cross-parsing language ID, against substring search and on held-out documents."""

import math
import operator

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termlens.llm import cross_parsing, language_id, queries
from termlens.llm.language_id import fit_language_id, identify_languages
from tests.llm.corpus import (
    SYLLABLES,
    assert_passed_through,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def model(spark):
    sizes = {"north": 300, "south": 30, "east": 1}
    rows = [
        (n, generate_text(n, 40, lang), lang)
        for lang, size in sizes.items()
        for n in range(size)
    ]
    edge_cases = [
        (1, None, "null"),
        (2, "123", "digits"),
        (3, "no label", None),
        *rows[:1] * 200,
    ]
    return fit_language_id(documents(spark, rows + edge_cases))


@given(st.text("abc", max_size=30), st.text("abc", max_size=5))
def test_suffix_automaton_matches_substring_search(sample, pattern):
    transitions = cross_parsing.build_suffix_automaton(sample.encode())
    state = 0
    for byte in pattern.encode():
        state = None if state is None else transitions[state].get(byte)
    assert (state is not None) == (pattern in sample)
    assert len(transitions) <= 2 * len(sample) + 1


def reference_phrase_lengths(data, sample):
    """Yield the phrase lengths of a greedy parse of the whole input, using substring search."""
    start = 0
    while start < len(data):
        stop = start + 1
        while stop < len(data) and data[start : stop + 1] in sample:
            stop += 1
        yield stop - start
        start = stop


PERIODIC_TEXTS = st.builds(
    operator.mul, st.text("abc", max_size=5), st.integers(1, 300)
)
PIECEWISE_PERIODIC_BYTES = (
    st.lists(PERIODIC_TEXTS, min_size=1, max_size=3).map("".join).map(str.encode)
)


@settings(deadline=None)
@given(
    PIECEWISE_PERIODIC_BYTES,
    st.lists(PIECEWISE_PERIODIC_BYTES.filter(len), min_size=1, max_size=3),
)
def test_block_boundaries_do_not_split_phrases_in_periodic_text(sample, texts):
    blocks = cross_parsing.Blocks.of_texts(texts)
    phrase_counts = blocks.per_text(
        cross_parsing.count_phrases(blocks, cross_parsing.build_automaton_edges(sample))
    )
    assert phrase_counts.tolist() == [
        len(list(reference_phrase_lengths(text, sample))) for text in texts
    ]


def test_parse_costs_and_predictions_match_substring_search(spark):
    lengths = {"north": (400, 300), "south": (150,), "east": (90, 5, 20)}
    train_texts = {
        lang: [generate_text(n, n, lang) for n in lengths[lang]] for lang in lengths
    }
    rows = [
        (0, text, lang)
        for lang, lang_texts in train_texts.items()
        for text in lang_texts
    ]
    samples = {
        lang: f" {'  '.join(lang_texts)} ".encode()
        for lang, lang_texts in train_texts.items()
    }
    texts = [
        generate_text(-n, 30 * n + 1, lang) for n in range(5) for lang in SYLLABLES
    ]
    texts += [
        f"{train_texts['north'][0][500:1800]} {generate_text(n, 70 * n, 'south')}"
        for n in range(1, 8)
    ]
    expected, max_phrase_length = [], 0
    for text in texts:
        data = f" {' '.join(text.split())} ".encode()
        parses = {
            lang: list(reference_phrase_lengths(data, sample))
            for lang, sample in samples.items()
        }
        costs = {
            lang: len(parses[lang]) * math.log2(len(samples[lang]) + 256)
            for lang in parses
        }
        expected.append(
            (min(costs, key=costs.get), pytest.approx(min(costs.values()) / len(data)))
        )
        max_phrase_length = max(max_phrase_length, *parses["north"])
    model = fit_language_id(documents(spark, rows))
    predictions = sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )
    assert [(row.lang_pred, row.bits_per_byte) for row in predictions] == expected
    assert max_phrase_length > 4 * cross_parsing.BLOCK_BYTES
    assert {row.lang_pred for row in predictions[-7:]} == {"north", "south"}


def test_samples_whole_texts_within_byte_and_row_limits(spark):
    rows = [
        (n, generate_text(n, 300).replace(" ", "").replace("ö", "o")[:1000], "a")
        for n in range(40)
    ]
    docs = documents(spark, [*rows, (0, "x" * 9000, "too long")])
    for limits, num_texts in [
        ({"max_bytes": 5500}, 5),
        ({"max_bytes": 8000, "max_rows": 3}, 3),
    ]:
        automata = fit_language_id(docs, **limits).automata.value
        assert {lang: size for lang, (size, _) in automata.items()} == {
            "a": num_texts * 1002
        }


@pytest.mark.parametrize("texts", [1, 3, 10, 100])
def test_recognition_threshold_adapts_to_sample_size(spark, texts):
    model = fit_language_id(
        documents(spark, [(n, generate_text(n, 150), "north") for n in range(texts)])
    )
    held_out = [generate_text(-n, 150) for n in range(1, 11)]
    docs = documents(spark, enumerate([*held_out, *(text[::-1] for text in held_out)]))
    recognised_df = docs.filter(language_id.is_recognised(model, min_coverage=0))
    assert collect_rows(recognised_df, "doc_id") == [(n,) for n in range(10)]


def test_predictions_are_robust_to_class_imbalance(spark, model):
    rows = [
        (n, generate_text(-n, 8, lang).upper() + "!", lang)
        for lang in SYLLABLES
        for n in range(1, 30)
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert model.languages == ("east", "north", "south")
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in predictions
    )


def test_unknown_script_is_not_recognised(spark, model):
    docs = documents(
        spark, enumerate([generate_text("own", 3), "καλημέρα κόσμε", "42", None])
    )
    assert collect_rows(docs.filter(language_id.is_recognised(model)), "doc_id") == [
        (0,)
    ]


@pytest.mark.parametrize("unlearned", ["de", "en", "es", "fr"])
def test_unseen_language_in_known_script_is_not_recognised(
    spark, medium_dir, unlearned
):
    docs = queries.read_table(spark, medium_dir, "documents")
    known_df = docs.filter(docs.lang != unlearned)
    is_recognised = language_id.is_recognised(
        fit_language_id(known_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = known_df.filter("doc_id % 2 = 1").filter(
        known_df.text.rlike(language_id.LETTER)
    )
    unseen_df = docs.filter(docs.lang == unlearned).filter("length(text) >= 300")
    assert held_out_df.filter(is_recognised).count() >= 0.99 * held_out_df.count()
    assert unseen_df.filter(is_recognised).count() < 0.05 * unseen_df.count()


def test_short_and_mixed_language_texts_are_recognised(spark, model):
    texts = [generate_text(-n, n, lang) for n in range(1, 9) for lang in SYLLABLES]
    texts.append(
        f"{generate_text('first', 200)} {generate_text('second', 200, 'south')}"
    )
    assert (
        documents(spark, enumerate(texts))
        .filter(~language_id.is_recognised(model))
        .isEmpty()
    )


def test_identify_languages_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    result = identify_languages(docs, model)
    assert_passed_through(
        result, docs, "lang_pred", "score", "bits_per_byte", "coverage"
    )
    undetermined = collect_rows(result.filter("lang_pred = 'und'"), "doc_id", "score")
    assert undetermined == [(0, 0), (1, 0), (2, 0), (4, 0)]
    assert collect_rows(identify_languages(documents(spark, []), model)) == []


def test_handles_ties_too_many_labels_and_no_labels(spark):
    duplicate_docs = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    for train_df, expected in [
        (duplicate_docs, ("a", 0.5)),
        (documents(spark, []), ("und", 0)),
    ]:
        predictions = identify_languages(duplicate_docs, fit_language_id(train_df))
        assert collect_rows(predictions, "lang_pred", "score") == [expected] * 2
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_id(duplicate_docs, max_languages=1)


def test_document_languages_held_out_accuracy(spark, medium_dir, medium_db):
    languages = dict(medium_db.sql("SELECT doc_id, lang FROM documents").fetchall())
    held_out = (
        queries.document_languages(spark, medium_dir).filter("held_out").collect()
    )
    assert len(held_out) > 250
    assert sum(row.lang_pred == languages[row.doc_id] for row in held_out) > 0.98 * len(
        held_out
    )
