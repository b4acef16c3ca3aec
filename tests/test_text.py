"""Tests for tokenization, term extraction, name normalization and scoring."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from termlens.functions.names import artist_key
from termlens.functions.scores import TFIDF, display_value, share_score
from termlens.functions.text import has_token, tokens
from termlens.operators.counts import corpus_counts
from termlens.operators.terms import explode_terms, explode_tokens
from termlens.settings import Settings
from termlens.sources.datasets import Dataset
from tests.support import (
    collect_counts,
    get_executed_plan,
    make_df,
    reference_counts,
    plain_tokens,
    collect_rows,
)

TOKENS = {
    "Hello, WORLD!": ["hello", "world"],
    "'Cause don't lovin'": ["cause", "don't", "lovin"],
    "2pac b4 4ever a1b 123": ["pac", "b", "ever", "a1b"],
    "a\tb c\r\nd": ["a\tb", "c", "d"],
    "a b": ["a b"],
    "oh -- 42  yeah": ["oh", "yeah"],
    "¿Qué? Straße": ["qué", "straße"],
    "café": ["cafe"],
    "İZ ΟΔΟΣ": ["iz", "οδοσ"],
    "the:end one,two": ["the:end", "one,two"],
    "♪𐐀😀a♪ かなー": ["𐐨😀a", "かなー"],
    "!!! 42": [],
    "": [],
}
TEXTS = st.lists(st.none() | st.text("abAİΣσé́ \n\t\r'1😀", max_size=30), min_size=30)


def test_tokenization_edge_cases(spark):
    texts_df = make_df(spark, "text string", [(text,) for text in TOKENS])
    assert dict(texts_df.select("text", tokens("text")).collect()) == TOKENS
    assert collect_rows(texts_df.filter(~has_token("text"))) == [("!!! 42",), ("",)]


@settings(max_examples=5, deadline=None, database=None)
@given(TEXTS)
def test_terms_match_reference_implementation(spark, texts):
    docs_df = make_df(spark, "id int, lyrics string", enumerate(texts))
    assert collect_counts(corpus_counts(docs_df, [1, 2, 4])) == reference_counts(
        texts, [1, 2, 4]
    )
    actual = {
        (row.id, row.pos): row.token
        for row in explode_tokens(docs_df, ["id"]).collect()
    }
    assert actual == {
        (doc_id, pos): token
        for doc_id, text in enumerate(texts)
        for pos, token in enumerate(plain_tokens(text), 1)
    }


def test_long_text_with_long_punctuation_run_is_not_truncated(spark):
    docs_df = make_df(
        spark, "lyrics string", [("la " * 200_000 + "-" * 200_000 + " end",)]
    )
    assert collect_counts(corpus_counts(docs_df, [2])) == {
        (2, "la la"): 199_999,
        (2, "la end"): 1,
    }
    assert explode_tokens(docs_df).agg(F.max("pos")).first()[0] == 200_001


@pytest.mark.parametrize("ns", [(1,), (1, 2), (3, 4)])
def test_each_text_is_tokenized_once(spark, small_dir, ns):
    plan = get_executed_plan(
        explode_terms(Dataset(spark, small_dir).table("lyrics"), ns)
    )
    assert plan.count("regexp_extract_all") == 1
    assert "lambdafunction" not in plan
    assert "ReadSchema: struct<lyrics:string>" in plan


def test_artist_key_lowercases_and_strips_non_ascii_without_trimming(spark):
    expected = {
        "ANN": "ann",
        "Bób": "bb",
        " A/B 2 ": " a/b 2 ",
        "東京": "",
        "İz": "iz",
        "é": "e",
    }
    names_df = make_df(spark, "name string", [(name,) for name in expected])
    assert dict(names_df.select("name", artist_key("name")).collect()) == expected


def test_share_score_and_display_value(spark):
    cases = [
        (3, 9, 0.0, 0),
        (3, 10, 300000.0, 300),
        (12, 12, 0.0, 0),
        (10, 15, 666666.6666666666, 666),
        (1, 2000, 500.0, 0),
        (1, None, 0.0, 0),
    ]
    score = share_score(col("cnt"), col("total"))
    counts_df = make_df(spark, "cnt bigint, total bigint", cases)
    assert (
        counts_df.select("*", score, display_value(lit(TFIDF), score)).collect()
        == cases
    )


@pytest.mark.parametrize(
    "wrong", [{"ns": ()}, {"ns": (0,)}, {"ns": (1, 1)}, {"top_k": 0}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match="must"):
        Settings(**wrong)
