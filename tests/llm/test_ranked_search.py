"""Tests for ranked search against brute-force scoring of every query-document pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from termlens.llm import queries, ranked_search
from termlens.llm.lexical_index import Index, build_index
from termlens.llm.ranked_search import (
    Bm25,
    PostingsCursor,
    Postings,
    top_k_documents,
    search,
)
from tests.llm.corpus import (
    LOWER,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_matches_sql,
    make_df,
    sort_rows,
    open_tables,
    collect_rows,
)

ITEM_SCHEMA = "item_id bigint, text string"


def reference_terms(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").translate(LOWER))


def brute_force(docs, items, k=20, k1=12, b=25):
    doc_terms = [
        (key, Counter(terms)) for key, text in docs if (terms := reference_terms(text))
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    num_docs = len(doc_terms)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_terms)
    rows = []
    for item_id, text in items:
        query_freqs, scores = Counter(reference_terms(text)), []
        for key, term_freqs in doc_terms:
            length_norm = 100 - b + b * term_freqs.total() * num_docs // total_terms
            score = sum(
                query_freqs[term]
                * math.floor(
                    1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                * (
                    10**9
                    * term_freqs[term]
                    // (1000 * term_freqs[term] + k1 * length_norm)
                )
                for term in query_freqs.keys() & term_freqs.keys()
            )
            scores += [(-score, key is None, key)] * (score > 0)
        top_hits = enumerate(sorted(scores)[:k], start=1)
        rows += [
            (item_id, rank, key, -neg_score) for rank, (neg_score, _, key) in top_hits
        ]
    return sort_rows(rows)


def postings(term_scores):
    return Postings(
        np.array(sorted(term_scores)),
        np.array([term_scores[doc] for doc in sorted(term_scores)]),
    )


GAINS = st.dictionaries(st.integers(0, 15), st.integers(0, 6), min_size=1)
THRESHOLDS = st.integers(0, 30)


@given(
    st.lists(st.tuples(GAINS, st.integers(1, 3)), max_size=6),
    st.integers(1, 5),
    THRESHOLDS,
)
def test_pruning_preserves_top_k_and_tie_breaking(posting_lists, k, threshold):
    scores = Counter()
    for term_scores, query_freq in posting_lists:
        scores += Counter(
            {doc: query_freq * term_score for doc, term_score in term_scores.items()}
        )
    expected = sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
    posting_lists = [
        (postings(term_scores), query_freq) for term_scores, query_freq in posting_lists
    ]
    assert sorted(top_k_documents(posting_lists, 16, k)) == sorted(expected)
    above_threshold = [(doc, score) for doc, score in expected if score > threshold]
    assert sorted(top_k_documents(posting_lists, 16, k, threshold)) == sorted(
        above_threshold
    )


def test_long_posting_lists_are_only_probed_for_candidate_documents(monkeypatch):
    probes, original_take = [], PostingsCursor.take
    monkeypatch.setattr(
        PostingsCursor,
        "take",
        lambda self, doc: probes.append(doc) or original_take(self, doc),
    )
    common = [
        (postings(dict.fromkeys(range(start, 10_000, 2), 1)), 1) for start in range(4)
    ]
    rare = [
        (postings(dict.fromkeys(range(start, 10_000, 500), 10)), 1)
        for start in range(3)
    ]
    assert len(top_k_documents(common + rare, 10_000, 5)) == 5
    assert {doc % 500 for doc in probes} == {0, 1, 2}


@pytest.mark.parametrize(
    ("segment_bytes", "k", "k1", "b"), [(5_000, 3, 12, 25), (2**24, 20, 9, 100)]
)
def test_results_are_independent_of_segment_and_block_size(
    spark, monkeypatch, segment_bytes, k, k1, b
):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", segment_bytes // 100)
    rng = random.Random(1)
    texts = [
        generate_text(n, rng.randint(1, 120), rng.choice(["north", "east"]))
        for n in range(200)
    ]
    docs = list(
        zip(rng.sample(range(-500, 500), 300), texts + texts[:1] * 100, strict=True)
    )
    items = [
        (n, f"{texts[n][:60].upper()}, {generate_text(-n, 10)} {texts[n][:30]}")
        for n in range(20)
    ]
    index = build_index(documents(spark, docs), segment_bytes=segment_bytes)
    hits_df = search(index, make_df(spark, ITEM_SCHEMA, items), k, Bm25(k1, b))
    assert collect_rows(hits_df) == brute_force(docs, items, k, k1, b)


def test_later_tier_can_win_ties_at_score_threshold(spark):
    ids = random.Random(1).sample(range(1000), 400)
    docs = [(key, ("red fox", "red hen", "old red hen")[key % 3]) for key in ids] + [
        (-1, "owl")
    ]
    items = [(1, "fox"), (2, "old hen"), (3, "owl"), (None, "red owl")]
    index = build_index(documents(spark, docs), segment_bytes=1)
    tier_sizes = [
        index.postings.filter(tier_filter).count()
        for tier_filter in ranked_search._plan_tier_filters(index)
    ]
    assert 0 < tier_sizes[0] < tier_sizes[1] < tier_sizes[2]
    assert collect_rows(
        search(index, make_df(spark, ITEM_SCHEMA, items), 2)
    ) == brute_force(docs, items, 2)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    items = [*enumerate(EDGE_CASE_TEXTS), (None, "X_x é É\x7f東京")]
    queries_df = with_clashing_columns(
        make_df(spark, ITEM_SCHEMA, [*items, items[3], (9, "x"), (9, "42")])
    )
    expected = brute_force(collect_rows(docs, "doc_id", "text"), [*items, (9, "x 42")])
    assert [row[2] for row in expected if row[0] == 3] == [3, 3, None]
    assert collect_rows(search(build_index(docs), queries_df)) == expected


def test_empty_or_unmatched_inputs_return_no_results(spark):
    non_empty, empty = [(1, "word")], []
    for docs, items in [
        (empty, non_empty),
        ([(1, "?!")], non_empty),
        (non_empty, empty),
        (non_empty, [(1, "other")]),
    ]:
        assert not search(
            build_index(documents(spark, docs)), make_df(spark, ITEM_SCHEMA, items)
        ).collect()


def test_searches_saved_index_with_custom_column_names(spark, tmp_path):
    pages = make_df(
        spark, "url string, body string", [("b", "red fox"), ("a", "red"), ("c", "hen")]
    )
    build_index(pages, key="url", text="body").postings.write.parquet(
        str(tmp_path / "index")
    )
    index = Index.of_postings(spark.read.parquet(str(tmp_path / "index")))
    assert (index.documents, index.terms) == (3, 4)
    hits_df = search(index, pages, key="url", text="body")
    assert hits_df.columns == ["url", "rank", "doc_id", "score"]
    assert collect_rows(hits_df) == brute_force(
        collect_rows(pages), collect_rows(pages)
    )


def test_benchmark_matches(spark, medium_dir):
    db = open_tables(medium_dir)
    db.execute(f"CREATE VIEW benchmark AS FROM '{medium_dir}/benchmark.parquet'")
    assert_matches_sql(
        queries.benchmark_matches(spark, medium_dir), db, queries.BEST_MATCHES_SQL
    )
