"""Tests for near-duplicate grouping against an all-pairs comparison of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from termlens.llm import linking, odd_sketches, queries
from termlens.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from termlens.llm.odd_sketches import SimilarityConfig
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import sort_rows, collect_rows


def shingles(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(rows, threshold_pct):
    shingle_sets = {key: shingles(text) for key, text in rows}
    groups = {key: {key} for key in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return sort_rows(
        (k, len(shingle_sets[k]), min(groups[k]), k == min(groups[k]))
        for k in shingle_sets
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_sketches_estimate_high_similarities():
    rng = random.Random(1)
    text = generate_text(1, 2000)
    texts = [apply_random_edits(text, num_edits, rng) for num_edits in range(0, 60, 2)]
    sketches = odd_sketches.signatures(pa.array(texts), SimilarityConfig()).field(
        "sketch"
    )
    matrix = np.array(sketches.to_pylist()).view(np.uint64)
    base_shingles = shingles(text)
    exact_jaccard = [
        len(base_shingles & other) / len(base_shingles | other)
        for other in map(shingles, texts)
    ]
    errors = odd_sketches.estimate_similarity(matrix[0], matrix) - exact_jaccard
    assert errors[0] == 0
    assert np.abs(errors).mean() < 0.025


@pytest.mark.parametrize("stray_tiles", [0, 1000])
def test_large_groups_chains_and_borderline_pairs_match_brute_force(
    spark, monkeypatch, stray_tiles
):
    monkeypatch.setattr(linking, "TILE_MEMBERS", 16)
    monkeypatch.setattr(linking, "MEETING_STRAY_TILES", stray_tiles)
    rng = random.Random(2)
    template = generate_text("template", 120)
    chain = [generate_text("chain", 120)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 1, rng))
    variants = [
        apply_random_edits(template, rng.randint(1, 4), rng) for _ in range(200)
    ]
    texts = [
        *chain,
        *variants,
        *(f"{text} more" for text in variants[:20]),
        *chain[:1] * 60,
    ]
    numbers = [str(n) for n in range(104)]
    texts += [" ".join(numbers), " ".join(numbers[:89]), " ".join(numbers[16:])]
    rng.shuffle(texts)
    groups_df = group_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(0.85)
    )
    assert collect_rows(groups_df) == brute_force(enumerate(texts), 85)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    original_fn = linking._stray_meetings
    candidate_counts = []

    def record_candidate_count(marked_df):
        candidate_counts.append((candidates_df := original_fn(marked_df)).count())
        return candidates_df

    monkeypatch.setattr(linking, "_stray_meetings", record_candidate_count)
    monkeypatch.setattr(linking, "TILE_MEMBERS", 16)
    monkeypatch.setattr(linking, "MEETING_STRAY_TILES", 0)
    passage = generate_text("passage", 100)
    unique_parts = (
        " ".join(f"{n}:{i}" for i in range(20 if n % 2 else 70)) for n in range(200)
    )
    texts = [
        f"{passage} {words}{suffix}"
        for words in unique_parts
        for suffix in ("", " more")
    ]
    groups_df = group_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_rows(groups_df) == brute_force(enumerate(texts), 80)
    assert groups_df.filter("kept").count() == 200
    assert candidate_counts == [0, 0]


def test_buckets_with_duplicate_keys_remain_distinct(spark):
    rows = [
        (key, f"{generate_text(key // 2, 20_000)} {key}{suffix}")
        for key in range(8)
        for suffix in "ab"
    ]
    groups_df = group_near_duplicates(documents(spark, rows))
    assert set(collect_rows(groups_df, "doc_id", "component_id")) == {
        (k, k - k % 2) for k in range(8)
    }


def test_handles_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{LONG_TEXT} more",
        "X\n",
        "É",
        "é",
        "a b c",
        "a b c d",
    ]
    groups_df = group_near_duplicates(
        with_clashing_columns(documents(spark, enumerate(texts)))
    )
    assert collect_rows(groups_df) == brute_force(enumerate(texts), 80)


def test_handles_duplicate_and_null_keys(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (3, "A"),
        (3, "B"),
        (None, "a"),
        (4, None),
        (4, "c"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (1, "a"),
        (4, "c"),
        (None, "a"),
    ]


def test_handles_empty_input(spark):
    assert collect_rows(group_near_duplicates(documents(spark, []))) == []


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(85)


def test_near_duplicate_groups(spark, small_dir, small_db):
    rows = small_db.sql("SELECT doc_id, text FROM documents").fetchall()
    assert collect_rows(queries.near_duplicate_groups(spark, small_dir)) == brute_force(
        rows, 85
    )
