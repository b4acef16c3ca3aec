"""Tests for water-filling source allocation against hand-computed targets."""

from collections import Counter
from itertools import cycle

import pytest

from termlens.llm import mixing, queries
from termlens.llm.mixing import MixRecipe
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    make_edge_case_documents,
    split_words,
)
from tests.support import configured, get_executed_plan, make_df, collect_rows

SIZE_SCHEMA = "doc_id bigint, source string, size bigint"


def make_sizes_df(spark, **doc_counts_by_source):
    sources = [
        name for name, count in doc_counts_by_source.items() for _ in range(count)
    ]
    return make_df(
        spark, SIZE_SCHEMA, [(n, source, 10) for n, source in enumerate(sources)]
    )


def check_and_get_targets(rows):
    """Assert that each source is within half a document of its target and return the targets."""
    sampled_sizes = Counter()
    targets = {row.source: row.target for row in rows}
    for row in rows:
        sampled_sizes[row.source] += row.copies * row.size
        assert abs(row.copies - row.target / row.source_size) < 1
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(r.size for r in rows if r.source == source) / 2
        )
    return targets


def reference_targets(rows):
    """Compute targets with cyclic weights 5, 2, 1, redistributing until none exceeds three epochs."""
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    targets, excess = dict.fromkeys(sizes, 0), sizes.total()
    while excess:
        for name, weight in weights.items():
            targets[name] += excess * weight / sum(weights.values())
        excess = sum(max(targets[name] - 3 * sizes[name], 0) for name in weights)
        weights = {
            name: weights[name] for name in weights if targets[name] < 3 * sizes[name]
        }
        targets = {name: min(targets[name], 3 * sizes[name]) for name in sizes}
    return targets


def test_targets_match_iterative_redistribution(spark):
    df = make_df(
        spark, SIZE_SCHEMA, [(n, f"s{n % 30}", int(1.3 ** (n % 30))) for n in range(90)]
    )
    rows = mixing.with_copy_counts(df, queries.SOURCE_MIX, "size").collect()
    assert check_and_get_targets(rows) == pytest.approx(reference_targets(rows))


def test_redistributed_excess_can_push_another_source_to_its_cap(spark):
    df = make_sizes_df(spark, a=10, b=100, c=445, d=445)
    recipe = MixRecipe(dict(a=4, b=2, c=1, d=3))
    rows = mixing.with_copy_counts(df, recipe, "size").collect()
    assert check_and_get_targets(rows) == pytest.approx(
        dict(a=300, b=3000, c=1675, d=5025)
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "9"}):
        repartitioned_df = mixing.with_copy_counts(df.repartition(3), recipe, "size")
        assert sorted(repartitioned_df.collect()) == sorted(rows)
    reseeded_df = mixing.with_copy_counts(df, MixRecipe(recipe.weights, seed=2), "size")
    assert sorted(reseeded_df.collect()) != sorted(rows)


def test_caps_oversized_budget_and_drops_unweighted_source(spark):
    mixed_df = mixing.mix_documents(
        make_sizes_df(spark, a=2, b=5), MixRecipe({"a": 1}, 9, max_epochs=2), "size"
    )
    assert collect_rows(mixed_df) == [
        (0, "a", 10),
        (0, "a", 10),
        (1, "a", 10),
        (1, "a", 10),
    ]


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["", "Z", "a", "￿", "😀", None]
    df = make_df(spark, SIZE_SCHEMA, [(n, names[n % 6], 2) for n in range(48)])
    targets = check_and_get_targets(
        mixing.with_copy_counts(df, MixRecipe((5, 2, 1)), "size").collect()
    )
    assert [targets[name] for name in names] == [30, 12, 6, 30, 12, 6]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    size_col = mixing.word_count("text")
    result = mixing.with_copy_counts(docs, MixRecipe({None: 1}, budget=2), size_col)
    assert_passed_through(result, docs, "source_size", "target", "copies")
    total_words = sum(len(split_words(text)) for (text,) in collect_rows(docs, "text"))
    assert set(collect_rows(result, "source_size", "copies")) == {(total_words, 2)}
    for rows in ([], [(1, None, None, "silent")]):
        assert (
            collect_rows(
                mixing.mix_documents(documents(spark, rows), MixRecipe((1,)), size_col)
            )
            == []
        )


def test_source_mix(spark, small_dir, small_db):
    result = queries.source_mix(spark, small_dir)
    rows = result.collect()
    texts = small_db.sql("SELECT doc_id, text FROM documents").fetchall()
    assert sorted(row[:2] for row in rows) == sorted(
        (n, len(split_words(t))) for n, t in texts
    )
    assert sum(check_and_get_targets(rows).values()) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert check_and_get_targets(rows) == pytest.approx(reference_targets(rows))
    assert all(row.taken == row.copies * row.size and row.copies <= 3 for row in rows)
    assert "Python" not in get_executed_plan(result)
