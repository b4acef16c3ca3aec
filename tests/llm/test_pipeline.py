"""Tests for the corpus pipeline stages, run individually and in sequence."""

from collections import Counter

import pytest

import corpus_pipeline
from termlens.llm.queries import read_table
from termlens.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_rows


def run_stages(spark, docs, data_dir):
    """Run the stages in order and return each output DataFrame, keyed by stage name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
        results[name] = docs
    return results


def test_every_stage_takes_effect(spark, medium_dir):
    input_df = read_table(spark, medium_dir, "documents").drop("n_chars")
    labels = dict(
        read_table(spark, medium_dir, "labels").select("doc_id", "quality").collect()
    )
    clean_rows = [
        row
        for row in input_df.collect()
        if labels.get(row.doc_id) and len(row.text) > 3000
    ]
    text = clean_rows[0].text
    long_text = " ".join(row.text for row in clean_rows) * 3
    # Synthetic duplicates and low-quality rows, keyed by the stage that should drop them.
    injected_rows = {
        "language_id": [
            (9001, None),
            (9002, ""),
            (9003, "1 2 3"),
            (9004, "東京の空 " * 30),
        ],
        "quality": [(9005, text.upper().replace(" ", "!! "))],
        "near_duplicates": [(9006, text), (9007, f"{text} more")],
    }
    rows = [*sum(injected_rows.values(), []), (9008, long_text), tuple(clean_rows[1])]
    docs = with_clashing_columns(input_df.union(documents(spark, rows)))
    results = run_stages(spark, docs, medium_dir)
    id_counts = {
        n: Counter(key for (key,) in df.select("doc_id").collect())
        for n, df in results.items()
    }

    remaining_ids = {key for key, *_ in rows if key > 9000}
    for name, rejected in injected_rows.items():
        remaining_ids -= {key for key, _ in rejected}
        assert {key for key in id_counts[name] if key > 9000} == remaining_ids
    positive_ids = {key for key, label in labels.items() if label}
    assert len(positive_ids & id_counts["quality"].keys()) >= 0.99 * len(positive_ids)
    assert set(id_counts["near_duplicates"].values()) == {1}
    assert id_counts["source_mix"].keys() < id_counts["near_duplicates"].keys()
    assert 2 <= max(id_counts["source_mix"].values()) <= 3
    assert id_counts["pieces"] == id_counts["source_mix"]
    assert results["pieces"].filter("NOT lossless").isEmpty()


def count_output_ids(stage, docs, data_dir=""):
    """Run a stage, assert that it modifies no rows, and return the output row count per ID."""
    result = stage(docs.sparkSession, docs, data_dir)
    output_rows = collect_rows(result)
    assert result.dtypes == docs.dtypes
    assert set(output_rows) <= set(collect_rows(docs))
    return Counter(row[0] for row in output_rows)


def with_edge_case_rows(spark, rows):
    """Append `rows` to the edge-case documents (IDs 0 to 7, a duplicate of 3 and a null ID)."""
    return make_edge_case_documents(spark).union(
        with_clashing_columns(documents(spark, rows))
    )


@pytest.fixture
def labelled(spark, tmp_path):
    def write_labels(labels):
        labels_df = make_df(spark, "doc_id bigint, quality int", labels)
        labels_df.write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write_labels


def test_language_stage_keeps_texts_with_tied_language_scores(spark):
    duplicate_rows = [
        (10, generate_text(1, 900), "north"),
        (11, generate_text(1, 900), "twin"),
        *[(12, generate_text(2))] * 2,
    ]
    stage = corpus_pipeline.keep_known_languages
    assert count_output_ids(stage, with_edge_case_rows(spark, duplicate_rows)) == {
        7: 1,
        10: 1,
        11: 1,
        12: 2,
    }
    assert count_output_ids(stage, make_edge_case_documents(spark)) == {
        3: 2,
        None: 1,
        5: 1,
        6: 1,
        7: 1,
    }


def test_quality_stage_treats_null_text_as_empty(spark, labelled):
    positive_rows = [(n, generate_text(n)) for n in range(10, 40)]
    data_dir = labelled(
        [*((n, 1) for n, _ in positive_rows), *((n, 0) for n in range(1, 7))]
    )
    docs = with_edge_case_rows(spark, positive_rows + positive_rows[:1])
    id_counts = count_output_ids(corpus_pipeline.keep_good_quality, docs, data_dir)
    assert id_counts == Counter([7, 10, *range(10, 40)])


def test_quality_stage_threshold_is_inclusive(spark, labelled, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "QUALITY_THRESHOLD", 0.5)
    id_counts = count_output_ids(
        corpus_pipeline.keep_good_quality, make_edge_case_documents(spark), labelled([])
    )
    assert id_counts == Counter([*range(8), 3, None])


def test_deduplication_stage_keeps_smallest_id_among_duplicates(spark):
    docs = with_edge_case_rows(
        spark,
        [
            (11, generate_text(1)),
            (10, generate_text(1)),
            (12, EDGE_CASE_TEXTS[7]),
            (13, None),
        ],
    )
    id_counts = count_output_ids(corpus_pipeline.keep_one_of_each_group, docs)
    assert id_counts == Counter([*range(8), None, 10, 13])


def test_mixing_stage_tie_breaking_is_independent_of_partitioning(spark):
    docs = with_edge_case_rows(
        spark, [(n, "word " * 25_000, None, "web") for n in range(10, 18)]
    )
    id_counts = count_output_ids(corpus_pipeline.mix_sources, docs)
    assert sorted(id_counts[n] for n in range(10, 18)) == [1] * 5 + [2] * 3
    assert id_counts[3] in (0, 2)
    assert (
        count_output_ids(corpus_pipeline.mix_sources, docs.repartition(3)) == id_counts
    )


def test_encoding_stage_adds_token_ids_to_every_row(spark):
    docs = make_edge_case_documents(spark)
    result = materialize(corpus_pipeline.encode_pieces(spark, docs, ""))
    assert_passed_through(result, docs.drop("text"), "ids", "n_pieces", "lossless")
    assert collect_rows(result.filter("n_pieces = 0"), "doc_id", "ids") == [
        (0, []),
        (1, []),
    ]
    assert (
        result.filter("doc_id = 3 OR doc_id IS NULL").select("ids").distinct().count()
        == 1
    )
    assert result.filter("NOT lossless").isEmpty()


def test_all_stages_handle_empty_input(spark, medium_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, medium_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "ids" in result.columns
    assert result.isEmpty()
