"""Tests for token-to-span attribution against a brute-force reference."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from tokenizers import Tokenizer as OffsetTokenizer

from termlens.llm import queries, token_counts
from termlens.llm.frames import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, collect_rows

SPAN_DOC_SCHEMA = (
    "doc_id bigint, text string, spans array<struct<first: int, stop: int>>"
)


@pytest.fixture(scope="module")
def tokenizer():
    return token_counts.Tokenizer(resolve_tokenizer_path(queries.TOKEN_RANKS))


@pytest.fixture(scope="module")
def offsets():
    """Return a function that gets token offsets from another library with the same vocabulary."""
    reference = OffsetTokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    reference.post_processor, reference.encode_special_tokens = None, True
    return lambda text: reference.encode(text or "", add_special_tokens=False).offsets


def brute_force(tokens, spans, rule):
    section_by_position = {}
    for section in sorted(
        range(len(spans)), key=lambda section: max(spans[section][0], 0)
    ):
        for position in range(*spans[section]):
            section_by_position.setdefault(position, section)
    counts = [0] * len(spans)
    for token in tokens:
        overlaps = Counter(
            section_by_position[position]
            for position in range(*token)
            if position in section_by_position
        )
        for section, num_chars in overlaps.items():
            counts[section] += {
                "first": section == next(iter(overlaps)),
                "largest": section == max(overlaps, key=overlaps.get),
                "proportional": num_chars / overlaps.total(),
            }[rule]
    return counts


@pytest.mark.parametrize("rule", token_counts.ALLOCATION_RULES)
def test_count_by_span_handles_overlaps_gaps_and_out_of_bounds_spans(
    spark, tokenizer, offsets, rule
):
    rng, rows = random.Random(3), []
    for doc_id in range(40):
        text = f"{generate_text(doc_id, 12, 'south')} 😀東京 <|endoftext|>\n\n{generate_text(doc_id, 5, 'east')}"
        starts = [rng.randint(-3, len(text) + 3) for _ in range(rng.randint(1, 12))]
        rows.append(
            (doc_id, text, [(start, start + rng.randint(-2, 25)) for start in starts])
        )
    counts_df = token_counts.count_by_span(
        make_df(spark, SPAN_DOC_SCHEMA, rows), "spans", tokenizer, rule
    )
    expected = [
        n for _, text, spans in rows for n in brute_force(offsets(text), spans, rule)
    ]
    assert [row.tokens for row in sorted(counts_df.collect())] == pytest.approx(
        expected
    )


def test_token_crossing_field_boundary_is_counted_once(spark, tokenizer):
    rows = [(1, "a hel", "lo"), (2, None, "")]
    docs_df = make_df(spark, "doc_id bigint, head string, body string", rows)
    counts_df = token_counts.count_by_field(
        docs_df, ["head", "body"], tokenizer, separator=""
    )
    assert collect_rows(counts_df, "doc_id", "field", "tokens", "crossing_tokens") == [
        (1, "body", 0, 1),
        (1, "head", 2, 1),
        (2, "body", 0, 0),
        (2, "head", 0, 0),
    ]
    assert (
        collect_rows(
            token_counts.count_by_field(docs_df.limit(0), ["head", "body"], tokenizer)
        )
        == []
    )


def test_count_by_span_handles_null_spans(spark, tokenizer):
    docs_df = make_df(
        spark, SPAN_DOC_SCHEMA, [(1, "a b", None), (2, "a b", [None, (None, 1)])]
    )
    counts_df = token_counts.count_by_span(docs_df, "spans", tokenizer)
    expected = [(1, None, 0, 2), (2, 0, 0, 1), (2, 1, 1, 1)]
    assert (
        collect_rows(counts_df, "doc_id", "section", "tokens", "outside_tokens")
        == expected
    )


def test_count_by_section_handles_edge_case_rows(spark, tokenizer, offsets):
    def collect_totals(docs_df):
        counts_df = token_counts.count_by_section(
            docs_df, token_counts.LINE_END, tokenizer
        )
        return dict(counts_df.groupBy("doc_id").sum("tokens").collect())

    expected = {
        doc_id: len(offsets(text)) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    assert collect_totals(make_edge_case_documents(spark)) == expected | {3: 2, None: 1}
    assert collect_totals(documents(spark, [(1, " " * 1_200_000 + "x")])) == {
        1: 1_200_000
    }
    assert collect_totals(documents(spark, [(1, None)])) == {1: 0}
    assert collect_totals(documents(spark, [])) == {}


def test_long_whitespace_runs_match_reference_tokenizer(spark, tokenizer, offsets):
    run_lengths = [4094, 4095, 4096, 4097, 8192, 150_001]
    texts = [
        " " + "\n" * length + suffix for length in run_lengths for suffix in ("", "x")
    ]
    docs_df = documents(spark, enumerate(texts))
    rows = (
        token_counts.count_by_field(docs_df, ["text"], tokenizer)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.tokens for row in rows] == [len(offsets(text)) for text in texts]
    assert rows[-1].tokens == 75_003


def test_sentence_tokens_match_brute_force(spark, small_dir, small_db, offsets):
    expected = []
    for doc_id, text in small_db.sql(
        "SELECT doc_id, text FROM documents WHERE text <> ''"
    ).fetchall():
        ends = (match.end() for match in re.finditer(r"[.!?]\s+|\n\s*", text))
        spans = list(pairwise(sorted({0, *ends, len(text)})))
        counts = brute_force(offsets(text), spans, "largest")
        expected += [
            (doc_id, *span, count) for span, count in zip(spans, counts, strict=True)
        ]
    result_df = queries.sentence_tokens(spark, small_dir).dropna()
    assert sorted(
        collect_rows(result_df, "doc_id", "start", "end", "tokens")
    ) == sorted(expected)


def test_sentence_tokens_sum_to_document_totals(spark, small_dir, small_db, offsets):
    totals_df = (
        queries.sentence_tokens(spark, small_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("tokens")
    )
    texts = small_db.sql("SELECT doc_id, text FROM documents").fetchall()
    assert sorted(collect_rows(totals_df)) == sorted(
        (doc_id, *[len(offsets(text))] * 2) for doc_id, text in texts
    )
