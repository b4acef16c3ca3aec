"""Tests for content-defined chunking against a byte-by-byte reference implementation."""

import pytest

from termlens.llm import fingerprints
from termlens.llm.fingerprints import ChunkingConfig, chunk_set, containment
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, collect_rows


def reference_chunks(text, sizes=fingerprints.DEFAULT_CHUNKING):
    data = (text or "").encode()
    gear = fingerprints.GEAR_TABLE.tolist()
    chunks = []
    start = 0
    rolling_hash = 0
    base_threshold = 2**16 // sizes.usual
    for end, byte in enumerate(data, start=1):
        rolling_hash = (2 * rolling_hash + gear[byte]) % 2**16
        length = end - start
        threshold = base_threshold // 2 if length < sizes.usual else base_threshold * 2
        if (
            (length >= sizes.least and rolling_hash < threshold)
            or length == sizes.most
            or end == len(data)
        ):
            chunks.append(data[start:end])
            start, rolling_hash = end, 0
    return chunks


def reference_containment(part, whole):
    part_chunks = set(reference_chunks(part))
    whole_chunks = set(reference_chunks(whole))
    return (
        len(b"".join(part_chunks & whole_chunks)) / len(b"".join(part_chunks))
        if part_chunks
        else float(not whole_chunks)
    )


def containment_from_fingerprints(part, whole):
    """Compute containment from fingerprints. An entry's last four hex digits are its chunk length."""
    part_entries = set(part.split())
    whole_entries = set(whole.split())
    weights = [
        sum(int(entry[-4:], 16) for entry in entries)
        for entries in (part_entries & whole_entries, part_entries)
    ]
    return weights[0] / weights[1] if part_entries else float(not whole_entries)


@pytest.mark.parametrize("sizes", [ChunkingConfig(), ChunkingConfig(32, 256, 300)])
def test_chunk_boundaries_match_rolling_hash_reference(spark, sizes):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 9 * n) for n in range(30))]
    chunk_lengths = [[] for _ in texts]
    chunks = fingerprints.list_chunks(documents(spark, enumerate(texts)), sizes)
    for row in sorted(chunks.collect()):
        chunk_lengths[row.doc_id].append(row.length)
    assert chunk_lengths == [
        list(map(len, reference_chunks(text, sizes))) for text in texts
    ]


def test_containment_is_length_weighted_and_shift_resistant(spark):
    text = generate_text(1, 900)
    other = generate_text(2, 900)
    pairs = [
        (text, text),
        (text, f"é{other} {text}"),
        (text + other, text),
        (text, other),
    ]
    df = make_df(spark, "part string, whole string", [*pairs, (None, ""), ("", text)])
    scores = df.select(containment(chunk_set("part"), chunk_set("whole")))
    actual = [score for (score,) in scores.collect()]
    chunk_sets = [[set(reference_chunks(side)) for side in pair] for pair in pairs]
    assert actual[:4] == [
        len(b"".join(a & b)) / len(b"".join(a)) for a, b in chunk_sets
    ]
    assert actual == pytest.approx([1, 1, 0.5, 0, 1, 0], abs=0.06)


def test_similarity_to_next_document_matches_fingerprint_containment(spark):
    revisions = [
        " ".join(generate_text(n + part, 60) for part in range(3)) for n in range(150)
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS[:-1] + revisions]
    docs = documents(
        spark, [(7 * n - 99, text or None) for n, text in enumerate(texts)]
    )
    compared = fingerprints.compare_texts(fingerprints.with_next_text(docs), ["next"])
    chunk_sets = map(fingerprints.decoded, ("fingerprint", "next_fingerprint"))
    rows = sorted(compared.withColumn("again", containment(*chunk_sets)).collect())
    assert [row.next for row in rows] == texts[1:] + texts[:1]
    for row in rows:
        fingerprint_score = containment_from_fingerprints(
            row.fingerprint, row.next_fingerprint
        )
        assert (
            row.near_next
            == row.again
            == fingerprint_score
            == reference_containment(row.text, row.next)
        )
    assert sum(0.3 < row.near_next < 0.7 for row in rows) > 130


def test_next_text_and_comparison_handle_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    empty_df = documents(spark, [])
    added_columns = "fingerprint", "lang_fingerprint", "near_lang"
    assert_passed_through(
        fingerprints.compare_texts(docs, ["lang"]), docs, *added_columns
    )
    duplicates = fingerprints.with_next_text(docs).filter("text = 'x'")
    assert collect_rows(duplicates) == [(3, "x", "42 !?"), (3, "x", "x")]
    assert (
        collect_rows(
            fingerprints.compare_texts(fingerprints.with_next_text(empty_df), ["next"])
        )
        == []
    )
    assert collect_rows(fingerprints.list_chunks(empty_df)) == []


def test_fingerprint_documents_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    result = fingerprints.fingerprint_documents(docs)
    assert_passed_through(result, docs, "chunk_set", "fingerprint")
    distinct = {
        (text or "", digest)
        for text, digest in collect_rows(result, "text", "fingerprint")
    }
    assert (
        len(distinct)
        == len({digest for _, digest in distinct})
        == len(EDGE_CASE_TEXTS) - 1
    )
    assert collect_rows(fingerprints.fingerprint_documents(documents(spark, []))) == []


def test_rejects_non_ascending_chunk_sizes():
    with pytest.raises(ValueError, match="ascend"):
        ChunkingConfig(64, 32, 256)
