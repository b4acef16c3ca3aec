"""Tests for streaming Viterbi against a full lattice and the SentencePiece encoder and decoder."""

import os
import subprocess
import sys
import tracemalloc
from itertools import cycle, islice, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from termlens.llm import pieces, queries, viterbi
from termlens.llm.frames import resolve_tokenizer_path
from termlens.llm.lattice import Lattice
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.unigram import as_unigram_model
from tests.support import make_df, collect_rows


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def unigram_file(library, tmp_path_factory):
    path = tmp_path_factory.mktemp("models") / "unigram.model"
    path.write_bytes(as_unigram_model(library, byte_fallback=True))
    return str(path)


@pytest.fixture(scope="module")
def vocabularies(model_file, unigram_file):
    files = {"bpe": model_file, "unigram": unigram_file}
    return {kind: pieces.load_vocabulary(file) for kind, file in files.items()}


@pytest.fixture(scope="module")
def searches(vocabularies):
    return {
        kind: pieces.make_piece_search(vocabulary)
        for kind, vocabulary in vocabularies.items()
    }


@pytest.fixture(scope="module")
def full_viterbi(unigram_file, vocabularies):
    processor = SentencePieceProcessor(model_file=unigram_file)
    vocabulary = vocabularies["unigram"]
    edges_by_piece = {
        processor.id_to_piece(piece_id).replace("▁", " "): (
            round(cost * pieces.COST_SCALE),
            [piece_id],
        )
        for piece_id, cost in pieces.piece_costs(processor).items()
    }

    def encode(text):
        best = [(0, 0, [])]
        for end, char in enumerate(text, start=1):
            fallback_ids = [
                processor.piece_to_id(f"<0x{byte:02X}>") for byte in char.encode()
            ]
            edges = {1: (vocabulary.fallback_cost, fallback_ids)}
            for length in range(1, min(end, vocabulary.longest) + 1):
                if edge := edges_by_piece.get(text[end - length : end]):
                    edges[length] = edge
            paths = (
                (best[-n][0] + cost, n, best[-n][2] + ids)
                for n, (cost, ids) in edges.items()
            )
            best.append(min(paths))
        return best[-1][2]

    return encode


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=40) | st.text("aeinrst =-▁é", max_size=200))
def test_streaming_finds_minimum_cost_segmentation(searches, full_viterbi, text):
    assert list(searches["unigram"](text)) == full_viterbi(text)


@settings(max_examples=300, deadline=None)
@given(
    st.text(min_size=1, max_size=40)
    | st.text("aeinrst =-é\n𐀀", min_size=1, max_size=200)
)
def test_streaming_matches_bpe_segmentation(searches, library, text):
    assert list(searches["bpe"](f" {text}".replace("▁", " "))) == library.encode(text)


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), max_size=30
    ),
    st.text("ab", min_size=1, max_size=60),
)
def test_tied_unordered_and_unreachable_merges(ranks, text):
    parts = list(text)
    while merges := ranks.keys() & (pairs := list(map("".join, pairwise(parts)))):
        _, i = min((ranks[pair], pairs.index(pair)) for pair in merges)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]

    edges = {
        piece: (-len(piece), 0, (n,), piece)
        for n, piece in enumerate([*ranks, "a", "b"])
    }
    expected_ids = [edges[part][2][0] for part in parts]
    prefixes = {piece[:length] for piece in edges for length in range(len(piece) + 1)}
    suffix_matches = {
        prefix: sorted(edge for piece, edge in edges.items() if prefix.endswith(piece))
        for prefix in prefixes
    }
    assert (
        list(
            viterbi.stream_ids(
                suffix_matches, None, 5, viterbi.build_bpe_rule(ranks), text
            )
        )
        == expected_ids
    )
    assert Lattice(edges, ranks, 0, [0]).ids(pa.array([text])).to_pylist() == [
        expected_ids
    ]


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text(min_size=1, max_size=16)
        | st.text("aeinst =-é𐀀", min_size=1, max_size=16)
    )
)
def test_batched_segmentation_matches_streaming(vocabularies, searches, kind, texts):
    actual = vocabularies[kind].lattice.ids(pa.array(texts, pa.string()))
    assert actual.to_pylist() == [list(searches[kind](text)) for text in texts]


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
@pytest.mark.parametrize("period", ["a", " ", "=", "theinternational"])
def test_ids_are_emitted_incrementally_without_word_boundaries(searches, kind, period):
    characters = iter(list(islice(cycle(period), 50_000)))
    assert len(list(islice(searches[kind](characters), 20))) == 20
    assert len(list(characters)) > 49_000


def test_lattice_memory_is_bounded_for_large_batches(vocabularies, library):
    segments = pa.array([" considerations"] * 300_000)
    tracemalloc.start()
    actual = vocabularies["bpe"].lattice.ids(segments)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual.to_pylist() == [library.encode("considerations")] * len(segments)
    assert peak < 128 * 1024**2


def test_encoding_does_not_require_package_on_executors(model_file, library, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(pieces.__file__).parents[2])!r})
from termlens.llm.pieces import encode_documents
from termlens.session import create_session
docs = create_session(conf={{"spark.master": "local[1]"}}).sql("SELECT 'hello there' AS text")
print(encode_documents(docs, {model_file!r}).first().ids)
"""
    run_kwargs = {
        "cwd": tmp_path,
        "env": {**os.environ, "PYTHONPATH": ""},
        "timeout": 300,
    }
    result = subprocess.run(
        [sys.executable, "-c", script], capture_output=True, text=True, **run_kwargs
    )
    assert str(library.encode("hello there")) in result.stdout, result.stderr[-2000:]


def test_handles_edge_case_rows(spark, model_file, library):
    docs = make_edge_case_documents(spark)
    encoded_df = pieces.encode_documents(docs, model_file)
    assert_passed_through(encoded_df, docs, "ids", "n_pieces", "lossless")
    for row in pieces.decode_documents(
        encoded_df, model_file, text="decoded"
    ).collect():
        assert row.decoded == library.decode(row.ids) == (row.text or "")
        assert row.lossless
        assert row.n_pieces == len(row.ids)
    assert collect_rows(pieces.encode_documents(documents(spark, []), model_file)) == []


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_ids_match_sentencepiece(spark, library, tmp_path, byte_fallback):
    path = tmp_path / "unigram.model"
    path.write_bytes(as_unigram_model(library, byte_fallback=byte_fallback))
    unigram = SentencePieceProcessor(model_file=str(path))
    texts = [
        generate_text(n, 20, language)
        for n in range(30)
        for language in ("north", "south", "east")
    ]
    texts += [*EDGE_CASE_TEXTS[:6], "𐀀𐀁", "𐀂 and 𐀃𐀄", " spaced   out "]
    encoded_df = pieces.encode_documents(
        documents(spark, enumerate(texts)), str(path), normalize=True
    )
    for text, ids, lossless in (
        encoded_df.fillna("").select("text", "ids", "lossless").collect()
    ):
        assert ids == unigram.encode(text)
        assert lossless == (unigram.decode(ids) == text)


def test_bpe_ids_match_sentencepiece(spark, model_file, library):
    texts = [*EDGE_CASE_TEXTS, *(f"a{' ' * spaces}b" for spaces in range(40))]
    docs = documents(spark, enumerate(texts))
    encoded_df = pieces.encode_documents(docs, model_file, normalize=True)
    for text, ids in encoded_df.fillna("").select("text", "ids").collect():
        assert ids == library.encode(text)


def test_decodes_null_special_and_invalid_ids(spark, model_file, library):
    lead_byte_id = library.piece_to_id("<0xC3>")
    word_ids = library.encode("hello")
    id_lists = [None, [], [1, *word_ids, 2], [-1, None, 10**6, 0], [lead_byte_id]]
    decoded_df = pieces.decode_documents(
        make_df(spark, "ids array<int>", zip(id_lists)), model_file
    )
    assert [row.text for row in decoded_df.collect()] == [
        None,
        "",
        "hello",
        "����",
        "�",
    ]
    assert (
        collect_rows(
            pieces.decode_documents(make_df(spark, "ids array<int>", []), model_file)
        )
        == []
    )


def test_document_pieces(spark, small_dir, small_db, library):
    texts = dict(
        small_db.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )
    ids_by_doc = dict(
        collect_rows(queries.document_pieces(spark, small_dir), "doc_id", "ids")
    )
    assert {key: library.decode(ids) for key, ids in ids_by_doc.items()} == texts
    assert ids_by_doc == {key: library.encode(text) for key, text in texts.items()}
