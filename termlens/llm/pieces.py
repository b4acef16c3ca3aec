"""SentencePiece encoding with streaming Viterbi, and decoding back to text.

Segmentation matches the model's own encoder: the most probable pieces for a unigram model, or the
result of applying the merges for a BPE model. See ``viterbi`` for the search. Text is not
normalised by default, so the round trip is lossless for models with byte fallback.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when
from sentencepiece import SentencePieceProcessor

from termlens.llm import arrays, viterbi
from termlens.llm.frames import with_kernel_columns
from termlens.llm.lattice import Lattice

# SentencePiece's whitespace marker, and the replacement character for undecodable ids.
SPACE_MARK, REPLACEMENT = "▁", "�"
# Fixed-point cost units per nat. Integer costs make ties exact.
COST_SCALE = 2**20
# An out-of-vocabulary character costs this many nats more than the highest-cost piece.
FALLBACK_PENALTY = 10

SearchFn = Callable[[Iterable[str]], Iterator[int]]


def piece_costs(model: SentencePieceProcessor) -> dict[int, float]:
    """Map each non-special piece id to its merge rank (BPE) or negative log probability."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = (
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    )
    return {i: -model.get_score(i) for i in ids}


def _fallback_step(vocabulary: SimpleNamespace, character: str) -> viterbi.Step:
    if not vocabulary.byte_ids:
        return -1, vocabulary.fallback_cost, (vocabulary.unknown_id,), character
    ids = tuple(vocabulary.byte_ids[byte] for byte in character.encode())
    return -1, vocabulary.fallback_cost, ids, character


def load_vocabulary(model_file: str) -> SimpleNamespace:
    """Load a unigram or BPE model and build the lookup tables for encoding and decoding.

    Attributes of the result:
        byte_ids: The id of each byte. Empty if the model has no byte fallback.
        endings: Maps each piece prefix to the Viterbi steps for its suffixes, longest first.
        ranks: The merge rank of each piece in a BPE model, detected by its integer scores.
        lattice: The same steps in array form.
        joinable: Whether each byte pair occurs within any piece.
        spellings: The decoded bytes of each id.
        prefix: The dummy prefix that the model prepends to every text.
    """
    model = SentencePieceProcessor(model_file=model_file)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    costs = piece_costs(model)
    piece_to_id = {model.id_to_piece(i).replace(SPACE_MARK, " "): i for i in costs}
    is_bpe = all(cost.is_integer() for cost in costs.values())
    vocabulary = SimpleNamespace(
        model=model.serialized_model_proto(),
        byte_ids=byte_ids if all(map(model.is_byte, byte_ids)) else [],
        unknown_id=model.unk_id(),
        fallback_cost=round((max(costs.values()) + FALLBACK_PENALTY) * COST_SCALE),
        longest=max(map(len, piece_to_id)),
        prefix=" " if model.normalize("a").startswith(SPACE_MARK) else "",
        endings={"": ()},
        ranks={text: costs[i] for text, i in piece_to_id.items()} if is_bpe else {},
        joinable=np.zeros((256, 256), bool),
    )
    steps = {
        text: (-len(text), round(costs[i] * COST_SCALE), (i,), text)
        for text, i in piece_to_id.items()
    }
    for prefix in {
        text[:length] for text in piece_to_id for length in range(1, len(text) + 1)
    }:
        char_step = steps.get(prefix[-1]) or _fallback_step(vocabulary, prefix[-1])
        suffix_steps = (steps.get(prefix[start:]) for start in range(len(prefix) - 1))
        vocabulary.endings[prefix] = (*filter(None, suffix_steps), char_step)
    fallback_ids = vocabulary.byte_ids or [vocabulary.unknown_id]
    vocabulary.lattice = Lattice(
        steps, vocabulary.ranks, vocabulary.fallback_cost, fallback_ids
    )
    for byte_pair in {pair for text in piece_to_id for pair in pairwise(text.encode())}:
        vocabulary.joinable[byte_pair] = True

    id_to_bytes = {i: text.encode() for text, i in piece_to_id.items()}
    id_to_bytes |= {i: bytes([byte]) for byte, i in enumerate(vocabulary.byte_ids)}
    id_to_bytes[model.unk_id()] = REPLACEMENT.encode()
    vocabulary.spellings = pa.array(
        [id_to_bytes.get(i, b"") for i in range(model.vocab_size())]
    )
    return vocabulary


def make_piece_search(vocabulary: SimpleNamespace) -> SearchFn:
    """Build a function that encodes a character stream, yielding each id as soon as it is final."""
    rule = (
        viterbi.build_bpe_rule(vocabulary.ranks)
        if vocabulary.ranks
        else viterbi.MIN_COST_RULE
    )
    fallback = partial(_fallback_step, vocabulary)
    return partial(
        viterbi.stream_ids, vocabulary.endings, fallback, vocabulary.longest, rule
    )


def _merge_unknowns(
    ids: np.ndarray, counts: np.ndarray, unknown_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive unknown ids within each text, and return the ids and per-text counts."""
    text_idx = arrays.parent_indices(counts)
    is_unknown = ids == unknown_id
    keep_mask = np.ones(len(ids), bool)
    keep_mask[1:] = ~(
        is_unknown[1:] & is_unknown[:-1] & (text_idx[1:] == text_idx[:-1])
    )
    return ids[keep_mask], np.bincount(text_idx[keep_mask], minlength=len(counts))


class _Codec:
    """Per-task encoder and decoder, backed by a broadcast vocabulary."""

    def __init__(self, pickled: Broadcast) -> None:
        self._pickled = pickled

    @cached_property
    def _vocabulary(self) -> SimpleNamespace:
        return cloudpickle.loads(self._pickled.value)

    @cached_property
    def _search(self) -> SearchFn:
        return make_piece_search(self._vocabulary)

    @cached_property
    def _normalize(self) -> Callable[[str], str]:
        return SentencePieceProcessor(model_proto=self._vocabulary.model).normalize

    def _as_read(self, texts: pa.Array, normalize: bool) -> pa.Array:
        if normalize:
            normalized = pa.array(map(self._normalize, texts.to_pylist()), pa.string())
            return pc.replace_substring(normalized, SPACE_MARK, " ")
        prefixed = pc.binary_join_element_wise(self._vocabulary.prefix, texts, "")
        return pc.if_else(pc.equal(texts, ""), texts, prefixed)

    def _stretch_ids(self, chunks: pa.DictionaryArray) -> pa.ListArray:
        """Encode chunks that fit the search window as one batch, and stream the longer ones."""
        vocabulary = self._vocabulary
        distinct = chunks.dictionary
        is_long = pc.utf8_length(distinct).to_numpy() > vocabulary.longest
        short = vocabulary.lattice.ids(distinct.filter(~is_long))
        long = [
            np.fromiter(self._search(s), np.int32)
            for s in distinct.filter(is_long).tolist()
        ]
        positions = (
            np.where(is_long, len(short) + np.cumsum(is_long), np.cumsum(~is_long)) - 1
        )
        encoded = pa.concat_arrays([short, pa.array(long, short.type)])
        return encoded.take(positions[chunks.indices.to_numpy()])

    def encode(self, texts: pa.Array, normalize: bool) -> pa.Array:
        """Encode each text as piece ids.

        Texts are split into chunks at boundaries that no piece can span. Every lattice path passes
        through these boundaries, so each distinct chunk only needs to be encoded once.
        """
        vocabulary = self._vocabulary
        texts = texts.fill_null("").cast(pa.string())
        data, text_offsets = arrays.to_utf8_buffers(self._as_read(texts, normalize))
        is_split = np.append(arrays.is_char_start(data), True)
        is_split[1:-1] &= ~vocabulary.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        chunks = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        ).dictionary_encode()
        encoded = self._stretch_ids(chunks)
        ids = encoded.values.to_numpy()
        counts = np.diff(
            encoded.offsets.to_numpy()[np.searchsorted(splits, text_offsets)]
        ).astype(np.int64)
        if not vocabulary.byte_ids:
            ids, counts = _merge_unknowns(ids, counts, vocabulary.unknown_id)
        ids = arrays.lists(ids, counts)
        return arrays.records(
            ids=ids, n_pieces=counts, lossless=pc.equal(self.decode(ids), texts)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        vocabulary = self._vocabulary
        ids = id_lists.flatten()
        is_known = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.spellings))
        )
        piece_bytes = vocabulary.spellings.take(pc.if_else(is_known, ids, None))
        data, piece_offsets = arrays.to_utf8_buffers(
            piece_bytes.fill_null(REPLACEMENT.encode())
        )
        text_offsets = piece_offsets[
            arrays.offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = (
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise(text_offsets)
        )
        return pa.array(
            [text.removeprefix(vocabulary.prefix) for text in texts], pa.string()
        )


def _create_codec(df: DataFrame, model_file: str) -> _Codec:
    # A plain broadcast would pickle the Lattice class by reference, and executors may not have it.
    pickled = cloudpickle.dumps(load_vocabulary(model_file))
    return _Codec(df.sparkSession.sparkContext.broadcast(pickled))


def encode_documents(
    docs: DataFrame, model_file: str, *, normalize: bool = False, text: str = "text"
) -> DataFrame:
    """Encode each text, adding its piece ``ids``, the count ``n_pieces`` and a ``lossless`` flag.

    ``lossless`` is true if decoding the ids reproduced the text. Null or empty texts have no ids.
    Texts are never truncated, and duplicate rows get identical results. Ties are broken by the
    shorter last piece in a unigram model, and by the leftmost merge in a BPE model. Empty input
    returns no rows, and existing columns with the output names are overwritten.

    ``normalize`` first applies the model's character and whitespace normalisation. The ids then
    match SentencePiece's own encoder, except for unigram tie-breaking and user-defined symbols,
    which are treated as ordinary pieces. A model without byte fallback emits one unknown id for
    each run of out-of-vocabulary characters.
    """
    encode = partial(_create_codec(docs, model_file).encode, normalize=normalize)
    schema = "ids array<int>, n_pieces bigint, lossless boolean"
    return with_kernel_columns(docs, text, encode, schema)


def decode_documents(
    df: DataFrame, model_file: str, *, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column.

    A null array decodes to null. Control ids are skipped. Null ids, unknown ids and invalid UTF-8
    become U+FFFD. Duplicate rows are preserved, and empty input returns no rows.
    """
    codec = _create_codec(df, model_file)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return df.withColumn(text, when(col(ids).isNotNull(), decode(ids)))
