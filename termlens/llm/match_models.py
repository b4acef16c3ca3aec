"""Match models: bit predictors based on what previously followed the same long context.

The local model works within one text and predicts the byte that followed the previous occurrence of
the last seven bytes. The corpus model splits all texts into passages by content-defined chunking on
a hash of those seven bytes. If the same passage has followed a hashed context more than once, it
predicts that passage's bytes. Each model's confidence grows with its match length, and for each
byte the more confident prediction is passed to the mixer.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from termlens.llm import arrays
from termlens.llm.byte_contexts import HISTORY_BYTES, last_bytes, read

NO_PREDICTION = -1
# Average passage length, and the maximum number of bytes the corpus model predicts per passage.
PASSAGE_BYTES, PREDICTED_BYTES = 128, 1024
# Number of seven-byte n-grams in a passage's context.
CONTEXT_GRAMS = 3
# Consecutive correct predictions needed for each confidence level, starting at level 1.
MATCH_LENGTH_THRESHOLDS = (0, 3, 8, 24)
# Log odds passed to the mixer for each confidence level. Level 0 means no prediction.
ODDS = (0, 1, 3, 18, 40)


def _build_entry_table() -> np.ndarray:
    """Build the entry table, indexed by nibble and cell. Log odds are 0 after the first wrong bit."""
    is_wrong = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        int
    )
    signs = (1 - 2 * is_wrong) * (is_wrong.cumsum(axis=1) == is_wrong)
    return (
        np.multiply.outer(ODDS, signs)
        .astype(np.int8)
        .view("<i4")
        .reshape(-1, 2)
        .T.copy()
    )


ENTRIES = _build_entry_table()


def _hash_grams(grams: np.ndarray) -> np.ndarray:
    return (grams & 2 ** (8 * HISTORY_BYTES) - 1) * arrays.HASH_MULTIPLIER


def _cells(
    predictions: np.ndarray, data: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each byte's ``ENTRIES`` index: 256 * confidence + the mask of mispredicted bits."""
    follows_match = np.concatenate([[False], predictions[:-1] == data[:-1]])
    follows_match[lengths.cumsum() - lengths] = False
    confidence = np.ones(len(data), np.int16)
    match_length = 1
    for threshold in MATCH_LENGTH_THRESHOLDS[1:]:
        while match_length < threshold:
            # Two overlapping or adjacent runs of correct predictions form a longer match.
            shift = min(match_length, threshold - match_length)
            follows_match[shift:] &= follows_match[:-shift]
            match_length += shift
        confidence += follows_match
    return (predictions != NO_PREDICTION) * (confidence << 8 | predictions ^ data)


def confidences(cells: np.ndarray) -> np.ndarray:
    """Extract the confidence each prediction had before its byte was observed."""
    return cells >> 8


def local_match_cells(grams: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each byte's ``ENTRIES`` index, predicting from earlier matches in the same text."""
    packed = _hash_grams(grams)
    positions, hashes = packed.view("<u4").reshape(-1, 2).T
    positions[:] = np.arange(len(grams), dtype=np.uint32)
    packed.sort()
    repeated = np.flatnonzero(hashes[1:] == hashes[:-1])
    current = positions[repeated + 1]
    previous = positions[repeated]
    in_same_text = (
        previous
        >= (lengths.cumsum() - lengths).astype(np.uint32).repeat(lengths)[current]
    )
    data = last_bytes(grams)
    predictions = np.full(len(grams), NO_PREDICTION, np.int16)
    predictions[current[in_same_text]] = data[previous[in_same_text]]
    return _cells(predictions, data, lengths)


def passages(
    grams: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context hash, start offset and predictable byte count of every passage.

    Passage contexts are negative, which distinguishes them from short byte contexts.
    """
    text_starts = lengths.cumsum() - lengths
    is_start = _hash_grams(grams) < 2**64 // PASSAGE_BYTES
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    text_starts = text_starts[np.searchsorted(text_starts, starts, side="right") - 1]
    contexts = np.zeros(len(starts), np.uint64)
    for lookback in range(0, CONTEXT_GRAMS * HISTORY_BYTES, HISTORY_BYTES):
        contexts = arrays.mix64(
            contexts + _hash_grams(grams[np.maximum(starts - lookback, text_starts)])
        )
    sizes = np.minimum(np.diff(starts, append=len(grams)), PREDICTED_BYTES)
    return (contexts | 2**63).view(np.int64), starts, sizes


def _extract_passages(texts: pa.Array) -> pa.RecordBatch:
    """Return each ``passage`` with its ``context``, a ``digest`` of both and its source ``row``."""
    grams, lengths = read(texts)
    contexts, starts, sizes = passages(grams, lengths)
    data = last_bytes(grams).astype(np.uint8).tobytes()
    passage_bytes = pa.array(
        [data[span] for span in map(slice, starts.tolist(), (starts + sizes).tolist())]
    )
    digests = arrays.hash_strings(passage_bytes).view(np.int64) ^ contexts
    rows = np.searchsorted(lengths.cumsum(), starts, side="right")
    return pa.record_batch(
        {"context": contexts, "passage": passage_bytes, "digest": digests, "row": rows}
    )


def list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``digest`` of each (context, passage) pair, with its source text's ``holder``."""
    for batch in arrays.rebatch_by_size(batches, "text"):
        extracted = _extract_passages(batch["text"])
        yield pa.record_batch(
            {
                "digest": extracted["digest"],
                "holder": batch["holder"].take(extracted["row"]),
            }
        )


def spell_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve each text's ``digests`` to their ``context`` and ``passage``, with their ``uses``."""
    for batch in arrays.rebatch_by_size(batches, "text"):
        extracted = _extract_passages(batch["text"])
        digests = batch["digests"].flatten()
        _, passage_indices, digest_indices = np.intersect1d(
            extracted["digest"], digests, return_indices=True
        )
        resolved = extracted.select(["context", "passage"]).take(passage_indices)
        yield resolved.append_column(
            "uses", batch["uses"].flatten().take(digest_indices)
        )


class PassageIndex:
    """Lookup from a context hash to the passage that repeatedly follows it in the corpus."""

    def __init__(self, contexts: np.ndarray, known_passages: pa.Array) -> None:
        self._contexts = pd.Index(contexts)
        self._data, self._bounds = arrays.to_utf8_buffers(known_passages)

    def cells(self, grams: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each byte's ``ENTRIES`` index, predicting from the indexed passages."""
        contexts, starts, sizes = passages(grams, lengths)
        indices = self._contexts.get_indexer(contexts)
        starts, sizes, indices = (
            column[indices >= 0] for column in (starts, sizes, indices)
        )
        offsets = self._bounds[indices]
        sizes = np.minimum(sizes, self._bounds[indices + 1] - offsets)
        predictions = np.full(len(grams), NO_PREDICTION, np.int16)
        predictions[arrays.concat_ranges(starts, sizes)] = self._data[
            arrays.concat_ranges(offsets, sizes)
        ]
        return _cells(predictions, last_bytes(grams), lengths)


def best_match_cells(
    grams: np.ndarray, lengths: np.ndarray, passage_index: PassageIndex
) -> np.ndarray:
    """Return each byte's ``ENTRIES`` index from the more confident model (the corpus one on ties)."""
    local_cells = local_match_cells(grams, lengths)
    corpus_cells = passage_index.cells(grams, lengths)
    return np.where(
        confidences(local_cells) > confidences(corpus_cells), local_cells, corpus_cells
    )
