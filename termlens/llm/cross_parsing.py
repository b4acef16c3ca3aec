"""Greedily parse texts into the longest phrases that occur in a sample.

Parsing runs the sample's suffix automaton over each text. To vectorize the scan, texts are split
into blocks, and each block starts from the predicted end state of the previous block. Mispredicted
blocks are rescanned in order, so the result matches a single sequential scan.
"""

from dataclasses import dataclass

import numpy as np

from termlens.llm import arrays

BLOCK_BYTES = 256
# Number of trailing bytes used to predict a block's end state.
LOOKBACK_BYTES = 64
# Maximum number of blocks scanned at once.
PARALLEL_BLOCKS = 8192
# Pads the last block of each text. Input texts must not contain this byte.
PADDING = 0
# Reserved transition table columns, followed by the columns for the sample's alphabet.
PADDING_COLUMN, UNKNOWN_COLUMN, FIRST_KNOWN_COLUMN = range(3)


@dataclass(frozen=True)
class Blocks:
    """Non-empty texts split into rows of ``data``; ``firsts`` indexes each text's first block."""

    data: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of_texts(cls, texts: list[bytes]) -> "Blocks":
        """Split texts into padded, fixed-size blocks."""
        padded = [
            text + bytes([PADDING]) * (-len(text) % BLOCK_BYTES) for text in texts
        ]
        data = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, BLOCK_BYTES)
        return cls(data, arrays.offsets(list(map(len, padded)))[:-1] // BLOCK_BYTES)

    @property
    def sizes(self) -> np.ndarray:
        """Number of non-padding bytes in each block."""
        return (self.data != PADDING).sum(axis=1)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-block values for each text."""
        return np.add.reduceat(values, self.firsts)


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Build an automaton whose paths from state 0 are the substrings (Blumer et al., 1985)."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    last = 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if lengths[target] == lengths[state] + 1:
            links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = links[last] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = links[state]
    return transitions


def build_automaton_edges(sample: bytes) -> np.ndarray:
    """Return the source states, bytes and target states of the suffix automaton's transitions."""
    automaton = build_suffix_automaton(sample)
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(automaton)
        for edge in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3).T


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a flat transition table and a byte-to-column lookup.

    Each cell stores twice the next state's row offset, plus 1 if the byte starts a new phrase.
    A byte that cannot extend the current match falls back to the start state's transition.
    """
    source, byte, target = edges
    alphabet = np.flatnonzero(np.bincount(byte))
    columns = np.full(256, UNKNOWN_COLUMN, np.uint8)
    columns[PADDING] = PADDING_COLUMN
    columns[alphabet] = FIRST_KNOWN_COLUMN + np.arange(len(alphabet))
    width = FIRST_KNOWN_COLUMN + len(alphabet)
    fallback_row = np.ones(width, np.int32)
    fallback_row[PADDING_COLUMN] = 0
    fallback_row[columns[byte[source == 0]]] += 2 * width * target[source == 0]
    table = np.tile(fallback_row, target.max(initial=0) + 1)
    table[source * width + columns[byte]] = 2 * width * target + (source == 0)
    return table, columns


def _scan_blocks(
    table: np.ndarray, blocks: np.ndarray, start_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Scan each block from its start state and return the phrase start counts and end states."""
    counts = np.zeros(len(blocks), np.int32)
    cells = start_states << 1
    for offset in range(0, len(blocks), PARALLEL_BLOCKS):
        chunk = slice(offset, offset + PARALLEL_BLOCKS)
        for column in blocks[chunk].T.copy():
            cells[chunk] = table.take((cells[chunk] >> 1) + column)
            counts[chunk] += cells[chunk] & 1
    return counts.astype(np.int64), cells >> 1


def _scan_block(table: memoryview, block: bytes, state: int) -> tuple[int, int]:
    num_phrases = 0
    for column in block:
        cell = table[state + column]
        num_phrases = num_phrases + (cell & 1)
        state = cell >> 1
    return num_phrases, state


def count_phrases(blocks: Blocks, edges: np.ndarray) -> np.ndarray:
    """Count the phrases starting in each block. A byte not in the sample counts as one phrase."""
    table, columns = _build_transition_table(edges)
    encoded = np.frombuffer(blocks.data.tobytes().translate(columns), np.uint8)
    encoded = encoded.reshape(blocks.data.shape)
    root_states = np.zeros(len(blocks.data), np.int32)
    is_continuation = np.ones(len(encoded) + 1, bool)
    is_continuation[blocks.firsts] = is_continuation[-1] = False

    start_states = (
        np.roll(_scan_blocks(table, encoded[:, -LOOKBACK_BYTES:], root_states)[1], 1)
        * is_continuation[:-1]
    )
    counts, end_states = _scan_blocks(table, encoded, start_states)
    for i in np.flatnonzero(
        is_continuation[:-1] & (start_states != np.roll(end_states, 1))
    ).tolist():
        while is_continuation[i] and start_states[i] != end_states[i - 1]:
            start_states[i] = end_states[i - 1]
            counts[i], end_states[i] = _scan_block(
                table.data, encoded[i].tobytes(), int(start_states[i])
            )
            i += 1
    return counts
