"""Vectorised ``viterbi`` search over many text segments, each fitting in one window.

All paths converge at the end of a segment, so its ids are emitted there and the window never
slides. Each trie node represents a prefix of a piece, or a single character from one.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from termlens.llm import arrays
from termlens.llm.viterbi import Step, merge_history

# Node for the empty string, also used for characters that appear in no piece.
ROOT = 0
MISSING = -1
# Maximum number of segments searched per batch, regardless of the total text length.
PARALLEL_SEGMENTS = 2**15


def _key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return left << 32 | right


class _MergeConstraints:
    """Determines which adjacent nodes a BPE model leaves unmerged, using their merge histories."""

    def __init__(self, ranks: Mapping[str, float], nodes: Mapping[str, int]) -> None:
        pair_ranks = {
            _key(nodes[piece[:split]], nodes[piece[split:]]): rank
            for piece, rank in ranks.items()
            for split in range(1, len(piece))
            if piece[split:] in nodes
        }
        self._joins = pd.Index(pair_ranks)
        self._join_ranks = np.array([*pair_ranks.values(), np.inf])
        histories = [
            merge_history(ranks, text) if text in ranks else [(text, text, np.inf)]
            for text in nodes
        ]
        heads, tails, next_ranks = zip(*chain.from_iterable(histories), strict=True)
        self._heads, self._tails = (
            np.array([nodes[t] for t in ends]) for ends in (heads, tails)
        )
        self._due = np.array(next_ranks)
        self._first = arrays.offsets(list(map(len, histories)))
        self._is_reachable = self._heads[self._first[1:] - 1] == np.arange(len(nodes))

    def costs(self, left_nodes: np.ndarray, right_nodes: np.ndarray) -> np.ndarray:
        """Return transition costs: 0 where the right node may follow the left, else infinity."""
        pair_idx, pairs = pd.factorize(_key(left_nodes, right_nodes))
        left_nodes, right_nodes = np.divmod(pairs, _key(1, 0))
        costs, pending = np.full(len(pairs), np.inf), np.flatnonzero(
            self._is_reachable[right_nodes]
        )
        left, right = (
            self._first[left_nodes[pending]],
            self._first[right_nodes[pending]],
        )
        while len(pending):
            merge_idx = self._joins.get_indexer(
                _key(self._tails[left], self._heads[right])
            )
            cross_rank = self._join_ranks[merge_idx]
            left_rank = self._due[left]
            right_rank = self._due[right]
            is_unmerged = (cross_rank >= left_rank) | (cross_rank > right_rank)
            is_done = np.minimum(left_rank, right_rank) == np.inf
            costs[pending[is_unmerged & is_done]] = 0
            left, right = left + (left_rank <= right_rank), right + (
                right_rank < left_rank
            )
            pending, left, right = (
                a[is_unmerged & ~is_done] for a in (pending, left, right)
            )
        return costs[pair_idx]


class Lattice:
    """Array representation of a tokenizer's pieces for vectorised Viterbi search.

    Args:
        steps: Mapping from each piece to its Viterbi step.
        ranks: BPE merge ranks, or empty for other models.
        fallback_cost: Cost of an out-of-vocabulary character.
        fallback_ids: Ids encoding such a character: one per byte value, or a single unknown id.
    """

    def __init__(
        self,
        steps: Mapping[str, Step],
        ranks: Mapping[str, float],
        fallback_cost: int,
        fallback_ids: Sequence[int],
    ) -> None:
        prefixes = {
            piece[:length] for piece in steps for length in range(len(piece) + 1)
        }
        texts = sorted(prefixes.union(*steps))
        nodes = {text: node for node, text in enumerate(texts)}
        edges = (_key(nodes[text[:-1]], ord(text[-1])) for text in texts[1:])
        self._children = pd.Index([MISSING, *edges])
        self._ids = np.array(
            [steps[t][2][0] if t in steps else MISSING for t in texts], np.int32
        )
        self._costs = np.array(
            [steps[t][1] if t in steps else fallback_cost for t in texts], float
        )
        self._merges = _MergeConstraints(ranks, nodes) if ranks else None
        self._fallback_ids = np.array(fallback_ids, np.int32)

    def _candidates(self, code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return matching piece and single-character nodes, indexed by length and end position."""
        matches = np.full((lengths.max(initial=1), len(code_points)), MISSING, np.int32)
        has_next = np.ones(len(code_points), bool)
        has_next[arrays.offsets(lengths)[1:] - 1] = False
        pos = np.arange(len(code_points))
        nodes = self._children.get_indexer(code_points)
        matches[0] = np.maximum(nodes, ROOT)
        for match_row in matches[1:]:
            is_active = (nodes != MISSING) & has_next[pos]
            pos = pos[is_active] + 1
            nodes = self._children.get_indexer(_key(nodes[is_active], code_points[pos]))
            match_row[pos] = np.where(self._ids[nodes] == MISSING, MISSING, nodes)
        return matches

    def _best_paths(self, matches: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the node ending at each character on its segment's best path, or ``MISSING``."""
        starts = arrays.offsets(lengths)[:-1]
        n_chars = matches.shape[1]
        # The extra trailing entry is the start state shared by all segments.
        costs = np.zeros(n_chars + 1)
        last_nodes = np.full(n_chars + 1, ROOT)
        spans = np.zeros(n_chars, int)
        for offset in range(len(matches)):
            pos = starts[lengths > offset] + offset
            candidates = matches[: offset + 1].take(pos, axis=1)
            lookback, col_idx = np.nonzero(candidates != MISSING)
            prev = np.where(lookback < offset, pos[col_idx] - lookback - 1, n_chars)
            nodes = candidates[lookback, col_idx]
            step_costs = (
                self._merges.costs(last_nodes[prev], nodes)
                if self._merges
                else self._costs[nodes]
            )
            path_costs = np.full(candidates.shape, np.inf)
            path_costs[lookback, col_idx] = costs[prev] + step_costs
            best = path_costs.argmin(axis=0), np.arange(len(pos))
            costs[pos], last_nodes[pos], spans[pos] = (
                path_costs[best],
                candidates[best],
                best[0] + 1,
            )

        path = np.full(n_chars, MISSING)
        pos = starts + lengths - 1
        while len(pos):
            path[pos] = last_nodes[pos]
            pos = pos - spans[pos]
            pos, starts = pos[pos >= starts], starts[pos >= starts]
        return path

    def ids(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids of each segment's lowest-cost split. Segments must be non-empty."""
        batch_starts = range(0, max(len(segments), 1), PARALLEL_SEGMENTS)
        return pa.concat_arrays(
            self._split(segments.slice(n, PARALLEL_SEGMENTS)) for n in batch_starts
        )

    def _split(self, segments: pa.Array) -> pa.ListArray:
        data = arrays.to_utf8_buffers(segments)[0]
        lengths = pc.utf8_length(segments).to_numpy()
        code_points = np.frombuffer(
            str(data, "utf-8").encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        is_first_byte = arrays.is_char_start(data)
        char_idx = np.cumsum(is_first_byte) - 1
        nodes = self._best_paths(self._candidates(code_points, lengths), lengths)[
            char_idx
        ]
        is_fallback = self._ids[nodes] == MISSING
        ids = np.where(
            is_fallback, self._fallback_ids.take(data, mode="clip"), self._ids[nodes]
        )
        is_emitted = (nodes != MISSING) & (
            is_first_byte | is_fallback & (len(self._fallback_ids) > 1)
        )
        counts = np.bincount(
            arrays.parent_indices(lengths)[char_idx[is_emitted]], minlength=len(lengths)
        )
        return arrays.lists(ids[is_emitted], counts)
