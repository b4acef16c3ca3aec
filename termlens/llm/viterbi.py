"""Streaming Viterbi decoder that segments text into subword pieces.

Each character boundary has a backpointer along the best piece that ends there. The decoder keeps
states only for a window the length of the longest piece, and emits token ids whenever all surviving
paths converge on one boundary. The model type determines which piece is best:

* Unigram: the piece on the minimum-cost path. The state is that path's cost.
* BPE: a segmentation matches the BPE output if and only if the merges keep every adjacent pair of
  pieces separate (Berglund and van der Merwe, 2023). Each transition is therefore either zero-cost
  or invalid, and the state is the last piece.
"""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from typing import Any, NamedTuple

# LRU cache sizes for per-piece merge histories and for transitions between pieces.
REMEMBERED_PIECES = 2**15
REMEMBERED_TRANSITIONS = 2**17

# One piece on a path: (negated length, cost, token ids, text).
Step = tuple[int, int, tuple[int, ...], str]
# A piece's (first part, last part, next merge rank) before each merge and after the final one.
History = list[tuple[str, str, float]]


class DecodingRule(NamedTuple):
    """An initial state, and a function that selects the next step and state from recent states."""

    start: Any
    choose: Callable[[Sequence[Step], deque], tuple[Step, Any]]


def _min_cost_step(steps: Sequence[Step], costs: deque) -> tuple[Step, int]:
    min_cost = math.inf
    for step in steps:
        cost = costs[step[0]] + step[1]
        if cost <= min_cost:
            min_cost, best_step = cost, step
    return best_step, min_cost


# Ties are broken in favour of the shorter last piece.
MIN_COST_RULE = DecodingRule(0, _min_cost_step)


def merge_history(ranks: Mapping[str, float], piece: str) -> History:
    """Return the BPE merge history of a piece encoded in isolation."""
    parts, history = list(piece), []
    while True:
        pair_ranks = [
            ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        min_rank = min(pair_ranks, default=math.inf)
        history.append((parts[0], parts[-1], min_rank))
        if min_rank == math.inf:
            return history
        idx = pair_ranks.index(min_rank)
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]


def build_bpe_rule(ranks: Mapping[str, float]) -> DecodingRule:
    """Build the decoding rule for BPE, which merges the lowest-rank pair first, leftmost on ties."""
    get_history = lru_cache(REMEMBERED_PIECES)(partial(merge_history, ranks))

    @lru_cache(REMEMBERED_TRANSITIONS)
    def is_valid_transition(left: str, right: str) -> bool:
        is_reachable = get_history(right)[-1][0] == right
        if not (left and is_reachable):
            return is_reachable
        left_history = iter(get_history(left))
        right_history = iter(get_history(right))
        (_, tail, left_rank), (head, _, right_rank) = next(left_history), next(
            right_history
        )
        while True:
            boundary_rank = ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                head, _, right_rank = next(right_history)
            elif left_rank < math.inf:
                _, tail, left_rank = next(left_history)
            else:
                return True

    def choose_step(steps: Sequence[Step], pieces: deque) -> tuple[Step, str]:
        # Exactly one step is valid, so the last candidate (a single character) needs no check.
        for step in steps:
            if step[0] == -1 or is_valid_transition(pieces[step[0]], step[3]):
                break
        return step, step[3]

    return DecodingRule("", choose_step)


def _find_convergence_point(backpointers: list[Step], prefix_length: int) -> int:
    """Return the last boundary shared by the best paths to every possible start of a next piece."""
    frontier = set(range(len(backpointers) - prefix_length, len(backpointers) + 1))
    while len(frontier) > 1:
        boundary = max(frontier)
        frontier.remove(boundary)
        frontier.add(boundary + backpointers[boundary - 1][0])
    return frontier.pop()


def _backtrack_token_ids(backpointers: list[Step], boundary: int) -> Iterator[int]:
    reversed_ids = []
    while boundary:
        offset, _, token_ids, _ = backpointers[boundary - 1]
        reversed_ids += token_ids[::-1]
        boundary += offset
    return reversed(reversed_ids)


def stream_ids(
    endings: Mapping[str, Sequence[Step]],
    fallback: Callable[[str], Step],
    window: int,
    rule: DecodingRule,
    characters: Iterable[str],
) -> Iterator[int]:
    """Yield the token ids of the best segmentation of a character stream as they become final.

    Args:
        endings: Maps each prefix of a piece to the steps that match its suffixes, from the longest
            down to its last character. The empty prefix has no steps.
        fallback: Returns the step for a character that neither starts nor continues any piece.
        window: The length of the longest piece.
    """
    states = deque([rule.start], maxlen=window)
    choose_step = rule.choose
    backpointers = []
    prefix = ""
    flush_threshold = window
    for character in characters:
        prefix += character
        while prefix not in endings:
            prefix = prefix[1:]
        step, state = choose_step(endings[prefix] or [fallback(character)], states)
        states.append(state)
        backpointers.append(step)
        if len(backpointers) >= flush_threshold:
            boundary = _find_convergence_point(backpointers, len(prefix))
            yield from _backtrack_token_ids(backpointers, boundary)
            del backpointers[:boundary]
            flush_threshold = 2 * len(backpointers) + window
    yield from _backtrack_token_ids(backpointers, len(backpointers))
