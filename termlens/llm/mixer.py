"""An online logistic mixer with an adaptive probability map (APM), vectorized across texts.

Each predictor supplies two entries per byte, one per nibble. An entry packs four signed bytes: the
log odds of each observed bit, given the preceding bits. The mixer computes their weighted sum using
a weight set selected by a gate, and the APM calibrates each quantized level of that sum against its
observed accuracy.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

NIBBLE_BITS = 4
# Log odds are quantized to integers: units per nat, and the maximum absolute value.
ODDS_SCALE, ODDS_LIMIT = 6, 63
# Weights and errors are multiples of this step, so sums are exact regardless of summation order.
QUANTIZATION_STEP = 2.0**-12
MAX_WEIGHT = 4
# The probability p and the prediction error 1 - p at each log-odds level.
SIGMOID_TABLE = 1 / (1 + np.exp(-np.arange(-ODDS_LIMIT, ODDS_LIMIT + 1) / ODDS_SCALE))
ERROR_TABLE = (
    np.rint((1 - SIGMOID_TABLE) / QUANTIZATION_STEP) * QUANTIZATION_STEP
).astype(np.float32)
# Texts are processed in groups that read this many bytes per step, to fit in the CPU cache.
GROUP_BYTES = 2**11

# Returns the entries (by predictor and nibble) and the gates for the given byte positions.
# Position -1 marks padding and has zero log odds.
PredictionFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class MixerConfig:
    """Learning parameters for the mixer and the APM. Both are reset for each text.

    Attributes:
        step_bytes: Number of bytes between updates. Smaller steps are slower.
        rate: Learning rate: the weight change for an error of 1 at log odds of one nat.
        map_inertia: Strength of the APM's prior (the mixer output), as a pseudocount of bits.
    """

    step_bytes: int = 16
    rate: float = 0.004
    map_inertia: float = 256.0

    def __post_init__(self) -> None:
        if self.step_bytes < 1 or self.rate < 0 or self.map_inertia <= 0:
            raise ValueError(
                "the step and the inertia must be positive, and the rate not negative"
            )


DEFAULT_MIXER_CONFIG = MixerConfig()


def _unpack_log_odds(entries: np.ndarray) -> np.ndarray:
    """Unpack entries into log odds, indexed by predictor, bit and byte."""
    log_odds = np.empty((len(entries), NIBBLE_BITS, entries.shape[1]), np.int8)
    for bit in range(NIBBLE_BITS):
        log_odds[:, bit] = entries >> 8 * bit if bit else entries
    return log_odds.astype(np.float32).reshape(-1, 2 * NIBBLE_BITS, entries.shape[1])


class _OnlineMixer:
    """Mixer and APM state for a group of texts whose bytes are interleaved within each step.

    ``weights`` is indexed by predictor, text and gate. ``outcomes`` is indexed by level and text: a
    level's own count is its correct predictions, and the opposite level's count is its errors.
    """

    def __init__(
        self, weights: np.ndarray, outcomes: np.ndarray, config: MixerConfig
    ) -> None:
        self.weights = weights.copy()
        self.outcomes = outcomes.copy()
        self._rate = config.rate
        num_predictors, self._texts, num_gates = weights.shape
        text_indices = np.tile(np.arange(self._texts), config.step_bytes)
        self._first_weights = (
            np.add.outer(np.arange(num_predictors) * self._texts, text_indices)
            * num_gates
        )
        self._even_outcomes = (ODDS_LIMIT * self._texts + text_indices).astype(
            np.float32
        )
        self._errors = ERROR_TABLE.repeat(self._texts)

    def mix(self, entries: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """Mix the predictions, update the weights and return each bit's index into ``outcomes``."""
        log_odds = _unpack_log_odds(entries)
        weight_indices = self._first_weights + gates.astype(np.intp)
        mixed = np.einsum(
            "pbn,pn->bn", log_odds, self.weights.take(weight_indices, mode="wrap")
        )
        np.rint(mixed, out=mixed).clip(-ODDS_LIMIT, ODDS_LIMIT, out=mixed)
        mixed *= self._texts
        mixed += self._even_outcomes
        outcome_indices = mixed.astype(np.int32).astype(np.intp)

        byte_gradients = np.einsum(
            "pbn,bn->pn", log_odds, self._errors.take(outcome_indices, mode="wrap")
        )
        gradients = np.zeros(self.weights.shape)
        np.add.at(
            gradients.ravel(),
            weight_indices.ravel(),
            byte_gradients.ravel().astype(float),
        )
        gradients *= self._rate / ODDS_SCALE / QUANTIZATION_STEP
        self.weights += (
            np.rint(gradients, out=gradients).astype(np.float32) * QUANTIZATION_STEP
        )
        self.weights.clip(-MAX_WEIGHT, MAX_WEIGHT, out=self.weights)
        return outcome_indices

    def refine(self, outcome_indices: np.ndarray) -> np.ndarray:
        """Compute each byte's code length in bits under the APM, then update the outcome counts."""
        inverse_probs = self.outcomes[::-1] / self.outcomes
        inverse_probs += 1
        # Multiply the per-bit values first, so only one logarithm is needed per byte.
        byte_inverse_probs = inverse_probs.take(outcome_indices, mode="wrap").prod(
            axis=0
        )
        np.add.at(self.outcomes.ravel(), outcome_indices.ravel(), 1.0)
        return np.log2(byte_inverse_probs)


def _iter_step_positions(
    starts: np.ndarray, lengths: np.ndarray, offsets: range
) -> Iterator[np.ndarray]:
    """Yield the byte positions to read at each step. Assumes no text ends before the last step."""
    step_offsets = np.arange(offsets.step)[:, None]
    base_positions = starts + step_offsets
    for offset in offsets[:-1]:
        yield base_positions.ravel() + offset
    yield np.where(
        step_offsets + offsets[-1] < lengths, base_positions + offsets[-1], -1
    ).ravel()


def _group_code_lengths(
    predict: PredictionFn,
    starts: np.ndarray,
    lengths: np.ndarray,
    first: np.ndarray,
    config: MixerConfig,
) -> np.ndarray:
    """Compute code lengths for a group of texts sorted by descending length."""
    weights = (
        (np.rint(first / QUANTIZATION_STEP) * QUANTIZATION_STEP)
        .astype(np.float32)[:, None]
        .repeat(len(starts), axis=1)
    )
    outcomes = (config.map_inertia * SIGMOID_TABLE)[:, None].repeat(len(starts), axis=1)
    padded_lengths = lengths + -lengths % config.step_bytes
    bits = np.zeros((config.step_bytes, len(starts)))
    for start, stop in pairwise([0, *np.unique(padded_lengths).tolist()]):
        num_active = np.count_nonzero(padded_lengths >= stop)
        mixer = _OnlineMixer(weights[:, :num_active], outcomes[:, :num_active], config)
        for positions in _iter_step_positions(
            starts[:num_active],
            lengths[:num_active],
            range(start, stop, config.step_bytes),
        ):
            bits[:, :num_active] += mixer.refine(
                mixer.mix(*predict(positions))
            ).reshape(-1, num_active)
        weights, outcomes = mixer.weights, mixer.outcomes
    # Subtract the padding in each text's last step, which costs eight bits per byte at zero log odds.
    return sum(bits) - 8 * (padded_lengths - lengths)


def compute_code_lengths(
    predict: PredictionFn,
    lengths: np.ndarray,
    initial_weights: np.ndarray,
    config: MixerConfig,
) -> np.ndarray:
    """Return the code length in bits of each of the concatenated texts.

    ``initial_weights`` is indexed by predictor and gate.
    """
    starts = lengths.cumsum() - lengths
    bits = np.empty(len(lengths))
    order = np.argsort(-lengths)
    group_size = max(GROUP_BYTES // config.step_bytes, 1)
    for group in np.split(order, range(group_size, len(order), group_size)):
        bits[group] = _group_code_lengths(
            predict, starts[group], lengths[group], initial_weights, config
        )
    return bits
