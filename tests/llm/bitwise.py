"""Pure-Python reference implementation of context mixing, bit by bit with no lookahead."""

import math
from collections import Counter, defaultdict
from operator import itemgetter, mul

from termlens.llm import arrays, context_mixing, match_models
from termlens.llm.mixer import DEFAULT_MIXER_CONFIG
from tests.llm.corpus import split_words

CONTEXT_BYTES = 21
UNIT = 2**-12


def padded(text):
    """Normalize and encode a text, left-padded with newlines to fill the initial contexts."""
    return b"\n" * CONTEXT_BYTES + " ".join(split_words(text)).encode() + b"\n"


def is_passage_start(data, pos):
    """Return whether a passage starts at ``pos``, based on a hash of the previous seven bytes."""
    hashed = (
        int.from_bytes(data[pos - 7 : pos], "little") * arrays.HASH_MULTIPLIER % 2**64
    )
    return pos == CONTEXT_BYTES or hashed < 2**64 // match_models.PASSAGE_BYTES


def clip(value, limit):
    """Clip ``value`` to the range ``[-limit, limit]``."""
    return max(-limit, min(value, limit))


def sigmoid(logit):
    """Convert scaled log odds to a probability."""
    return 1 / (1 + math.exp(-logit / 6))


class BitwiseModel:
    """Model of bit counts per context and the most frequent repeated passage per long context."""

    def __init__(self, texts, orders):
        self.orders = orders
        self.counts = defaultdict(Counter)
        passage_counts = Counter()
        for data in map(padded, texts):
            start = CONTEXT_BYTES
            for pos in range(CONTEXT_BYTES, len(data)):
                bits = f"{data[pos]:08b}"
                for order in orders:
                    for bit_pos in range(8):
                        self.counts[data[pos - order : pos], bits[:bit_pos]][
                            bits[bit_pos]
                        ] += 1
                if pos + 1 == len(data) or is_passage_start(data, pos + 1):
                    passage = data[start : pos + 1][: match_models.PREDICTED_BYTES]
                    passage_counts[data[start - CONTEXT_BYTES : start], passage] += 1
                    start = pos + 1
        ranked = sorted(
            (count, passage, context)
            for (context, passage), count in passage_counts.items()
        )
        self.passages = {
            context: passage for count, passage, context in ranked if count > 1
        }

    def counted_odds(self, context, bit_prefix):
        """Return the log odds of a 1, given a context and the current byte's bit prefix."""
        bit_counts = self.counts[context, bit_prefix]
        return clip(
            round(6 * math.log((bit_counts["1"] + 0.25) / (bit_counts["0"] + 0.25))), 63
        )

    def guesses(self, data):
        """Yield the prediction and confidence of the more confident match model for each byte."""
        next_bytes, match_lengths = {}, [0, 0]
        for pos in range(CONTEXT_BYTES, len(data)):
            if is_passage_start(data, pos):
                passage_iter = iter(
                    self.passages.get(data[pos - CONTEXT_BYTES : pos], b"")
                )
            predictions = next(passage_iter, None), next_bytes.get(data[pos - 7 : pos])
            candidates = (
                (
                    byte,
                    sum(
                        length >= threshold
                        for threshold in match_models.MATCH_LENGTH_THRESHOLDS
                    ),
                )
                for byte, length in zip(predictions, match_lengths, strict=True)
                if byte is not None
            )
            yield max(candidates, key=itemgetter(1), default=(0, 0))
            next_bytes[data[pos - 7 : pos]] = data[pos]
            match_lengths = [
                (match_lengths[model] + 1) * (predictions[model] == data[pos])
                for model in range(2)
            ]

    def evidence(self, data):
        """Yield the mixer gate, each predictor's log odds of a 1 and the actual value per bit."""
        for pos, (prediction, confidence) in enumerate(
            self.guesses(data), start=CONTEXT_BYTES
        ):
            contexts, bits = [
                data[pos - order : pos] for order in self.orders
            ], f"{data[pos]:08b}"
            num_frequent = sum(
                self.counts[context, ""].total() >= 128 for context in contexts
            )
            gate = 4 * num_frequent + max(confidence - 1, 0)
            for bit_pos in range(8):
                inputs = [
                    self.counted_odds(context, bits[:bit_pos]) for context in contexts
                ]
                odds = match_models.ODDS[confidence] * f"{prediction:08b}".startswith(
                    bits[:bit_pos]
                )
                inputs.append(odds if f"{prediction:08b}"[bit_pos] == "1" else -odds)
                yield gate, inputs, int(bits[bit_pos])

    def bits(self, text, config=DEFAULT_MIXER_CONFIG):
        """Return the code length of a text in bits."""
        initial_weights = context_mixing.build_initial_weights(
            len(self.orders)
        ).T.tolist()
        weights = [
            [round(weight / UNIT) * UNIT for weight in row] for row in initial_weights
        ]
        total = 0.0
        outcomes = Counter()
        new_outcomes = Counter()
        gradients = Counter()
        for num_bits, (gate, inputs, bit) in enumerate(
            self.evidence(padded(text)), start=1
        ):
            logit = clip(round(sum(map(mul, weights[gate], inputs))), 63)
            ones = outcomes[logit, 1]
            count = outcomes[logit, 1] + outcomes[logit, 0]
            calibrated = (config.map_inertia * sigmoid(logit) + ones) / (
                config.map_inertia + count
            )
            total -= math.log2(calibrated if bit else 1 - calibrated)
            new_outcomes.update([(logit, bit), (-logit, 1 - bit)])
            for predictor, odds in enumerate(inputs):
                gradients[gate, predictor] += (
                    odds * round((bit - sigmoid(logit)) / UNIT) * UNIT
                )
            if num_bits % (8 * config.step_bytes) == 0:
                for (gate, predictor), gradient in gradients.items():
                    updated = (
                        weights[gate][predictor]
                        + round(gradient * (config.rate / 6 / UNIT)) * UNIT
                    )
                    weights[gate][predictor] = clip(updated, 4)
                outcomes.update(new_outcomes)
                new_outcomes, gradients = Counter(), Counter()
        return total
