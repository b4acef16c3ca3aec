"""Tests for hash-based deduplication and id encoding, using Python sets as the reference."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from termlens.llm import arrays

VALUES = st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1))


@given(VALUES)
def test_approx_deduplicate_preserves_distinct_values(values):
    assert set(arrays.approx_deduplicate(np.array(values, np.uint64)).tolist()) == set(
        values
    )


@given(st.lists(VALUES), st.integers(1, 8))
def test_id_encoder_round_trips_despite_hash_collisions(batches, bits):
    encoder = arrays.IdEncoder(bits)
    encoded = [encoder(np.array(values, np.uint64)) for values in batches]
    assert [encoder.values[ids].tolist() for ids in encoded] == batches
    assert set(encoder.values.tolist()) == {0}.union(*batches)
    assert [len(set(ids)) for ids in encoded] == [
        len(set(values)) for values in batches
    ]


def test_id_encoder_reuses_ids_for_cached_values():
    encoder = arrays.IdEncoder()
    values = np.arange(1000, dtype=np.uint64)
    initial_ids = encoder(values)
    assert encoder(values[::-1]).tolist() == initial_ids[::-1].tolist()
    assert len(encoder.values) == len(values)
