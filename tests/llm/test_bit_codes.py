from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prorrata.llm.bit_codes import EliasFano, golomb_decode, golomb_encode

SORTED_INTEGERS_STRATEGY = st.sampled_from([3, 1_000, 2**64 - 1]).flatmap(
    lambda max_value: st.lists(st.integers(0, max_value), max_size=300).map(sorted)
)


@settings(database=None, deadline=None)
@given(SORTED_INTEGERS_STRATEGY)
def test_golomb_and_elias_fano_round_trip(values):
    array = np.array(values, np.uint64)
    assert golomb_decode(golomb_encode(array)).tolist() == values
    assert (
        EliasFano.open(EliasFano.encode(array)).select(0, len(values)).tolist()
        == values
    )


def test_elias_fano_selects_values_and_ranges_across_sample_boundaries():
    rng = np.random.default_rng(1)
    values = np.cumsum(rng.choice([0, 1, 40, 90_000], 1_000, p=[0.2, 0.4, 0.39, 0.01]))
    encoded = EliasFano.open(EliasFano.encode(values))
    assert [encoded[i] for i in range(1_000)] == values.tolist()
    for start, stop in np.sort(rng.integers(0, 1_001, (200, 2))).tolist():
        assert encoded.select(start, stop).tolist() == values[start:stop].tolist()
    with pytest.raises(IndexError):
        encoded[1_000]


@pytest.mark.parametrize(
    "encode, excess", [(golomb_encode, 1.7), (EliasFano.encode, 2.3)]
)
def test_encoded_size_is_near_theoretical_minimum(encode, excess):
    values = np.sort(np.random.default_rng(2).integers(0, 10**8, 50_000))
    assert (
        8 * len(encode(values)) / len(values) < math.log2(10**8 / len(values)) + excess
    )
