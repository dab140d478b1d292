"""A forest recomputes each tree's sample for every block and level, so sampling must minimize allocations."""

import tracemalloc

import numpy as np

from weekahead.models.fitting import uniform_hash_values


def test_uniform_hash_peak_memory_is_about_two_arrays():
    seeds = np.arange(100_000)
    tracemalloc.start()
    try:
        uniform_hash_values(seeds, "12345678:1234")
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2.5 * seeds.nbytes
