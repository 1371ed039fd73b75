"""Measure the peak memory usage of a task function."""

import tracemalloc
from collections.abc import Callable

import pyarrow as pa

# A memory pool must outlive the buffers allocated from it.
_pools = []


def measure_total_peak_memory(func: Callable) -> tuple:
    """Return the result of ``func`` and the sum of its peak Python heap and peak Arrow usage in bytes."""
    # The first run is a warm-up that keeps Arrow's lazy imports out of the measurement.
    result = func()
    default_pool = pa.default_memory_pool()
    _pools.append(pa.proxy_memory_pool(default_pool))
    pa.set_memory_pool(_pools[-1])
    tracemalloc.start()
    try:
        func()
        peak_bytes = tracemalloc.get_traced_memory()[1] + _pools[-1].max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(default_pool)
    return result, peak_bytes
