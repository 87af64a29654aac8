"""Test that normalising a popular product's sparse row uses little more memory than the resulting block."""

import tracemalloc

import numpy as np
import pyarrow as pa

from acclaim.learning.blocks import to_numpy_arrays
from acclaim.learning.sparse import _cells_of


def test_long_row_is_normalised_in_chunks():
    size = 2**20
    terms = {
        "column": np.arange(size),
        "section": np.ones(size, np.int8),
        "value": np.full(size, 2.0),
    }
    cells = {
        "entry": np.append([5, 6], np.arange(size)),
        "count": np.append([3, 4], np.ones(size, int)),
    }
    shard = (
        to_numpy_arrays(pa.table({"asin": ["small", "popular"], "lengths": [2, size]}))
        | terms
        | cells
    )
    keys = pa.chunked_array([["popular", "absent", "small"]])
    tracemalloc.start()
    try:
        block = _cells_of(keys, shard, "value", np.float32)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(block["lengths"], [size, 0, 2])
    np.testing.assert_array_equal(block["columns"], np.append(np.arange(size), [5, 6]))
    np.testing.assert_array_equal(
        block["values"],
        np.float32(np.append(np.full(size, size**-0.5), [3 / 5, 4 / 5])),
    )
    assert peak_bytes < 2 * sum(array.nbytes for array in block.values())
