"""Tests that per-task histogram memory does not grow with the length of a block's longest row."""

from types import SimpleNamespace

import numpy as np

from acclaim.learning.trees.forest import Forest
from acclaim.learning.trees.growth import HELD_ENTRIES, TreeGrower
from acclaim.learning.trees.inputs import LogarithmicBins
from acclaim.learning.trees.nodes import make_leaves, make_node_id
from acclaim.learning.trials import MAIN_TRIAL


def build_root_histograms(width):
    """Return the root node's histograms for a block with one empty row and one fully dense row."""
    grower = TreeGrower(
        Forest.single_tree(3, "entropy").rules,
        LogarithmicBins({MAIN_TRIAL: width}),
        2**22,
    )
    row_arrays = {"lengths": np.array([width, 0]), "cells": np.array([width + 1, 1])}
    cell_arrays = {
        "columns": np.arange(width, dtype=np.int32),
        "bins": np.ones(width, np.int16),
    }
    block = row_arrays | cell_arrays | {"hash": np.arange(2), "label": np.arange(2)}
    root = make_leaves(
        make_node_id([0]),
        {
            "size": np.array([2.0]),
            "positives": np.ones(1),
            "cells": np.array([width + 2.0]),
        },
    )
    return (
        entries
        for _, entries in grower._count(
            SimpleNamespace(value={(MAIN_TRIAL, 0): root}), 0, (MAIN_TRIAL, 0), block
        )
    )


def test_wide_row_histogram_is_built_in_bounded_column_chunks():
    column_chunks = [
        entries["column"] for entries in build_root_histograms(4 * HELD_ENTRIES)
    ]
    assert max(map(len, column_chunks)) < 1.1 * HELD_ENTRIES
    np.testing.assert_array_equal(
        np.sort(np.concatenate(column_chunks)), np.arange(4 * HELD_ENTRIES)
    )
