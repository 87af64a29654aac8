"""Connected components from a pairwise test within groups, without materializing pairs or collecting whole groups."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from acclaim.llm.batches import map_groups
from acclaim.llm.components import connected_components
from acclaim.operators.skew import salted_join
from acclaim.runtime import stage

# Groups are split into blocks of roughly this many members and bytes. A task compares at most two blocks.
BLOCK_MEMBERS = 512
BLOCK_BYTES = 4 << 20
# Groups with more than this many blocks of unmatched members are filtered before the cross-block comparison.
UNMATCHED_BLOCKS = 2
MEMBER_COLUMNS = ("group", "node", "rank", "size", "payload")

# Takes the block indices of one member and an array of candidates, and returns a mask of the linked candidates.
Test = Callable[[int, np.ndarray], np.ndarray]
# Takes complete groups and the components found so far, and returns the members that could still link two components.
CandidateFilter = Callable[[DataFrame, DataFrame], DataFrame]

_OUTCOME_SCHEMA = "group long, node long, root long, settled boolean"


def find_linked_components(
    members: DataFrame,
    tester: Callable[..., Test],
    sieve: CandidateFilter | None = None,
) -> DataFrame:
    """Return the connected components `(node, root)` of all links within each `group`. Unlinked nodes are omitted.

    `members` has one row per `group` and `node`, with the node's `rank`, `size` and `payload`, and is scanned several
    times. `tester` builds the pairwise test for a block from its sizes and payloads.

    The group's pivot, its highest-ranked member, is replicated to every block. Members that connect to the pivot
    within their block are transitively connected and need no test against each other, so a huge group of
    near-duplicates takes linear work. Only the remaining, unmatched members are then compared against all blocks. If
    there are many, `sieve` first filters out members that provably cannot link two components. No link that affects
    the result is missed.
    """
    num_blocks = ceil(F.sum(_share())).alias("blocks")
    pivot = max_by("node", "rank").alias("pivot")
    large_groups = stage(
        members.groupBy("group").agg(num_blocks, pivot).where("blocks > 1")
    )
    if large_groups.isEmpty():
        outcomes = _compare(
            members.withColumns({"cell": lit(0), "leads": lit(False)}),
            lit(False),
            tester,
        )
    else:
        outcomes = _compare_in_blocks(members, large_groups, tester, sieve)
    return _components_from_outcomes(outcomes)


def _components_from_outcomes(outcomes: DataFrame) -> DataFrame:
    return connected_components(
        outcomes.where("node != root").select("node", "root").distinct()
    )


def _share() -> Column:
    """Return the fraction of a block's capacity that a member occupies."""
    return greatest(
        lit(1 / BLOCK_MEMBERS), least(length("payload") / BLOCK_BYTES, lit(0.5))
    )


def _block(count: str) -> Column:
    return pmod(xxhash64("group", "node"), col(count))


def _index_range(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _compare_in_blocks(
    members: DataFrame,
    large_groups: DataFrame,
    tester: Callable,
    sieve: CandidateFilter | None,
) -> DataFrame:
    annotated = salted_join(members, large_groups, ["group"], "left").fillna(
        {"blocks": 1}
    )
    annotated = annotated.withColumn("leads", expr("node <=> pivot"))
    cells = when(col("leads"), _index_range("blocks")).otherwise(
        array(_block("blocks"))
    )
    block_outcomes = stage(
        _compare(annotated.withColumn("cell", explode(cells)), lit(False), tester)
    )

    unmatched = block_outcomes.where("NOT settled").select("group", "node", "settled")
    candidates = stage(
        annotated.where("blocks > 1")
        .join(unmatched, ["group", "node"], "left")
        .fillna({"settled": True})
    )
    candidates = _with_unmatched_block_count(candidates)
    needs_filter = col("stray_blocks") > UNMATCHED_BLOCKS
    if sieve and not candidates.where(needs_filter).isEmpty():
        filtered = stage(
            sieve(
                candidates.where(needs_filter).drop("stray_blocks"),
                _components_from_outcomes(block_outcomes),
            )
        )
        candidates = candidates.where(~needs_filter).unionByName(
            _with_unmatched_block_count(filtered)
        )

    # Cell (i, j) contains block i of the unmatched members and block j of all members.
    member_cells = transform(
        _index_range("stray_blocks"), lambda i: i * col("blocks") + _block("blocks")
    )
    unmatched_cells = transform(
        _index_range("blocks"), lambda j: _block("stray_blocks") * col("blocks") + j
    )
    cells = when(col("settled"), member_cells).otherwise(
        array_union(member_cells, unmatched_cells)
    )
    replicated = candidates.withColumn("cell", explode(cells))
    return block_outcomes.unionByName(_compare(replicated, col("settled"), tester))


def _with_unmatched_block_count(staged_members: DataFrame) -> DataFrame:
    """Keep only the groups with unmatched members, adding the number of blocks those fill as `stray_blocks`."""
    block_counts = (
        staged_members.where("NOT settled")
        .groupBy("group")
        .agg(ceil(F.sum(_share())).alias("stray_blocks"))
    )
    return salted_join(staged_members, stage(block_counts), ["group"])


def _compare(placed: DataFrame, connected: Column, tester: Callable) -> DataFrame:
    """Find each member's smallest connected node in its cell. Members marked `connected` are linked without a test."""
    columns = *MEMBER_COLUMNS, "cell", "leads", connected.alias("connected")
    return map_groups(
        placed.select(*columns),
        ["group", "cell"],
        partial(_compare_cells, tester),
        _OUTCOME_SCHEMA,
    )


def _compare_cells(tester: Callable, batch: pa.RecordBatch, bounds: np.ndarray) -> list:
    columns = "node", "rank", "size", "payload", "leads", "connected"
    nodes, ranks, sizes, payloads, is_pivot, connected = (
        batch[name].to_numpy(zero_copy_only=False) for name in columns
    )
    roots = nodes.copy()
    reaches_pivot = is_pivot.copy()
    for start, end in pairwise(bounds.tolist()):
        cell = slice(start, end)
        order = np.argsort(-ranks[cell])
        for indices in _search_components(
            tester(sizes[cell], payloads[cell]), order, connected[cell][order]
        ):
            roots[cell][indices], reaches_pivot[cell][indices] = (
                nodes[cell][indices].min(),
                is_pivot[cell][indices].any(),
            )
    return [batch["group"], nodes, roots, reaches_pivot]


def _search_components(
    link_test: Test, order: np.ndarray, connected: np.ndarray
) -> list[list[int]]:
    """Find components of two or more members by breadth-first search, testing only against unvisited members."""
    components = []
    unvisited = order[~connected]
    component = order[connected].tolist()
    while len(unvisited):
        if not component:
            component = [int(unvisited[0])]
            unvisited = unvisited[1:]
        for member in component:
            if not len(unvisited):
                break
            is_linked = link_test(member, unvisited)
            component += unvisited[is_linked].tolist()
            unvisited = unvisited[~is_linked]
        if len(component) > 1:
            components.append(component)
        component = []
    return components
