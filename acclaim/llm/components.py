"""Distributed connected components for graphs that need not fit on a single machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from acclaim.llm.batches import map_groups
from acclaim.operators.skew import salted_join
from acclaim.runtime import stage

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one `(node, root)` row per edge endpoint, where `root` is the smallest node in its component.

    Every input edge must point from `node` to a smaller `root`. Two steps alternate until each component is a star
    graph (based on Kiveris et al., 2014): every edge is relinked to its root's smallest neighbour, then every task
    merges its edges locally. Edges are partitioned by their larger endpoint, so a huge star's centre causes no skew.
    """
    edges = stage(edges)
    while True:
        candidates = edges.unionByName(edges.select(col("root").alias("node"), "root"))
        labels = candidates.groupBy("node").agg(
            F.min("root").alias("root"), F.max("root").alias("rival")
        )
        if not labels.where("root != rival").count():
            return labels.drop("rival")
        parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
        relinked = salted_join(edges, parents, ["root"], "left").select(
            "node", coalesce("above", "root").alias("root")
        )
        edges = stage(map_groups(relinked, ["node"], _merge, EDGE_SCHEMA))


def _merge(batch: pa.RecordBatch, _: np.ndarray) -> list:
    """Replace a batch of edges with one star graph per connected component in the batch."""
    nodes, endpoints = np.unique(
        [batch["node"].to_numpy(), batch["root"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[roots] != nodes
    return [nodes[is_non_root], nodes[roots[is_non_root]]]
