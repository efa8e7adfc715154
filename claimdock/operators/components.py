"""Connected components of a graph of any size and diameter.

The graph is contracted until no edges remain. Each iteration merges every node into the node with
the lowest random priority that it is known to be connected to, which removes a constant fraction of
the nodes regardless of graph shape (Boegeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each task first computes the components of its own slice of the edges, so nodes
can merge far beyond their direct neighbours and few iterations are needed.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    min_by,
    xxhash64,
)

from claimdock.operators.skew import SkewAwareLookup
from claimdock.sources.scratch import materialize

BATCHES_PER_SLICE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of the (``left``, ``right``) edges.

    Each component is labelled with an arbitrary one of its nodes.
    """
    parent_mappings = []
    for iteration in count():
        stars = materialize(_local_stars(edges, iteration))
        observation = Observation()
        assignments = stars.groupBy("node").agg(
            min_by("root", _priority("root", iteration)).alias("component"),
            F.count("*").alias("slices"),
            F.sum("followers").alias("followers"),
        )
        shared_nodes = count_if(col("slices") > 1).alias("shared_nodes")
        parents = SkewAwareLookup(
            assignments.observe(observation, shared_nodes), ["node"], demand="followers"
        )
        parent_mappings.append(parents.values.select("node", "component"))
        if not observation.get["shared_nodes"]:
            break
        edges = _contract_edges(stars, parents)

    labels = parent_mappings.pop()
    for mapping in reversed(parent_mappings):
        labels = _relabel_components(mapping, labels)
    return labels


def _priority(node_col: str, iteration: int) -> Column:
    return xxhash64(node_col, lit(iteration))


def _local_stars(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to the ``root`` of its local component within bounded-size edge slices.

    ``followers`` is the number of nodes in the slice that have this node as their root.
    """

    # Nested functions are serialized by value, so executors don't need the package installed.
    def find_roots(pairs: np.ndarray, num_nodes: int) -> np.ndarray:
        """Find each node's lowest reachable index by repeated hooking and path compression."""
        root = np.arange(num_nodes)
        while pairs.size:
            np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            pairs = root[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
        return root

    def index_nodes_by_priority(edges: pa.Table) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct nodes in ascending priority order and the edges as index pairs."""
        left, right, *priorities = edges.columns
        endpoints = pa.concat_arrays(left.chunks + right.chunks).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
        priority[codes] = np.concatenate([column.to_numpy() for column in priorities])
        order = np.argsort(priority)
        return endpoints.dictionary.take(order), np.argsort(order)[codes].reshape(
            2, len(left)
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_SLICE)):
            nodes, pairs = index_nodes_by_priority(pa.Table.from_batches(chunk))
            root = find_roots(pairs, len(nodes))
            sizes = np.bincount(root, minlength=len(nodes))
            yield pa.record_batch(
                {"node": nodes, "root": nodes.take(root), "followers": sizes}
            )

    node_type = edges.schema["left"].dataType.simpleString()
    return (
        edges.select("left", "right")
        .distinct()
        .withColumns(
            {
                f"{side}_priority": _priority(side, iteration)
                for side in ("left", "right")
            }
        )
        .mapInArrow(
            label_partition, f"node {node_type}, root {node_type}, followers bigint"
        )
    )


def _contract_edges(stars: DataFrame, parents: SkewAwareLookup) -> DataFrame:
    """Replace both endpoints of each star edge with their parents and drop self-loops."""
    with_parents = stars.select("node", "root").join(parents.values, "node")
    root_edges = with_parents.select(
        col("component").alias("left"), col("root").alias("node")
    )
    contracted = parents.join(root_edges).withColumnRenamed("component", "right")
    return contracted.filter(col("left") != col("right"))


def _relabel_components(labels: DataFrame, later_labels: DataFrame) -> DataFrame:
    """Replace each component label with the one that later iterations merged it into."""
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    mapping = sizes.join(later_labels.toDF("component", "final"), "component", "left")
    lookup = SkewAwareLookup(
        mapping, ["component"], demand="size", only=isnotnull("final")
    )
    joined = lookup.join(labels, "left")
    return joined.select("node", coalesce("final", "component").alias("component"))
