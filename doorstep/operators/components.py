"""Connected components by iterative graph contraction.

Each task contracts its partition's edges to one label per local component. When a node gets
different labels in different partitions, edges between those labels form the much smaller graph
of the next iteration. Labels are chosen in a new random order each iteration, so even a long chain
shrinks by a constant fraction. Edges of high-degree nodes are partitioned like any others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.operators.frames import lookup_join
from doorstep.session import checkpoint_df

# Later iterations use only as many tasks as needed, which leaves fewer cross-partition edges.
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """Return each ``node`` of the undirected edges ``(a, b)`` with its ``component`` and ``size``.

    The component ID is its smallest node. Use a self-loop to include an isolated node.
    """
    mappings, num_tasks = [], partitions
    while True:
        labels = checkpoint_df(_contract(edges, len(mappings), num_tasks))
        mappings.append(
            labels.filter(F.col("label") == F.col("root")).select("node", "root")
        )
        cross_edges = labels.filter(F.col("label") != F.col("root"))
        remaining = cross_edges.count()
        if not remaining:
            break
        num_tasks = partitions or math.ceil(remaining / EDGES_PER_TASK)
        edges = cross_edges.select(
            F.col("label").alias("a"), F.col("root").alias("b")
        ).distinct()

    roots = mappings.pop()
    for mapping in reversed(mappings):
        parent_roots = roots.select(
            F.col("node").alias("root"), F.col("root").alias("top")
        )
        joined = lookup_join(mapping, parent_roots, ["root"])
        roots = checkpoint_df(
            joined.select("node", F.coalesce("top", "root").alias("root"))
        )
    stats = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots, stats, ["root"]).drop("root")


def _contract(edges: DataFrame, seed: int, partitions: int | None) -> DataFrame:
    """Return each node's labels (at most one per partition) and the ``root`` chosen among them."""
    node_type = edges.schema["a"].dataType.simpleString()
    # Range partitioning co-locates neighbours, so most of a component contracts in the first pass.
    if partitions == 1:
        partitioned = edges.repartition(1)
    else:
        partitioned = edges.repartitionByRange(
            *([partitions] if partitions else []), "a", "b"
        )
    labels = partitioned.select(
        "a", "b", *[F.xxhash64(end, F.lit(seed)).alias(f"{end}_rank") for end in "ab"]
    ).mapInArrow(_label_locally, f"node {node_type}, label {node_type}")
    node_window = Window.partitionBy("node").orderBy(
        F.xxhash64("label", F.lit(seed)), "label"
    )
    return labels.withColumn("root", F.first("label").over(node_window)).distinct()


def _label_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition with the lowest-ranked node of its local component."""
    batches = list(batches)
    if not batches:
        return
    ends = pa.concat_arrays(
        [batch[end] for end in "ab" for batch in batches]
    ).dictionary_encode()
    indices = ends.indices.to_numpy()
    ranks = np.empty(len(ends.dictionary), np.int64)
    ranks[indices] = np.concatenate(
        [batch[f"{end}_rank"] for end in "ab" for batch in batches]
    )
    rank_order = np.argsort(ranks)
    src, dst = np.split(np.argsort(rank_order)[indices], 2)
    roots = union_components(np.arange(len(rank_order)), src, dst)
    nodes = ends.dictionary.take(rank_order)
    yield pa.record_batch({"node": nodes, "label": nodes.take(roots)})


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into the union-find array ``roots``; each component's smallest node is root."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
