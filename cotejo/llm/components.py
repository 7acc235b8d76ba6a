"""Distributed connected components, computed without collecting edges to the driver."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cotejo.llm.batches import Batches
from cotejo.scaling import join_summary
from cotejo.storage import materialize

_LINK_SCHEMA = "node long, parent long"


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node ID in its component."""
    labels = np.arange(n_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        unmerged = labels[left] != labels[right]
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
    return labels


def _contract_to_stars(edges: list[np.ndarray]) -> np.ndarray:
    """Link each non-root node to the smallest node reachable through the given edges."""
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    parents = nodes[label_components(len(nodes), *endpoints.reshape(2, -1))]
    return np.stack([nodes, parents])[:, nodes != parents]


def _to_record_batch(links: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"node": links[0], "parent": links[1]})


def contract(batches: Batches, edges_at_once: int) -> Batches:
    """Contract edges sorted by ``node`` into stars, one chunk at a time, preserving connectivity.

    A chunk's last node may have more edges in the next chunk. Its link is carried over, or its parents may never merge.
    """
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()]))
        n_buffered += len(batch)
        if n_buffered >= edges_at_once:
            stars = _contract_to_stars(buffer)
            is_last_node = stars[0] == batch["node"][-1].as_py()
            yield _to_record_batch(stars[:, ~is_last_node])
            buffer, n_buffered = [stars[:, is_last_node]], 0
    if buffer:
        yield _to_record_batch(_contract_to_stars(buffer))


def connected_components(edges: DataFrame, edges_at_once: int = 1 << 19) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest reachable node) for each node with an edge to another node.

    ``edges`` must have two non-null long columns. Each iteration contracts every partition to stars and then points
    each node at its grandparent (pointer jumping), so paths shrink geometrically. Edges are partitioned by child node,
    so the centre of a huge star is a hot key only in partial aggregates and in a join that AQE can split.

    Each task buffers about ``edges_at_once`` edges regardless of partition size. The value doesn't affect the result.
    """
    links = edges.toDF("node", "parent")
    while True:
        by_node = links.repartition("node").sortWithinPartitions("node")
        links = materialize(
            by_node.mapInArrow(
                partial(contract, edges_at_once=edges_at_once), _LINK_SCHEMA
            ),
            "links",
        )
        candidates = links.union(links.select("parent", "parent"))
        parents = candidates.groupBy("node").agg(
            F.min("parent").alias("component"), F.max("parent").alias("greatest")
        )
        if parents.filter("component != greatest").count() == 0:
            return parents.drop("greatest")
        grandparents = parents.select(col("node").alias("parent"), "component")
        links = join_summary(links, grandparents, ["parent"]).select(
            "node", col("component").alias("parent")
        )
