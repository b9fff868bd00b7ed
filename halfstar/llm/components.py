"""Connected components of an edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from halfstar.operators.graph import contract_edges, label_by_min_hash_neighbour
from halfstar.operators.lookup import lookup
from halfstar.scratch import discard, materialize

_STEPS_IN_FIRST_ORDER = 6


class DisjointSets:
    """Union-find over integers. The root of each set is its smallest member."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        parents = self.parents
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    def join(self, a: int, b: int) -> None:
        low, high = sorted((self.find(a), self.find(b)))
        self.parents[high] = low


def reduce_to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to edges linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    labels = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        endpoints = labels[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes[labels], nodes])[:, nodes[labels] != nodes]


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the (``low``, ``high``) edges with a node id as its ``component``.

    Each iteration contracts nodes into a random neighbour, shrinking the graph by a constant
    factor, until no edges remain. The final labels are then propagated back through the mappings.

    Duplicate clusters are mostly star graphs. A new random order only halves a star, while reusing
    the order collapses it in two steps. The order is therefore reseeded only for deep graphs.
    """
    mappings = []
    while not edges.isEmpty():
        order_seed = max(len(mappings) - _STEPS_IN_FIRST_ORDER + 2, 0) // 2
        mappings.append(materialize(label_by_min_hash_neighbour(edges, order_seed)))
        previous = edges
        edges = materialize(contract_edges(edges, mappings[-1]))
        if len(mappings) > 1:
            discard(previous)
    if not mappings:
        return edges.selectExpr("low AS node", "high AS component").limit(0)
    discard(edges)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup(mapping, labels.toDF("name", "component"), "name")
        previous = labels
        labels = materialize(
            joined.selectExpr("node", "coalesce(component, name) AS component")
        )
        discard(previous, mapping)
    return labels if mappings else labels.toDF("node", "component")
