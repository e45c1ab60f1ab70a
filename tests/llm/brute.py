"""Plain helpers that tests compare the distributed operators with."""

from __future__ import annotations


def groups_of(nodes, links):
    """Smallest reachable node of every node."""
    parent = {node: node for node in nodes}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {node: root(node) for node in parent}
