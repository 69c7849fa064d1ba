"""Batched construction and search of BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A tree is stored as its fingerprints, root first, and the index of each node's parent. A node's children are
keyed by their Hamming distance to it, and every node in a child's subtree is at that same distance. By the
triangle inequality, a query at distance d only needs to follow the edges from d - radius to d + radius.
"""

import numpy as np

from beatbook.llm import ragged

_VISITS_PER_BATCH = 1 << 15
_MIXED_GROUPS = -1

# Bit d - 1 of a node's edge mask is set if it has a child at distance d. Entry d selects the distances up to d.
_LOW_BIT_MASKS = np.array([(1 << distance) - 1 for distance in range(65)], np.uint64)


def build(fingerprints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one tree per row of distinct fingerprints, inserting in order. Return row-relative parent indices."""
    roots = offsets[ragged.row_numbers(offsets)]
    parents = roots.copy()
    pending = np.flatnonzero(roots != np.arange(len(fingerprints)))
    while len(pending):
        edge_keys = parents[pending] * 65 + _hamming_distance(
            fingerprints[pending], fingerprints[parents[pending]]
        )
        _, first_idx, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        edge_children = pending[first_idx][inverse]
        has_collision = edge_children != pending
        pending = pending[has_collision]
        parents[pending] = edge_children[has_collision]
    return parents - roots


class BKForest:
    """A collection of BK-trees, indexed so that a node's children within a distance range are contiguous."""

    def __init__(
        self, fingerprints: np.ndarray, parents: np.ndarray, offsets: np.ndarray
    ):
        self._prints = fingerprints
        self._roots = offsets[:-1]
        self._parents = parents + offsets[ragged.row_numbers(offsets)]
        children = np.flatnonzero(self._parents != np.arange(len(fingerprints)))
        parent_idx = self._parents[children]
        distances = _hamming_distance(fingerprints[children], fingerprints[parent_idx])
        self._children = children[np.lexsort((distances, parent_idx))]
        self._first_child = ragged.offsets_of(
            np.bincount(parent_idx, minlength=len(fingerprints))
        )
        self._edges = np.zeros(len(fingerprints), np.uint64)
        np.bitwise_or.at(
            self._edges,
            parent_idx,
            _LOW_BIT_MASKS[distances] ^ _LOW_BIT_MASKS[distances - 1],
        )

    def link(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search each query's tree and return fingerprint pairs with the same connected components as the matches.

        At most one pair is emitted per fingerprint, regardless of the number of matches. A subtree is pruned
        once all its nodes are in the query's component, which keeps large clusters of near-duplicates cheap.
        """
        fingerprints, inverse = np.unique(
            np.concatenate([self._prints, queries]), return_inverse=True
        )
        node_inverse, query_inverse = np.split(inverse, [len(self._prints)])
        groups = np.arange(len(fingerprints))
        subtree_groups = np.full(len(self._prints), _MIXED_GROUPS)
        stack = [(query_inverse, self._roots[tree_ids])]
        matches = []
        n_matches = 0
        while stack:
            query_ids, nodes = stack.pop()
            if len(nodes) > _VISITS_PER_BATCH:
                stack.append((query_ids[_VISITS_PER_BATCH:], nodes[_VISITS_PER_BATCH:]))
                query_ids = query_ids[:_VISITS_PER_BATCH]
                nodes = nodes[:_VISITS_PER_BATCH]
            distances = _hamming_distance(fingerprints[query_ids], self._prints[nodes])
            match_idx = np.flatnonzero(distances <= radius)
            matches.append(
                np.stack([query_ids[match_idx], node_inverse[nodes[match_idx]]])
            )
            n_matches += len(match_idx)
            if n_matches > len(fingerprints):
                groups = _merge_groups(groups, matches)
                matches = []
                n_matches = 0
                subtree_groups = self._subtree_groups(groups[node_inverse])

            children, counts = self._children_within(
                nodes, distances - radius, distances + radius
            )
            query_ids = np.repeat(query_ids, counts)
            unpruned_idx = np.flatnonzero(subtree_groups[children] != groups[query_ids])
            if len(unpruned_idx):
                stack.append((query_ids[unpruned_idx], children[unpruned_idx]))
        groups = _merge_groups(groups, matches)
        linked_ids = np.flatnonzero(groups != np.arange(len(fingerprints)))
        return fingerprints[linked_ids], fingerprints[groups[linked_ids]]

    def _children_within(
        self, nodes: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        edge_masks = self._edges[nodes]
        n_skipped = np.bitwise_count(
            edge_masks & _LOW_BIT_MASKS.take(low - 1, mode="clip")
        )
        counts = (
            np.bitwise_count(edge_masks & _LOW_BIT_MASKS.take(high, mode="clip"))
            - n_skipped
        )
        return (
            self._children[
                ragged.concat_ranges(self._first_child[nodes] + n_skipped, counts)
            ],
            counts,
        )

    def _subtree_groups(self, node_groups: np.ndarray) -> np.ndarray:
        """Return the group shared by each node's entire subtree, or `_MIXED_GROUPS` if it spans several."""
        subtree_groups = node_groups.copy()
        mixed_nodes = self._parents[node_groups != node_groups[self._parents]]
        while len(mixed_nodes):
            subtree_groups[mixed_nodes] = _MIXED_GROUPS
            mixed_nodes = self._parents[mixed_nodes]
            mixed_nodes = mixed_nodes[subtree_groups[mixed_nodes] != _MIXED_GROUPS]
        return subtree_groups


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def _merge_groups(groups: np.ndarray, matches: list[np.ndarray]) -> np.ndarray:
    """Merge the groups of matched pairs using union-find. Each group is labeled with its smallest member."""
    a, b = groups[np.concatenate([np.empty((2, 0), np.int64), *matches], axis=1)]
    while (needs_merge := a != b).any():
        a, b = a[needs_merge], b[needs_merge]
        np.minimum.at(groups, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(groups, grandparents := groups[groups]):
            groups = grandparents
        a, b = groups[a], groups[b]
    return groups
