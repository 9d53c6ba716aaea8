"""Burkhard-Keller trees over 64-bit fingerprints, stored in flat arrays so that Spark can serialize them as rows."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fieldtally.llm.arrays import places

# An edge is encoded as parent * _EDGE_SPAN + distance. The span leaves room for any distance plus or minus any radius.
_EDGE_SPAN = 256
_NO_EDGE = -_EDGE_SPAN
_PAIR_BATCH_SIZE = 2**16


class Forest(NamedTuple):
    """One BK-tree per bucket. Nodes are stored in level order, roots first, so ``edge`` is sorted ascending."""

    bucket: np.ndarray
    fingerprint: np.ndarray
    edge: np.ndarray

    @classmethod
    def grow(cls, bucket: np.ndarray, fingerprint: np.ndarray) -> "Forest":
        """Bulk-insert all fingerprints. When several reach the same empty child slot, the first becomes that node."""
        pending = np.arange(len(bucket))
        target_slots = bucket
        levels, edges, offset = [], [], 0
        while len(pending):
            slots, first, node = np.unique(
                target_slots, return_index=True, return_inverse=True
            )
            edges.append(slots if levels else np.full(len(slots), _NO_EDGE))
            levels.append(pending[first])
            distance = hamming(fingerprint[pending], fingerprint[levels[-1][node]])
            pending = np.delete(pending, first)
            target_slots = np.delete((offset + node) * _EDGE_SPAN + distance, first)
            offset += len(first)
        order = np.concatenate(levels)
        return cls(bucket[order], fingerprint[order], np.concatenate(edges))

    def within(
        self, bucket: np.ndarray, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (probe, node) indices for same-bucket pairs within Hamming distance ``radius``.

        By the triangle inequality, only children whose key is within ``radius`` of the probe's own distance
        to the parent can lead to a match.
        """
        root_buckets = self.bucket[self.edge == _NO_EDGE]
        root = np.searchsorted(root_buckets, bucket).clip(max=len(root_buckets) - 1)
        probes_with_tree = np.flatnonzero(root_buckets[root] == bucket)
        stack = [(probes_with_tree, root[probes_with_tree])]
        while stack:
            probe, node = stack.pop()
            distance = hamming(probes[probe], self.fingerprint[node])
            yield probe[distance <= radius], node[distance <= radius]
            probe_edge = node * _EDGE_SPAN + distance
            first_child = np.searchsorted(self.edge, probe_edge - radius)
            child_count = (
                np.searchsorted(self.edge, probe_edge + radius, "right") - first_child
            )
            probe = np.repeat(probe, child_count)
            node = np.repeat(first_child, child_count) + places(child_count)
            for start in range(0, len(node), _PAIR_BATCH_SIZE):
                stack.append(
                    (
                        probe[start : start + _PAIR_BATCH_SIZE],
                        node[start : start + _PAIR_BATCH_SIZE],
                    )
                )


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
