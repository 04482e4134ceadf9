"""A compressed radix (Patricia) trie over byte strings that can spill subtrees to stay within a memory budget."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np

# Approximate Python memory overhead of a node, its children dict and its value.
_NODE_OVERHEAD_BYTES = 400


class Node:
    """A trie node whose incoming `edge` is one or more bytes. A node with a `value` marks the end of a key."""

    __slots__ = ("edge", "children", "value")

    def __init__(self, edge: bytes):
        self.edge = edge
        self.children: dict[int, Node] = {}
        self.value: Any = None


class RadixTrie:
    """Maps full byte-string keys to values. `size` is the estimated memory usage in bytes."""

    def __init__(self):
        self._root = Node(b"")
        self.size = 0

    def terminal(self, key: bytes) -> Node:
        """Return the terminal node for `key`, creating it if needed."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = Node(key[depth:])
                self.size += _NODE_OVERHEAD_BYTES + len(child.edge)
            elif not key.startswith(child.edge, depth):
                child = node.children[key[depth]] = _split_edge(
                    child, memoryview(key)[depth:]
                )
                self.size += _NODE_OVERHEAD_BYTES
            node, depth = child, depth + len(child.edge)
        return node

    def items(self) -> Iterator[tuple[bytes, Any]]:
        """Iterate over all (key, value) pairs."""
        return _iter_items(self._root, b"")

    def spill(self, keep: bytes) -> Iterator[tuple[bytes, Any]]:
        """Evict and yield every (key, value) pair except the entry for the key `keep`."""
        node, depth = self._root, 0
        while depth < len(keep):
            next_node = node.children.pop(keep[depth])
            yield from _iter_items(node, keep[: depth - len(node.edge)])
            node = next_node
            depth = depth + len(next_node.edge)
        for subtree in node.children.values():
            yield from _iter_items(subtree, keep)
        self._root, self.size = Node(b""), 0
        self.terminal(keep).value = node.value


def _split_edge(node: Node, key_suffix: memoryview) -> Node:
    """Split a node's edge after its common prefix with `key_suffix` and return the new parent node."""
    length = min(len(node.edge), len(key_suffix))
    mismatches = np.frombuffer(node.edge, np.uint8, length) != np.frombuffer(
        key_suffix, np.uint8, length
    )
    prefix_length = int(mismatches.argmax()) if mismatches.any() else length
    parent, node.edge = Node(node.edge[:prefix_length]), node.edge[prefix_length:]
    parent.children[node.edge[0]] = node
    return parent


def _iter_items(subtree: Node, prefix: bytes) -> Iterator[tuple[bytes, Any]]:
    stack = [(subtree, prefix)]
    while stack:
        node, parent_key = stack.pop()
        key = parent_key + node.edge
        if node.value is not None:
            yield key, node.value
        stack.extend((child, key) for child in node.children.values())
