"""An adaptive radix tree over byte keys: path compression, and nodes that grow with their children."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

#: A node with more children than this has one slot for every byte instead of a list of labels.
LABELLED_CHILDREN = 48


class Node:
    """A run of key bytes that all keys below it share. ``value`` is set where a key ends."""

    __slots__ = ("path", "labels", "slots", "value", "facts")

    def __init__(self, path: bytes, value=None):
        self.path, self.value = path, value
        self.labels: bytearray | None = bytearray()
        self.slots: list[Node | None] = []
        self.facts = None

    def child(self, byte: int) -> Node | None:
        if self.labels is None:
            return self.slots[byte]
        at = self.labels.find(byte)
        return self.slots[at] if at >= 0 else None

    def put(self, node: Node) -> None:
        """Add a child, or replace the one that starts with the same byte."""
        byte = node.path[0]
        if self.labels is None:
            self.slots[byte] = node
            return
        at = self.labels.find(byte)
        if at >= 0:
            self.slots[at] = node
            return
        self.labels.append(byte)
        self.slots.append(node)
        if len(self.labels) > LABELLED_CHILDREN:
            wide: list[Node | None] = [None] * 256
            for label, child in zip(self.labels, self.slots):
                wide[label] = child
            self.labels, self.slots = None, wide

    def children(self) -> Iterable[Node]:
        return filter(None, self.slots)


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common start of two different runs, halving the part that is in doubt."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTree:
    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, key: bytes, value) -> None:
        """Set the value of ``key``, which replaces an earlier one."""
        above, node, at = None, self.root, 0
        while True:
            end = at + len(node.path)
            if key[at:end] != node.path:
                kept = _shared(key[at:end], node.path)
                upper = Node(node.path[:kept])
                node.path = node.path[kept:]
                upper.put(node)
                above.put(upper)
                node, end = upper, at + kept
            if end == len(key):
                node.value = value
                return
            above, at = node, end
            node = above.child(key[at])
            if node is None:
                above.put(Node(key[at:], value))
                return

    def nodes(self) -> Iterator[tuple[Node, Node | None]]:
        """Every node with the one above it, upper ones first."""
        stack: list[tuple[Node, Node | None]] = [(self.root, None)]
        while stack:
            node, above = stack.pop()
            yield node, above
            stack += ((child, node) for child in node.children())
