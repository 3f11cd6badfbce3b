"""An adaptive radix tree over byte strings of fixed-width units, such as the turns of a conversation.

Every key is a sequence of `WIDTH`-byte units. A node's compressed path holds the
bytes that all keys below it share. Its layout grows with its children: up to 16
stand beside their edge bytes, up to 48 behind an index of all bytes, and more
in a slot for every byte.
"""

from __future__ import annotations

from collections.abc import Iterator

WIDTH = 8


class Node:
    """Bytes `path`, the ids of keys that end here, and children by their path's first byte.

    `value` is the caller's, for keys that end here.
    """

    __slots__ = ("path", "ids", "value", "edges", "slots")

    def __init__(self, path: bytes):
        self.path, self.ids, self.value = path, [], None
        self.edges, self.slots = bytearray(), []

    def child(self, byte: int) -> Node | None:
        if len(self.slots) == 256:
            return self.slots[byte]
        if len(self.edges) == 256:
            place = self.edges[byte] - 1
        else:
            place = self.edges.find(byte)
        return self.slots[place] if place >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Add a child, or replace the one at this byte."""
        if len(self.slots) == 256:
            self.slots[byte] = node
            return
        indexed = len(self.edges) == 256
        place = self.edges[byte] - 1 if indexed else self.edges.find(byte)
        if place >= 0:
            self.slots[place] = node
            return
        if not indexed and len(self.slots) == 16:
            index = bytearray(256)
            for k, edge in enumerate(self.edges):
                index[edge] = k + 1
            self.edges, indexed = index, True
        if indexed and len(self.slots) == 48:
            self.slots = [self.slots[k - 1] if k else None for k in self.edges]
            self.edges = bytearray()
            self.slots[byte] = node
            return
        self.slots.append(node)
        if indexed:
            self.edges[byte] = len(self.slots)
        else:
            self.edges.append(byte)

    def children(self) -> Iterator[Node]:
        return (c for c in self.slots if c is not None)


class RadixTree:
    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, key: bytes, key_id: int) -> Node:
        """Add a key's id to the node at which the key ends, and return the node."""
        node, parent, at = self.root, None, 0
        while True:
            path = node.path
            if not key.startswith(path, at):
                same = next(k for k, byte in enumerate(path) if at + k == len(key) or key[at + k] != byte)
                upper = Node(path[:same])
                node.path = path[same:]
                upper.put(node.path[0], node)
                parent.put(path[0], upper)
                node = upper
            at += len(node.path)
            if at == len(key):
                node.ids.append(key_id)
                return node
            below = node.child(key[at])
            if below is None:
                leaf = Node(key[at:])
                leaf.ids.append(key_id)
                node.put(key[at], leaf)
                return leaf
            node, parent = below, node

    def along(self, key: bytes) -> set[int]:
        """The identities of the tree nodes on the way to a key that is in the tree."""
        node, at, found = self.root, 0, {id(self.root)}
        while at < len(key):
            node = node.child(key[at])
            at += len(node.path)
            found.add(id(node))
        return found

    def upwards(self) -> Iterator[tuple[Node, int]]:
        """Every tree node after all below it, with the number of bytes above it."""
        open_, order = [(self.root, 0)], []
        while open_:
            node, above = open_.pop()
            order.append((node, above))
            open_.extend((c, above + len(node.path)) for c in node.children())
        return reversed(order)
