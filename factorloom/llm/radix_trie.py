"""A compressed radix (Patricia) trie of byte strings that supports spilling whole subtrees."""

from collections.abc import Iterator
from dataclasses import dataclass, field

# Approximate Python memory overhead of one string's nodes, and of each member ID.
_BYTES_PER_STRING = 600
_BYTES_PER_MEMBER = 40


@dataclass(slots=True)
class TerminalNode:
    """A distinct string with its smallest ID (``owner``), all of its IDs (``members``) and their total weight."""

    content: bytes
    owner: int
    weight: int = 0
    members: list[int] = field(default_factory=list)

    @property
    def n_bytes(self) -> int:
        """Estimated memory usage of this string in the trie."""
        return (
            _BYTES_PER_STRING
            + len(self.content)
            + _BYTES_PER_MEMBER * len(self.members)
        )


@dataclass(slots=True)
class _Node:
    """A trie node and its incoming edge. The edge label is a zero-copy view of a string in its subtree."""

    label: memoryview
    children: dict[int, "_Node"] = field(default_factory=dict)
    terminal: TerminalNode | None = None
    is_spilled: bool = False

    def split(self, length: int) -> None:
        """Split the edge after ``length`` bytes, moving this node's contents into a new child."""
        child = _Node(
            self.label[length:], self.children, self.terminal, self.is_spilled
        )
        self.label, self.children = self.label[:length], {child.label[0]: child}
        self.terminal, self.is_spilled = None, False

    def terminals(self) -> Iterator[TerminalNode]:
        stack = [self]
        while stack:
            node = stack.pop()
            stack.extend(node.children.values())
            if node.terminal:
                yield node.terminal


class RadixTrie:
    """Groups IDs by exact byte string."""

    def __init__(self) -> None:
        self._root = _Node(memoryview(b""))
        self.n_strings = 0
        self.n_bytes = 0

    def __iter__(self) -> Iterator[TerminalNode]:
        return self._root.terminals()

    def insert(self, content: bytes, member_id: int, weight: int = 1) -> bool:
        """Insert an ID under ``content``. Return False without inserting if its subtree has been spilled."""
        node, remaining = self._root, memoryview(content)
        while remaining and not node.is_spilled:
            if remaining[0] not in node.children:
                node.children[remaining[0]] = _Node(remaining)
            node = node.children[remaining[0]]
            if not content.startswith(node.label, len(content) - len(remaining)):
                node.split(_common_prefix_length(node.label, remaining))
            remaining = remaining[len(node.label) :]
        if node.is_spilled:
            return False

        if node.terminal is None:
            node.terminal = TerminalNode(content, member_id)
            self.n_strings += 1
            self.n_bytes += node.terminal.n_bytes
        node.terminal.owner = min(node.terminal.owner, member_id)
        node.terminal.weight += weight
        node.terminal.members.append(member_id)
        self.n_bytes += _BYTES_PER_MEMBER
        return True

    def spill(self) -> list[TerminalNode]:
        """Evict the largest proper subtree and return its terminals. Later inserts into that subtree are rejected.

        The trie must contain at least two strings.
        """
        node, spilled = self._root, list(self)
        while len(spilled) == self.n_strings:
            subtrees = [
                (child, list(child.terminals())) for child in node.children.values()
            ]
            node, spilled = max(
                subtrees, key=lambda subtree: sum(t.n_bytes for t in subtree[1])
            )
        node.label, node.children = memoryview(bytes(node.label[:1])), {}
        node.terminal, node.is_spilled = None, True
        self.n_strings -= len(spilled)
        self.n_bytes -= sum(terminal.n_bytes for terminal in spilled)
        return spilled


def _common_prefix_length(first: memoryview, second: memoryview) -> int:
    """Return the length of the longest common prefix using binary search."""
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        if first[low:middle] == second[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low
