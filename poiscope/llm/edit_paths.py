"""Many edit sequences that share their beginnings, compared without spelling them out.

A sequence is a node that links to the sequence without its last edit.  Each
node also links to one earlier ancestor, at a distance that depends on its
length alone (binary lifting with one jump a node, so memory stays linear), and
carries a rolling hash of the whole sequence.  Two sequences are compared by a
search for their longest common beginning in logarithmic time.
"""

from __future__ import annotations

from array import array

_PRIME, _FACTOR = (1 << 61) - 1, 1_000_003


class EditPaths:
    """Sequences of one-byte edits; node 0 is the empty one."""

    def __init__(self) -> None:
        self.settled = bytearray()  # edits that all sequences still in use begin with
        self._clear()

    def _clear(self) -> None:
        self.parent, self.jump, self.length = array("q", [0]), array("q", [0]), array("q", [0])
        self.hash, self.edit = array("Q", [0]), bytearray(b"\0")

    def __len__(self) -> int:
        return len(self.parent)

    def add(self, node: int, edit: int) -> int:
        """The sequence ``node`` with one more edit."""
        far = self.jump[node]
        even = self.length[node] - self.length[far] == self.length[far] - self.length[self.jump[far]]
        self.parent.append(node)
        self.jump.append(self.jump[far] if even else node)
        self.length.append(self.length[node] + 1)
        self.hash.append((self.hash[node] * _FACTOR + edit) % _PRIME)
        self.edit.append(edit)
        return len(self.parent) - 1

    def _cut(self, node: int, length: int) -> int:
        while self.length[node] > length:
            node = self.jump[node] if self.length[self.jump[node]] >= length else self.parent[node]
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether sequence ``a`` comes before ``b`` in byte order."""
        shorter = self.length[a] < self.length[b]
        least = min(self.length[a], self.length[b])
        a, b = self._cut(a, least), self._cut(b, least)
        while a != b and self.hash[a] != self.hash[b]:
            # The sequences differ up to here; stop where they are equal without the last edit.
            x, y = self.jump[a], self.jump[b]
            if self.hash[x] == self.hash[y]:
                x, y = self.parent[a], self.parent[b]
                if self.hash[x] == self.hash[y]:
                    break
            a, b = x, y
        first = self.edit[a], self.edit[b]
        # Equal hashes of other nodes may be a collision: compare edit by edit up to the shared node.
        x, y = (a, b) if self.hash[a] == self.hash[b] else (self.parent[a], self.parent[b])
        while x != y:
            if self.edit[x] != self.edit[y]:
                first = self.edit[x], self.edit[y]
            x, y = self.parent[x], self.parent[y]
        return first[0] < first[1] if first[0] != first[1] else shorter

    def spelled(self, node: int) -> bytes:
        """The edits of a sequence that are not settled yet."""
        out = bytearray()
        while node:
            out.append(self.edit[node])
            node = self.parent[node]
        return bytes(reversed(out))

    def settle(self, nodes: list[int]) -> list[int]:
        """Forget all sequences but ``nodes`` and move what these begin with in
        common to ``settled``; returns their new numbers."""
        spelled = [self.spelled(n) for n in nodes]
        low, high = min(spelled), max(spelled)
        common = next((i for i, (x, y) in enumerate(zip(low, high)) if x != y), min(len(low), len(high)))
        self.settled += low[:common]
        self._clear()
        known: dict[tuple[int, int], int] = {}
        out = []
        for edits in spelled:
            node = 0
            for edit in edits[common:]:
                if (node, edit) not in known:
                    known[node, edit] = self.add(node, edit)
                node = known[node, edit]
            out.append(node)
        return out
