"""Segment tree over a text's pre-tokens, used to update its token count incrementally after edits."""

from operator import add

import numpy as np


class SegmentTree:
    """Segment tree of character and token counts. Each leaf covers consecutive pre-tokens or is empty.

    Both lists use a binary heap layout: node 1 is the root, node ``i`` has children ``2i`` and ``2i + 1``, and
    the leaves occupy the second half.
    """

    def __init__(self, char_sums: list[int], token_sums: list[int]):
        self._characters = char_sums
        self._tokens = token_sums

    @classmethod
    def over(cls, char_counts: list[int], token_counts: list[int]) -> "SegmentTree":
        return cls(_build_sum_tree(char_counts), _build_sum_tree(token_counts))

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        return cls(*np.frombuffer(data, "<i4").reshape(2, -1).tolist())

    def to_bytes(self) -> bytes:
        return np.array(self._characters + self._tokens, "<i4").tobytes()

    @property
    def characters(self) -> int:
        return self._characters[1]

    @property
    def tokens(self) -> int:
        return self._tokens[1]

    @property
    def leaves(self) -> int:
        return len(self._tokens) // 2

    def length_of(self, leaf: int) -> int:
        return self._characters[self.leaves + leaf]

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing a character. Negative positions map to leaf 0."""
        node, start, num_leaves = 1, 0, self.leaves
        while node < num_leaves:
            node *= 2
            if start + self._characters[node] <= position:
                start += self._characters[node]
                node += 1
        return node - num_leaves, start

    def replace(
        self, first: int, end: int, char_counts: list[int], token_counts: list[int]
    ) -> None:
        """Replace the leaves in ``[first, end)`` and update their ancestors' sums.

        Unused slots become empty leaves. The tree is rebuilt only if the new leaves do not fit in the range.
        """
        low = self.leaves + first
        high = self.leaves + end
        free_slots = end - first - len(token_counts)
        for sums, values in (
            (self._characters, char_counts),
            (self._tokens, token_counts),
        ):
            if free_slots < 0:
                sums[:] = _build_sum_tree(
                    list(
                        filter(None, sums[len(sums) // 2 : low] + values + sums[high:])
                    )
                )
                continue
            for node, value in enumerate(values + [0] * free_slots, low):
                delta = value - sums[node]
                while node and delta:
                    sums[node] += delta
                    node //= 2


def _build_sum_tree(leaves: list[int]) -> list[int]:
    capacity = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = level = leaves + [0] * (capacity - len(leaves))
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        sums = level + sums
    return [0, *sums]
