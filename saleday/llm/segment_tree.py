"""A segment tree that sums character and token counts over a text's runs of pre-tokens."""

from array import array
from collections.abc import Sequence

import numpy as np

CHARS, TOKENS = 0, 1


class SegmentTree:
    """An array-backed tree where node 1 is the root and node i has children 2i and 2i + 1.

    Leaves occupy the second half of the array and may be empty. Each node stores two 32-bit
    sums, CHARS and TOKENS.
    """

    def __init__(self, serialized: bytes):
        self._sums = array("I", serialized)
        self.n_leaves = len(self._sums) // 4

    @classmethod
    def of(cls, leaves: Sequence[Sequence[int]]) -> "SegmentTree":
        """Build a tree from (character count, token count) pairs."""
        size = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * size, 2), np.uint32)
        sums[size : size + len(leaves)] = np.reshape(leaves, (-1, 2))
        while size := size // 2:
            children = sums[2 * size : 4 * size]
            sums[size : 2 * size] = children[::2] + children[1::2]
        return cls(sums.tobytes())

    def to_bytes(self) -> bytes:
        return self._sums.tobytes()

    def total(self, measure: int) -> int:
        return self._sums[2 + measure]

    def leaves(self) -> list[list[int]]:
        return np.reshape(self._sums[2 * self.n_leaves :], (-1, 2)).tolist()

    def locate(self, char_offset: int) -> tuple[int, int, int]:
        """Return (index, start, end) for the leaf containing `char_offset`, or the first leaf."""
        node, start = 1, 0
        while node < self.n_leaves:
            node *= 2
            if char_offset >= start + self._sums[2 * node]:
                node, start = node + 1, start + self._sums[2 * node]
        return node - self.n_leaves, start, start + self._sums[2 * node]

    def update(self, leaf: int, n_chars: int, n_tokens: int) -> None:
        """Set a leaf's counts and propagate the change up to the root."""
        node = self.n_leaves + leaf
        char_delta = n_chars - self._sums[2 * node]
        token_delta = n_tokens - self._sums[2 * node + 1]
        while node:
            self._sums[2 * node + CHARS] += char_delta
            self._sums[2 * node + TOKENS] += token_delta
            node //= 2
