"""Longest common subsequence (LCS) of line hashes (Hirschberg, 1975)."""

from collections.abc import Iterator

import numpy as np


def find_lcs_indices(source: list[int], target: list[int]) -> list[int]:
    """Return the indices in ``source`` of an LCS with ``target``, using linear memory."""
    common_hashes = set(source).intersection(target)
    positions = [
        position
        for position, line_hash in enumerate(source)
        if line_hash in common_hashes
    ]
    left = [source[position] for position in positions]
    right = [x for x in target if x in common_hashes]
    if left == right:
        return positions
    return [positions[index] for index in _align(np.array(left), np.array(right), 0)]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    """Yield LCS indices by halving ``left`` and splitting ``right`` to maximize the LCS length."""
    if len(left) == 1 and left[0] in right or np.array_equal(left, right[: len(left)]):
        yield from range(offset, offset + len(left))
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        prefix_lengths = _lcs_prefix_lengths(left[:mid], right)
        suffix_lengths = _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
        split = int(np.argmax(prefix_lengths + suffix_lengths))
        yield from _align(left[:mid], right[:split], offset)
        yield from _align(left[mid:], right[split:], offset + mid)


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for line_hash in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line_hash))
        )
    return lengths
