"""Longest common subsequence (LCS) of two arrays in linear memory (Hirschberg, 1975)."""

import numpy as np


def lcs_positions(left: list[int], right: list[int]) -> list[int]:
    """Return the indices in ``left`` of one longest common subsequence, in ascending order."""
    common = set(left).intersection(right)
    positions = [position for position, item in enumerate(left) if item in common]
    left, right = (
        [item for item in sequence if item in common] for sequence in (left, right)
    )
    if left == right:
        return positions
    return [
        positions[index]
        for index in _hirschberg_lcs(np.array(left), np.array(right), 0)
    ]


def _hirschberg_lcs(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    n_prefix = _common_prefix_length(left, right)
    n_suffix = _common_prefix_length(left[n_prefix:][::-1], right[n_prefix:][::-1])
    end = offset + len(left)
    prefix = range(offset, offset + n_prefix)
    suffix = range(end - n_suffix, end)
    left = left[n_prefix : len(left) - n_suffix]
    right = right[n_prefix : len(right) - n_suffix]
    if len(left) < 2 or len(right) == 0:
        middle = [prefix.stop] if np.isin(left, right).any() else []
    else:
        half = len(left) // 2
        reverse_lengths = _lcs_lengths(left[half:][::-1], right[::-1])
        split = (_lcs_lengths(left[:half], right) + reverse_lengths[::-1]).argmax()
        middle = _hirschberg_lcs(left[:half], right[:split], prefix.stop)
        middle += _hirschberg_lcs(left[half:], right[split:], prefix.stop + half)
    return [*prefix, *middle, *suffix]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == item)), out=row[1:]
        )
    return row
