"""Code point arrays for vectorised word tokenisation and hashing with NumPy."""

import sys
import unicodedata
from functools import cache, cached_property

import numpy as np

_MULTIPLIER = 0x9E3779B1
_MODULUS = 1 << 32


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables: lowercase form (0 for non-word characters) and is-letter."""
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = points.view("U1")
    is_letter = np.strings.isalpha(characters)
    folded = np.where(is_letter | np.strings.isdecimal(characters), points, 0)
    marks = [
        point for point in range(0x20000) if unicodedata.category(chr(point))[0] == "M"
    ]
    folded[marks] = marks
    capitals = np.flatnonzero(np.strings.istitle(characters))
    folded[capitals] = [
        ord(chr(point).lower()[0]) if folded[point] else 0 for point in capitals
    ]
    return folded, is_letter


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map 32-bit hashes to ``2 ** bits`` buckets."""
    return (hashes ^ (hashes >> 15)) * np.uint32(_MULTIPLIER) >> (32 - bits)


def extend_hash(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Return the 32-bit hashes after appending one value to each hashed sequence."""
    return (hashes + values) * np.uint32(_MULTIPLIER)


class CharacterBatch:
    """A batch of UTF-8 texts, concatenated with a newline before and after each.

    A word is a run of letters, marks and digits. ``folded`` is aligned with ``raw``, with word
    characters lowercased and all others set to 0. ``text_starts`` has ``len(texts) + 1`` offsets.
    """

    def __init__(self, texts: list[bytes]):
        decoded = [text.decode(errors="replace") for text in texts]
        self.raw = np.frombuffer(
            "\n".join(["", *decoded, ""]).encode("utf-32-le"), "<u4"
        )
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in decoded)])
        self.folded = _build_character_tables()[0].take(self.raw)

    def has_letter(self) -> np.ndarray:
        """Return whether each text contains a letter in any script."""
        return np.logical_or.reduceat(
            _build_character_tables()[1].take(self.raw), self.text_starts[:-1]
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.text_starts, positions, side="right") - 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The start and stop offsets of each word."""
        boundaries = np.flatnonzero(np.diff(self.folded != 0)) + 1
        return boundaries[::2], boundaries[1::2]

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute a 32-bit polynomial hash of each case-folded span, in constant time per span."""
        prefix_sums, inverse_powers = self._polynomial
        return (prefix_sums[stops - 1] - prefix_sums[starts - 1]) * inverse_powers[
            starts - 1
        ]

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.raw), base, np.uint32), dtype=np.uint32)
            for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, _MODULUS))
        )
        return np.cumsum(self.folded * powers, dtype=np.uint32), inverse_powers
