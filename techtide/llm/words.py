"""Split batches of texts on ASCII whitespace, storing words as offsets into a shared buffer."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from techtide.llm.batches import concat_ranges

# Words of up to this many bytes are uniquely identified by their two keys.
KEY_BYTES = 15

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash for each ordered pair of 64-bit values."""
    mixed = left * _GOLDEN_RATIO
    mixed ^= mixed >> 32
    mixed *= _GOLDEN_RATIO
    mixed ^= mixed >> 29
    mixed += right
    mixed *= _GOLDEN_RATIO
    return mixed ^ (mixed >> 32)


class WordBatch:
    """Vectorized equivalent of ``bytes.split`` that avoids allocating a Python object per word.

    The words of text ``i`` have indices from ``borders[i]`` to ``borders[i + 1]`` (exclusive).
    """

    def __init__(self, texts: list[bytes]):
        self._bytes = b" ".join([b"", *texts, b" " * KEY_BYTES])
        data = self._data = np.frombuffer(self._bytes, np.uint8)
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        edges = np.flatnonzero(np.diff(is_space)) + 1
        self._starts = edges[::2].copy()
        self.lengths = edges[1::2] - edges[::2]
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.borders = np.searchsorted(self._starts, text_starts)

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two keys per word: its first eight bytes, and its next seven plus its length."""
        u64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        head = u64_view[self._starts] & _LOW_BYTES.take(self.lengths, mode="clip")
        tail = u64_view[self._starts + 8] & _LOW_BYTES[:8].take(
            self.lengths - 8, mode="clip"
        )
        return head, tail | np.minimum(self.lengths, 255).astype(np.uint64) << 56

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = hash_pair(*self.keys())
        long_idx = np.flatnonzero(self.lengths > KEY_BYTES)
        spans = zip(
            self._starts[long_idx].tolist(),
            self.lengths[long_idx].tolist(),
            strict=True,
        )
        digests = (
            xxh3_64_intdigest(self._bytes[pos : pos + length]) for pos, length in spans
        )
        hashes[long_idx] = np.fromiter(digests, np.uint64)
        return hashes

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as an Arrow string array. They must be valid UTF-8."""
        offsets = np.append(0, np.cumsum(self.lengths[indices])).astype(np.int32)
        content = self._data.take(
            concat_ranges(self._starts[indices], self.lengths[indices])
        )
        return pa.StringArray.from_buffers(
            len(indices), *map(pa.py_buffer, (offsets, content))
        )
