"""Fixed-size cache of token ids per word, with vectorized NumPy lookups."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from techtide.llm.batches import concat_ranges
from techtide.llm.words import KEY_BYTES, WordBatch, hash_pair

MAX_TOKEN_ID = np.iinfo(np.uint16).max

# Slot layout: 16 bytes for the word and its length, then 16 for the token count and token ids.
_SLOT_BITS = 21
_COUNT, _FIRST_ID, _SLOT_SHORTS = 8, 9, 16


class WordTokenCache:
    """Tokenizes texts word by word, calling ``encode_words`` only for cache misses.

    ``encode_words`` maps strings to token ids packed as little-endian 32-bit integers. Each slot
    stores the full word, so hash collisions cannot cause false hits. The table uses 64 MB.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._encode_words = encode_words
        self._slots = np.zeros((1 << _SLOT_BITS, 4), np.uint64)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return packed token ids for valid UTF-8 texts, splitting words on ASCII whitespace."""
        words = WordBatch(texts)
        head, tail = words.keys()
        slot = (hash_pair(head, tail) >> (64 - _SLOT_BITS)).view(np.int64)

        cached = self._slots.take(slot, axis=0)
        misses = np.flatnonzero((cached[:, 0] != head) | (cached[:, 1] != tail))
        encoded = self._encode_words(words.strings(misses))
        miss_lengths = pc.binary_length(encoded).to_numpy() // 4
        miss_ids = np.frombuffer(encoded.buffers()[2] or b"", "<u4", miss_lengths.sum())

        cached_u16 = cached.view(np.uint16)
        buffer = np.concatenate([cached_u16.ravel(), miss_ids.astype(np.uint16)])
        token_counts = cached_u16[:, _COUNT].astype(np.int64)
        starts = np.arange(_FIRST_ID, cached_u16.size, _SLOT_SHORTS)
        token_counts[misses] = miss_lengths
        starts[misses] = cached_u16.size + np.cumsum(miss_lengths) - miss_lengths

        fits = (words.lengths[misses] <= KEY_BYTES) & (
            miss_lengths <= _SLOT_SHORTS - _FIRST_ID
        )
        new = misses[fits][np.unique(slot[misses[fits]], return_index=True)[1]]
        entries = buffer.take(
            starts[new, None] + np.arange(_SLOT_SHORTS) - _FIRST_ID, mode="clip"
        )
        entries[:, _COUNT] = token_counts[new]
        entries.view(np.uint64)[:, :2] = np.column_stack([head[new], tail[new]])
        self._slots[slot[new]] = entries.view(np.uint64)

        token_ids = buffer.take(concat_ranges(starts, token_counts)).astype("<u4")
        text_offsets = np.append(0, np.cumsum(token_counts))[words.borders]
        return [
            token_ids[start:stop].tobytes() for start, stop in pairwise(text_offsets)
        ]
