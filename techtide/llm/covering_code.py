"""Hamming codes as anchor points, for finding 64-bit words within a small Hamming distance.

Every word is within the covering radius (one bit) of its nearest, or *home*, anchor. Any word
within ``t`` bits of it is thus within ``1 + t`` bits of that anchor, so replicating each word to
all anchors in that radius gives the pair a shared join key (Afrati et al., "Fuzzy Joins Using
MapReduce", 2012).

With all 64 bits and a threshold of 4, the replication factor would be 130,000. Instead, the bits
are split into blocks, each with its own code and a share of the threshold. A pair that exceeds
every block's threshold also exceeds the overall threshold, so there are no false negatives.
"""

import json
import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add, xor

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, from_json, lit

WORD_BITS = 64
COVERING_RADIUS = 1

# Capped because a block's offsets are embedded in the query plan as a literal.
_MAX_OFFSETS = 100_000


def _to_signed(bits: int) -> int:
    return bits - (bits >> (WORD_BITS - 1) << WORD_BITS)


@dataclass(frozen=True)
class Block:
    """A contiguous range of ``bits`` in a word, with its own Hamming distance ``threshold``.

    Anchors are codewords of the longest Hamming code that fits; remaining bits are unconstrained.
    """

    bits: range
    threshold: int

    @property
    def _checks(self) -> int:
        return (len(self.bits) + 1).bit_length() - 1

    def _syndrome_of(self, bit: int) -> int:
        position = bit - self.bits.start + 1
        return position if position < 1 << self._checks else 0

    def offsets(self) -> list[list[int]]:
        """Return, per syndrome, the XOR masks to anchors in the search radius, nearest first."""
        weights = range(COVERING_RADIUS + self.threshold + 1)
        if sum(math.comb(len(self.bits), weight) for weight in weights) > _MAX_OFFSETS:
            raise ValueError("Each word would visit too many anchors; use more blocks.")
        table: list[list[int]] = [[] for _ in range(1 << self._checks)]
        for weight in weights:
            for flipped in combinations(self.bits, weight):
                syndrome = reduce(xor, map(self._syndrome_of, flipped), 0)
                table[syndrome].append(_to_signed(sum(1 << bit for bit in flipped)))
        return table

    def part(self, word: Column) -> Column:
        """Return the word with all bits outside the block cleared."""
        return word.bitwiseAND(_to_signed(sum(1 << bit for bit in self.bits)))

    def syndrome(self, word: Column) -> Column:
        """Return a bitmask of the parity checks that the word fails; 0 for an anchor."""

        def parity(check: int) -> Column:
            mask = sum(
                1 << bit for bit in self.bits if self._syndrome_of(bit) >> check & 1
            )
            return bit_count(word.bitwiseAND(_to_signed(mask))) % 2 * (1 << check)

        return reduce(add, map(parity, range(self._checks)))

    def trips(self, word: Column) -> Column:
        """Return XOR masks to the home anchor, then to every anchor in range (including home)."""
        table = json.dumps([[offsets[0], *offsets] for offsets in self.offsets()])
        return from_json(lit(table), "array<array<long>>")[self.syndrome(word)]


def split_into_blocks(max_distance: int, num_blocks: int) -> list[Block]:
    """Split the bits into blocks so any pair within ``max_distance`` matches in at least one."""
    if not 1 <= num_blocks <= min(max_distance + 1, WORD_BITS):
        raise ValueError("There must be from 1 to max_distance + 1 blocks.")
    total_threshold = max_distance + 1 - num_blocks
    bounds = [WORD_BITS * index // num_blocks for index in range(num_blocks + 1)]
    return [
        Block(
            range(bounds[index], bounds[index + 1]),
            (total_threshold + index) // num_blocks,
        )
        for index in range(num_blocks)
    ]
