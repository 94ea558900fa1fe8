"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the positions of the matched words in ``text`` and ``template``, in order.

    Words that occur exactly once on both sides are candidate anchors, and their longest increasing
    subsequence is kept. The gaps between anchors are aligned the same way, because a common word
    can be unique within a gap. Equal words adjacent to an anchor match even if they are not unique.
    """
    pairs: list[Pair] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_lo, text_hi, tmpl_lo, tmpl_hi = gaps.pop()
        while (
            text_lo < text_hi
            and tmpl_lo < tmpl_hi
            and text[text_lo] == template[tmpl_lo]
        ):
            pairs.append((text_lo, tmpl_lo))
            text_lo, tmpl_lo = text_lo + 1, tmpl_lo + 1
        while (
            text_lo < text_hi
            and tmpl_lo < tmpl_hi
            and text[text_hi - 1] == template[tmpl_hi - 1]
        ):
            text_hi, tmpl_hi = text_hi - 1, tmpl_hi - 1
            pairs.append((text_hi, tmpl_hi))
        if text_lo == text_hi or tmpl_lo == tmpl_hi:
            continue
        text_index, tmpl_index = _unique_word_positions(
            text, text_lo, text_hi
        ), _unique_word_positions(template, tmpl_lo, tmpl_hi)
        common = [
            (text_index[word], tmpl_index[word])
            for word in text_index
            if word in tmpl_index
        ]
        anchors = longest_increasing_subsequence(common)
        for text_pos, tmpl_pos in anchors:
            gaps.append((text_lo, text_pos, tmpl_lo, tmpl_pos))
            text_lo, tmpl_lo = text_pos + 1, tmpl_pos + 1
        if anchors:
            gaps.append((text_lo, text_hi, tmpl_lo, tmpl_hi))
            pairs += anchors
    return sorted(pairs)


def _unique_word_positions(
    words: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    counts = Counter(words[start:stop])
    return {words[pos]: pos for pos in range(start, stop) if counts[words[pos]] == 1}


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence whose second values increase, using patience sorting."""
    pile_tops: list[int] = []
    backpointers: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        backpointers[pile + 1 : pile + 2] = [(pair, backpointers[pile])]
    result, node = [], backpointers[-1]
    while node:
        pair, node = node
        result.append(pair)
    return result[::-1]
