"""Detect license notices in text by aligning it with license templates."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise, product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, get, lit

from techtide.functions.columns import prevent_inlining
from techtide.llm.batches import text_udf
from techtide.llm.characters import CharacterBatch
from techtide.llm.documents import utf8
from techtide.llm.license_templates import Template, standard_templates
from techtide.llm.patience import Pair, align

# Longest insertion that isolated words can match across. A longer one requires a template phrase
# on the far side, because isolated words match by chance in any prose.
MAX_INSERTED_WORDS = 6
_PHRASE_WORDS = 3
# An n-gram this long is unlikely to match by chance, so it extends the search at any distance.
_QUOTE_WORDS = 5


class Notice(NamedTuple):
    """A detected ``license``, with its character span and the fraction of its template matched."""

    license: str
    coverage: float
    start: int
    stop: int


class _CompiledTemplate:
    """A template stored as word hashes, with the positions of its ``required`` words."""

    def __init__(self, template: Template):
        characters = CharacterBatch([template.wording.encode()])
        self.license = template.license
        self.words = characters.hashes(*characters.words).tolist()
        required_spans = [
            match.span() for match in re.finditer(r"\[[^]]*]", template.wording)
        ]
        self.required = {
            position
            for position, start in enumerate(characters.words[0] - 1)
            if any(left < start < right for left, right in required_spans)
        }
        if not self.required:
            raise ValueError(
                f"A template of {self.license} has no word in square brackets."
            )
        self.required_words = {self.words[position] for position in self.required}
        self._counts = Counter(self.words)
        self._quoted_at = defaultdict(list)
        for tmpl_pos in range(len(self.words) - _QUOTE_WORDS + 1):
            self._quoted_at[
                tuple(self.words[tmpl_pos : tmpl_pos + _QUOTE_WORDS])
            ].append(tmpl_pos)

    def matches(self, text: np.ndarray, min_coverage: float) -> Iterator[list[Pair]]:
        """Yield qualifying alignments, with and without the segments beyond each long gap."""
        tmpl_anchor = min(self.required)
        min_matches = min_coverage * len(self.words)
        ngram_hits = self._quotes(text)
        anchors = np.flatnonzero(text == self.words[tmpl_anchor])
        # Of the anchors between two n-gram hits, only the one nearest each hit can belong to it.
        hits_before = np.searchsorted(
            [pos for pos, _ in ngram_hits], anchors, side="right"
        )
        boundaries = np.diff(hits_before, prepend=-1, append=-1) != 0
        for anchor, is_nearest in zip(
            anchors.tolist(), boundaries[:-1] | boundaries[1:]
        ):
            left, right = self._extent(ngram_hits if is_nearest else [], anchor)
            window = text[left:right].tolist()
            if (Counter(window) & self._counts).total() < min_matches:
                continue
            # Align outward from the anchor on both sides, so the nearer of two notices is matched.
            backward = align(window[anchor - left :: -1], self.words[tmpl_anchor::-1])
            forward = align(window[anchor - left :], self.words[tmpl_anchor:])
            alignment = [(anchor - i, tmpl_anchor - j) for i, j in backward[:0:-1]]
            alignment += [(anchor + i, tmpl_anchor + j) for i, j in forward]
            for pairs in self._readings(alignment, (anchor, tmpl_anchor), min_matches):
                if len(pairs) >= min_matches and self.required <= {j for _, j in pairs}:
                    yield pairs

    def _quotes(self, text: np.ndarray) -> list[tuple[int, list[int]]]:
        """Return the text position and the template positions of each shared n-gram."""
        counts = np.cumsum(np.append(False, np.isin(text, self.words)))
        starts = np.flatnonzero(
            counts[_QUOTE_WORDS:] - counts[:-_QUOTE_WORDS] == _QUOTE_WORDS
        )
        return [
            (pos, positions)
            for pos in starts.tolist()
            if (
                positions := self._quoted_at.get(
                    tuple(text[pos : pos + _QUOTE_WORDS].tolist())
                )
            )
        ]

    def _extent(
        self, ngram_hits: list[tuple[int, list[int]]], anchor: int
    ) -> tuple[int, int]:
        """Return the window around ``anchor``, extended over n-grams that continue the template."""
        tmpl_anchor = min(self.required)
        last_word = _QUOTE_WORDS - 1
        before = [(anchor, tmpl_anchor)]
        after = [(anchor, tmpl_anchor)]
        for i in reversed(
            range(bisect_left(ngram_hits, anchor - last_word, key=itemgetter(0)))
        ):
            text_pos, tmpl_positions = ngram_hits[i]
            if not (
                earlier := [
                    pos for pos in tmpl_positions if pos + last_word < before[-1][1]
                ]
            ):
                break
            before.append((text_pos + last_word, earlier[-1] + last_word))
        for i in range(
            bisect_right(ngram_hits, anchor, key=itemgetter(0)), len(ngram_hits)
        ):
            text_pos, tmpl_positions = ngram_hits[i]
            if not (later := [pos for pos in tmpl_positions if pos > after[-1][1]]):
                break
            after.append((text_pos, later[0]))
        left = min(text_pos - 2 * tmpl_pos for text_pos, tmpl_pos in before)
        right = max(
            text_pos + 2 * (len(self.words) - tmpl_pos) for text_pos, tmpl_pos in after
        )
        return max(0, left - MAX_INSERTED_WORDS), right + MAX_INSERTED_WORDS

    def _readings(
        self, alignment: list[Pair], anchor: Pair, min_matches: float
    ) -> Iterator[list[Pair]]:
        """Yield the sub-alignments around the anchor that do not end in isolated word matches."""
        segments = _pieces(alignment)
        anchor_idx = next(
            index for index, segment in enumerate(segments) if anchor in segment
        )
        for low, high in product(
            range(anchor_idx + 1), range(anchor_idx, len(segments))
        ):
            pairs = list(chain.from_iterable(segments[low : high + 1]))
            weak_ends = {
                end for end in (low, high) if not self._has_phrase(segments[end])
            }
            if low == high or len(pairs) - len(segments[anchor_idx]) >= min_matches:
                weak_ends.discard(anchor_idx)
            if not weak_ends:
                yield pairs

    def _has_phrase(self, segment: list[Pair]) -> bool:
        """Check for enough consecutive matches. Each template boundary counts as one match."""
        pairs = set(segment)
        pairs |= {(i - 1, -1) for i, j in segment if j == 0}
        pairs |= {(i + 1, j + 1) for i, j in segment if j == len(self.words) - 1}
        return any(
            all((i + step, j + step) in pairs for step in range(_PHRASE_WORDS))
            for i, j in pairs
        )


def _pieces(pairs: list[Pair]) -> list[list[Pair]]:
    """Split an alignment into segments at each long insertion."""
    segments = [pairs[:1]]
    for previous, current in pairwise(pairs):
        if current[0] - previous[0] - (current[1] - previous[1]) > MAX_INSERTED_WORDS:
            segments.append([])
        segments[-1].append(current)
    return segments


def _spans_multiple_notices(
    pairs: list[Pair], spans: dict[int, set[tuple[int, int]]]
) -> bool:
    """Check whether both sides of a long gap match independently, given each word's match spans."""
    return any(
        any(last < right[0][0] for text_pos, _ in pairs for _, last in spans[text_pos])
        and any(
            first > left[-1][0] for text_pos, _ in pairs for first, _ in spans[text_pos]
        )
        for left, right in pairwise(_pieces(pairs))
    )


class LicenseScanner:
    """Detect license notices. A template is aligned only if all its required words are present."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._patterns = [_CompiledTemplate(template) for template in templates]
        self._min_coverage = min_coverage
        required = {
            word for pattern in self._patterns for word in pattern.required_words
        }
        self._maybe_required = np.zeros(1 << 16, bool)
        self._maybe_required[[word >> 16 for word in required]] = True

    def scan(self, texts: list[bytes]) -> list[list[Notice]]:
        """Return the notices in each text, in descending order of matched word count."""
        characters = CharacterBatch(texts)
        starts, stops = characters.words
        words = characters.hashes(starts, stops)
        boundaries = np.searchsorted(starts, characters.text_starts)
        return [
            [
                Notice(
                    name,
                    coverage,
                    starts[left + first] - offset,
                    stops[left + last] - offset,
                )
                for name, coverage, first, last in self._best_matches(words[left:right])
            ]
            for offset, (left, right) in zip(
                characters.text_starts, pairwise(boundaries)
            )
        ]

    def _best_matches(self, words: np.ndarray) -> Iterator[tuple[str, float, int, int]]:
        """Resolve overlapping matches by keeping the one with the most matched words.

        A complete match whose required words do not overlap is also kept, as in "under X or Y".
        """
        present_words = set(words[self._maybe_required[words >> 16]].tolist())
        candidates = [
            (pairs, pattern, pattern_idx)
            for pattern_idx, pattern in enumerate(self._patterns)
            if pattern.required_words <= present_words
            for pairs in pattern.matches(words, self._min_coverage)
        ]
        spans = defaultdict(set)
        for pairs, _, _ in candidates:
            for text_pos, _ in pairs:
                spans[text_pos].add((pairs[0][0], pairs[-1][0]))
        matches = []
        for pairs, pattern, pattern_idx in candidates:
            if not _spans_multiple_notices(pairs, spans):
                coverage = len(pairs) / len(pattern.words)
                gaps = sum(
                    right[0][0] - left[-1][0]
                    for left, right in pairwise(_pieces(pairs))
                )
                matches.append(
                    (-len(pairs), -coverage, gaps, pattern.license, pairs, pattern_idx)
                )
        covered: set[int] = set()
        for _, neg_coverage, _, name, pairs, pattern_idx in sorted(matches):
            matched = {text_pos for text_pos, _ in pairs}
            required = {
                i for i, j in pairs if j in self._patterns[pattern_idx].required
            }
            if 2 * len(matched & covered) < len(matched) or (
                neg_coverage == -1 and not required & covered
            ):
                covered |= matched
                yield name, -neg_coverage, pairs[0][0], pairs[-1][0]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    *,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add each document's ``notices``, and the ``license`` and ``coverage`` of the longest one.

    Matching ignores case, punctuation and line breaks. A notice must match at least
    ``min_coverage`` of its template's words, including all required words. Its ``start`` and
    ``stop`` are zero-based character offsets. A long insertion splits a notice only if both sides
    qualify independently. Ties are broken by higher coverage, then fewer words in long insertions,
    then license name.

    Text without a notice, including null or empty text, gets a null license and coverage 0. Each
    row is evaluated on its full text only, so ids, duplicate rows and other columns have no effect.
    Empty input produces empty output.
    """
    scanner = LicenseScanner(
        standard_templates() if templates is None else templates, min_coverage
    )
    return_type = (
        "array<struct<license: string, coverage: double, start: long, stop: long>>"
    )
    notices = text_udf(documents.sparkSession, scanner.scan, return_type)(utf8())
    longest = get("notices", 0)
    return documents.withColumn("notices", prevent_inlining(notices)).withColumns(
        {
            "license": longest["license"],
            "coverage": coalesce(longest["coverage"], lit(0.0)),
        }
    )
