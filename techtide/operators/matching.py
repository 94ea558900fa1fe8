"""Keyword matching. Keywords match as plain substrings, so "rag" matches "storage".

This is the hot path of nearly every job. It runs in the JVM on bytes, which are faster to search
than strings, and its cost grows with the vocabulary size. For many thousands of terms, use
:mod:`techtide.operators.watch_terms`, whose scan cost is independent of the number of terms.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat, contains, expr, lit, when

from techtide.functions.columns import prevent_inlining, string_array_literal
from techtide.functions.text import SEPARATOR

# Unrolling more keywords than this would make the generated code too large to JIT-compile.
MAX_UNROLLED_KEYWORDS = 48

# Single letters match nearly every text, and longer fragments are rarely shared between words.
_FRAGMENT_LENGTHS = (2, 3)

_NO_MATCH = "<no match>"

# Maps each keyword to the substring to search for.
SearchPatterns = dict[str, str]


def with_keywords(
    df: DataFrame,
    keywords: Sequence[str],
    cleaned: Column,
    lowercase: Column,
    to_pattern: Callable[[str], str] = str,
) -> DataFrame:
    """Add a ``keywords`` array of the distinct keywords found in ``cleaned``, in vocabulary order.

    ``lowercase`` is the same text before separators were replaced with spaces. ``to_pattern`` maps
    a keyword to the substring to search for.
    """
    patterns = list({keyword: to_pattern(keyword) for keyword in keywords}.items())
    unrolled = dict(patterns[:MAX_UNROLLED_KEYWORDS])
    looped = dict(patterns[MAX_UNROLLED_KEYWORDS:])
    word_mask, needs_cleaning, matches = _unrolled_match_exprs(unrolled)
    if looped:
        needs_cleaning = lit(True)
        matches = concat(matches, _looped_match_expr(looped))
    if not all(pattern for _, pattern in patterns):
        # Null text is searched as an empty string, which would wrongly match an empty pattern.
        matches = when(lowercase.isNotNull(), matches).otherwise(array())
    return (
        df.withColumn("_lowercase", _bytes_or_empty(lowercase))
        .withColumn("_seen", word_mask)
        .withColumn("_cleaned", _bytes_or_empty(when(needs_cleaning, cleaned)))
        .withColumn("keywords", prevent_inlining(matches))
        .drop("_lowercase", "_seen", "_cleaned")
    )


def _bytes_literal(text: str) -> str:
    return f"X'{text.encode().hex()}'"


def _contains_sql(column: str, pattern: str) -> str:
    return f"contains({column}, {_bytes_literal(pattern)})"


def _bytes_or_empty(text: Column) -> Column:
    """Cast to binary and replace null with empty bytes, so codegen skips per-match null checks."""
    return coalesce(text.cast("binary"), lit(b""))


def _fragments(word: str) -> set[str]:
    return {word} | {
        word[start : start + length]
        for length in _FRAGMENT_LENGTHS
        for start in range(len(word) - length + 1)
    }


def group_by_fragment(words: Iterable[str]) -> dict[str, list[str]]:
    """Greedily partition words into few groups, each keyed by a substring its words share."""
    groups, remaining = {}, {word: _fragments(word) for word in words}
    while remaining:
        counts = Counter(
            fragment for fragments in remaining.values() for fragment in fragments
        )
        best = max(
            counts, key=lambda fragment: (counts[fragment], len(fragment), fragment)
        )
        groups[best] = [word for word in remaining if best in remaining[word]]
        remaining = {
            word: fragments
            for word, fragments in remaining.items()
            if best not in fragments
        }
    return groups


def _word_bitmask(bits: dict[str, int]) -> Column:
    """Build a bitmask of the words in ``_lowercase``, skipping groups whose fragment is absent."""

    def build_sql(fragment: str, words: list[str]) -> str:
        exprs = [
            f"{bits[word]}L" if word == fragment else build_sql(word, [word])
            for word in words
        ]
        return f"if({_contains_sql('_lowercase', fragment)}, {' | '.join(exprs)}, 0L)"

    return expr(
        " | ".join(build_sql(*group) for group in group_by_fragment(bits).items())
        or "0L"
    )


def _unrolled_match_exprs(patterns: SearchPatterns) -> tuple[Column, Column, Column]:
    """Build expressions for the ``_seen`` bitmask, whether ``_cleaned`` is needed, and the matches.

    Each bit represents the longest word of a pattern, whose presence is unaffected by cleaning.
    Only rows containing a phrase's longest word are cleaned and searched for the full phrase.
    """
    longest = {
        pattern: max(re.split(SEPARATOR, pattern), key=len)
        for pattern in patterns.values()
    }
    bits = {
        word: 1 << index for index, word in enumerate(sorted(set(longest.values())))
    }
    phrase_mask = sum(
        {bits[word] for pattern, word in longest.items() if word != pattern}
    )

    def any_bit_set(mask: int) -> str:
        return f"(_seen & {mask}L) != 0"

    match_exprs = ", ".join(
        f"if({any_bit_set(bits[pattern]) if pattern in bits else _contains_sql('_cleaned', pattern)}, "
        f"string({_bytes_literal(keyword)}), '{_NO_MATCH}')"
        for keyword, pattern in patterns.items()
    )
    matches_sql = (
        f"if(_seen = 0, array(), array_remove(array({match_exprs}), '{_NO_MATCH}'))"
    )
    return _word_bitmask(bits), expr(any_bit_set(phrase_mask)), expr(matches_sql)


def _looped_match_expr(patterns: SearchPatterns) -> Column:
    encoded = string_array_literal(patterns.values()).cast("array<binary>")
    return F.filter(
        string_array_literal(patterns),
        lambda _, index: contains("_cleaned", encoded[index]),
    )
