"""Text normalization and tokenization for keyword search."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, regexp_extract_all, regexp_replace

from techtide.functions.columns import ColumnOrName

# Character classes are spelled out: the JVM tests a list of single characters with one table
# lookup, about ten times faster than the same class written with ranges and \s.
LETTERS = string.ascii_lowercase
WORD_CHARACTERS = LETTERS + string.digits
SEPARATOR = f"[^{WORD_CHARACTERS}]"
_ALLOWED_CHARACTERS = WORD_CHARACTERS + r" \t\n\x0B\f\r\-"


def clean_text(text: ColumnOrName) -> Column:
    """Lowercase, then replace each character except a-z, 0-9, whitespace and ``-`` with a space."""
    return regexp_replace(lower(text), f"[^{_ALLOWED_CHARACTERS}]", " ")


def clean_repo_name(name: ColumnOrName) -> Column:
    """Normalize like :func:`clean_text`, but preserve the slash between owner and repository."""
    return regexp_replace(lower(name), f"[^{_ALLOWED_CHARACTERS}/]", " ")


def search_text() -> Column:
    """Join the cleaned event text and repo name with a space. Return null if either is null."""
    return concat(clean_text("text_content"), lit(" "), clean_repo_name("repo_name"))


def lowercase_text() -> Column:
    """Build the same text as :func:`search_text`, without replacing special characters."""
    return lower(concat("text_content", lit(" "), "repo_name"))


def words(
    text: ColumnOrName, alphabet: str = WORD_CHARACTERS, min_length: int = 1
) -> Column:
    """Tokenize into maximal runs of at least ``min_length`` ``alphabet`` characters, in order."""
    return regexp_extract_all(text, lit(f"[{alphabet}]{{{min_length},}}"), 0)
