"""Tokenizers for text lines, as column expressions.

``split_tokens`` cuts a line at a separator pattern with the classic
line-splitting rules: a leading separator yields one empty token, trailing
separators yield nothing, an empty line yields one empty token and a line made
only of separators yields none. ``word_runs`` returns the maximal runs of
ASCII word characters and never yields empty tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "
# ASCII white space: space, tab, vertical tab and form feed (as characters and as a regex).
WHITESPACE_CHARS = " \t\u000b\f"
WHITESPACE = "[ \\t\\u000B\\f]+"
WORD_CHARS = "[A-Za-z0-9_]+"


def split_tokens(line: Column, pattern: str, separator_chars: str) -> Column:
    """Array of the pieces of ``line`` between matches of ``pattern``.

    ``separator_chars`` lists the characters that ``pattern`` consumes; they are
    trimmed from the end first so that trailing separators give no tokens.
    """
    stripped = F.rtrim(line, F.lit(separator_chars))
    return F.when((line != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(stripped, pattern, -1))


def space_tokens(line: Column) -> Column:
    """Pieces between single spaces; tabs and other white space stay inside tokens."""
    return split_tokens(line, SPACE, SPACE)


def whitespace_tokens(line: Column) -> Column:
    """Pieces between runs of ASCII white space."""
    return split_tokens(line, WHITESPACE, WHITESPACE_CHARS)


def word_runs(line: Column) -> Column:
    """Maximal runs of ASCII letters, digits and underscore; everything else separates."""
    return F.regexp_extract_all(line, F.lit(WORD_CHARS), 0)


TOKENIZERS = {
    "space": space_tokens,
    "whitespace": whitespace_tokens,
    "nonword": word_runs,
}
