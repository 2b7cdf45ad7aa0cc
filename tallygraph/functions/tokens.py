"""Tokenising text columns with JVM-side regular expressions.

Rules (all evaluated inside whole-stage code generation, no Python):

* A text value is cut into lines at CR LF, LF or CR.
* A line is cut at runs of ASCII whitespace (space, tab, LF, VT, FF, CR).
* Each piece loses leading and trailing characters U+0000..U+0020; pieces that become
  empty are dropped.  The surviving pieces are the *raw tokens*.
* A *word* is a raw token with all leading and trailing apostrophes removed.  A raw token
  made only of apostrophes therefore becomes the empty word, which is still counted.
* *Pairs* join the 1st and 2nd word of a line, the 3rd and 4th, and so on, with one space;
  an odd last word is dropped and no pair crosses a line break.

One regular expression extracts the trimmed raw tokens directly: a token starts and ends
with a character above U+0020 and contains no ASCII whitespace.  Pairs are cut from the
words of a line joined by single spaces, which avoids array lambdas (they re-evaluate the
word array per element and are quadratic on long lines).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trimmed raw token: first and last character above U+0020, no ASCII whitespace inside.
RAW_TOKEN_PATTERN = r"[^\x00-\x20](?:[^\t\n\x0B\f\r ]*[^\x00-\x20])?"
# Line breaks that end a line inside one text value.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"
# Leading or trailing apostrophes of each space-separated word.
WORD_APOSTROPHES_PATTERN = r"(?<=^| )'+|'+(?= |\z)"
# Two words and the separator after them; words never hold a space.
PAIR_PATTERN = r"([^ ]* [^ ]*)(?: |\z)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_values(text: Column | str) -> Column:
    """Array of the lines inside one text value (split at CR LF, LF or CR)."""
    return F.split(_col(text), LINE_BREAK_PATTERN)


def raw_token_array(text: Column | str) -> Column:
    """Array of trimmed, non-empty pieces of a text; apostrophes are kept."""
    return F.regexp_extract_all(_col(text), F.lit(RAW_TOKEN_PATTERN), 0)


def word_array(text: Column | str) -> Column:
    """Array of the words of a text value, in order (no array lambdas).

    The raw tokens are joined by single spaces (tokens never hold a space), the
    apostrophes at both ends of each token are removed with one regular expression, and
    the result is split again; a value without tokens gives an empty array.
    """
    raw = raw_token_array(text)
    stripped = F.regexp_replace(F.array_join(raw, " "), WORD_APOSTROPHES_PATTERN, "")
    return F.when(F.size(raw) == 0, F.array().cast("array<string>")).otherwise(F.split(stripped, " ", -1))


def strip_apostrophes(token: Column | str) -> Column:
    """Remove all leading and trailing apostrophes of one token."""
    return F.btrim(_col(token), F.lit("'"))


def pair_array(line: Column | str) -> Column:
    """Array of non-overlapping word pairs of ONE line (no line breaks inside)."""
    joined = F.array_join(raw_token_array(line), " ")
    stripped = F.regexp_replace(joined, WORD_APOSTROPHES_PATTERN, "")
    return F.regexp_extract_all(stripped, F.lit(PAIR_PATTERN), 1)


def pair_array_of_words(words: Column | str) -> Column:
    """Array of non-overlapping pairs of a line's word array (words never hold a space)."""
    w = F.col(words) if isinstance(words, str) else words
    return F.regexp_extract_all(F.array_join(w, " "), F.lit(PAIR_PATTERN), 1)
