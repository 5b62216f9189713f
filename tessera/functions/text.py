"""Column expressions over text: cleaning, tokenising and normalising.

All of these are built-in Spark expressions (JVM side, inside whole-stage
codegen); none needs a Python UDF.  Patterns are Java regular expressions,
which match by code point, so characters beyond U+FFFF are handled whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaning patterns for post text, applied in this order.
# A mention: '@' and the Unicode letters, digits and underscores after it.
MENTION_PATTERN = r"@[\p{L}\p{N}_]*"
# A URL: 'http://' or 'https://' and the ASCII letters, digits, '.' and '/' after it.
URL_PATTERN = r"https?://[A-Za-z0-9./]*"
# A line feed (carriage returns stay).
NEWLINE_PATTERN = r"\n"
# Emoji code point ranges that are deleted:
# U+1F1E0-1F1FF, U+1F300-1F64F, U+1F680-1FAFF and U+2702-27B0.
EMOJI_PATTERN = r"[\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1FAFF}\x{2702}-\x{27B0}]"

# A word for matching and top-word counts: a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"
# Unicode white space, as a character class body.
_WS = r"\p{IsWhite_Space}"
# What parts two sentences: white space of any kind after '.', '!' or '?'.
SENTENCE_BREAK = rf"(?<=[.!?]){_WS}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_mentions(c: Column | str) -> Column:
    """Delete '@' and the handle after it ('a@b.com' becomes 'a.com')."""
    return F.regexp_replace(_col(c), MENTION_PATTERN, "")


def strip_urls(c: Column | str) -> Column:
    """Delete http(s) URLs up to the first character outside their narrow class."""
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def strip_newlines(c: Column | str) -> Column:
    """Delete line feeds without adding a space."""
    return F.regexp_replace(_col(c), NEWLINE_PATTERN, "")


def strip_emoji(c: Column | str) -> Column:
    """Delete code points in the emoji ranges."""
    return F.regexp_replace(_col(c), EMOJI_PATTERN, "")


def clean_post_text(c: Column | str) -> Column:
    """Mentions, then URLs, then line feeds, then emoji; no trim or case change."""
    return strip_emoji(strip_newlines(strip_urls(strip_mentions(c))))


def words(c: Column | str) -> Column:
    """Maximal runs of Unicode letters and digits, then lower-cased, as an array.

    Lower-casing first would split words: it turns some letters into a letter
    and a combining mark.
    """
    return F.transform(F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0), lambda word: F.lower(word))


def split_on_spaces(c: Column | str) -> Column:
    """Split at every single space, keeping empty tokens ('' gives [''])."""
    return F.split(_col(c), " ", -1)


def split_sentences(c: Column | str) -> Column:
    """The sentences of a text; each keeps the sign that ends it."""
    return F.split(_col(c), SENTENCE_BREAK)


def strip_ws(c: Column | str) -> Column:
    """Remove outer Unicode white space (Spark's trim only removes spaces)."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


def normalise_label(c: Column | str) -> Column:
    """Outer white space removed, lower-cased."""
    return F.lower(strip_ws(c))


def has_text(c: Column | str) -> Column:
    """True when the value is non-null and holds a non-white-space character."""
    col = _col(c)
    return col.isNotNull() & col.rlike(rf"[^{_WS}]")


def is_blank(c: Column | str) -> Column:
    """True for a non-empty value made only of white space."""
    col = _col(c)
    return (col != "") & col.rlike(rf"^{_WS}+$")


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units (a code point beyond U+FFFF counts twice)."""
    return (F.octet_length(F.encode(_col(c), "UTF-16LE")) / 2).cast("int")


def preview_cell(c: Column | str, width: int) -> Column:
    """A console-style cell: text longer than ``width`` code points becomes its
    first ``width - 3`` code points and '...'."""
    col = _col(c)
    return (F.when(F.length(col) <= width, col)
             .otherwise(F.concat(F.substring(col, 1, width - 3), F.lit("..."))))
