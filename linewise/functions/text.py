"""Column expressions for free text: tokens, their lengths and normal forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, tab, LF, CR and
# form feed. No-break space and vertical tab belong to tokens.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# From the first Unicode letter or digit to the last one.
WORD_CORE = r"(?s)[\p{L}\p{Nd}](?:.*[\p{L}\p{Nd}])?"

# Space-only tokens, as used by the patent pair lines (tabs stay in tokens).
SPACE_TOKEN_PATTERN = r"[^ ]+"


def tokens(text: Column) -> Column:
    """Array of the whitespace tokens of ``text``, exactly as written."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def space_tokens(text: Column) -> Column:
    """Array of the tokens of ``text`` split on spaces only, no empty tokens."""
    return F.regexp_extract_all(text, F.lit(SPACE_TOKEN_PATTERN), 0)


def utf16_length(word: Column) -> Column:
    """Length in UTF-16 code units: a character beyond U+FFFF counts 2."""
    return F.shiftright(F.octet_length(F.encode(word, "UTF-16BE")), 1)


def normalize_word(word: Column) -> Column:
    """Strips non-letters and non-digits from both ends, then lower-cases.

    Inner punctuation stays (``don't``); ``(Life.)`` becomes ``life``. A token
    made only of punctuation becomes the empty string.
    """
    return F.lower(F.regexp_extract(word, WORD_CORE, 0))
