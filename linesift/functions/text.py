"""Column expressions for tokenizing, normalizing and formatting a line of text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The space and the 94 printable ASCII characters, and their full-width forms in the same order.
HALF_WIDTH = " " + "".join(map(chr, range(0x0021, 0x007F)))
FULL_WIDTH = "\u3000" + "".join(map(chr, range(0xFF01, 0xFF5F)))

WILDCARD = "*"


def empty_word_array() -> Column:
    """Return an empty ``array<string>`` column."""
    return F.array().cast("array<string>")


def tokens(text: Column) -> Column:
    """Split ``text`` on single spaces, preserving case and punctuation.

    Leading and interior empty tokens are kept; trailing ones are dropped. An empty string yields
    one empty token. Null or space-only input yields an empty array.
    """
    trimmed = F.rtrim(text)
    return F.when((trimmed != "") | (text == ""), F.split(trimmed, " ")).otherwise(
        empty_word_array()
    )


def has_fullwidth(text: Column) -> Column:
    """Check whether ``text`` has full-width characters that :func:`to_halfwidth` converts."""
    return text.rlike(r"[\u3000\uFF01-\uFF5E]")


def to_halfwidth(text: Column) -> Column:
    """Convert only full-width letters, digits, symbols and spaces to their ASCII equivalents."""
    return F.translate(text, FULL_WIDTH, HALF_WIDTH)


def to_fullwidth(text: Column) -> Column:
    """Convert only spaces and printable ASCII characters to their full-width equivalents."""
    return F.translate(text, HALF_WIDTH, FULL_WIDTH)


def join_tokens(words: Column, separator: str = " ") -> Column:
    """Join ``words`` with ``separator``, including empty tokens."""
    return F.array_join(words, separator)


def format_message(text: Column) -> Column:
    """Separate the tokens of ``text`` with a comma and space, without building a token array."""
    return F.replace(F.rtrim(text), F.lit(" "), F.lit(", "))


def alert_text(text: Column) -> Column:
    """Format a line for the review table: ``disk is full`` becomes ``[disk, is, full]``."""
    return F.concat(F.lit("["), format_message(text), F.lit("]"))


def strip_brackets(text: Column) -> Column:
    """Strip one enclosing pair of square brackets, if present."""
    is_bracketed = text.startswith("[") & text.endswith("]")
    return F.when(is_bracketed, text.substr(F.lit(2), F.length(text) - 2)).otherwise(
        text
    )


def masked_text(text: Column) -> Column:
    """Collapse and trim spaces, then replace each token containing a digit with a wildcard."""
    single_spaced = F.trim(F.regexp_replace(text, " {2,}", " "))
    # Anchoring at a token's start keeps the match linear in the length of the token.
    return F.regexp_replace(single_spaced, "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", WILDCARD)


def extract_han_runs(text: Column) -> Column:
    """Extract maximal runs of Han characters in order. Null input yields an empty array."""
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(r"\p{IsHan}++"), 0), empty_word_array()
    )
