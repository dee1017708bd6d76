"""String expressions. Whitespace, digits and numbers are matched with strict, ASCII-only rules."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

DIGITS = "[0-9]+"
INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

_LATIN_LETTERS = map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
_BASE_LETTERS = {
    letter: base
    for letter in _LATIN_LETTERS
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces. Returns null for null input."""
    return trim(text) == ""


def non_blank(text: Column) -> Column:
    """Replace blank strings with null, leaving other values unchanged."""
    return when(~is_blank(text), text)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(" \t\r\n"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_text(text: Column) -> Column:
    """Lowercase the text, strip accents and remove non-alphanumeric characters."""
    lowercased = lower(text)
    unaccented = translate(
        lowercased, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    is_ascii = octet_length(text) == length(text)
    return regexp_replace(
        when(is_ascii, lowercased).otherwise(unaccented), r"[^\p{L}\p{N}]+", ""
    )


def extract_first_digits(text: Column) -> Column:
    """Extract the first run of digits. Returns '' if there is no match and null for null input."""
    return regexp_extract(text, DIGITS, 0)


def extract_digit_runs(text: Column) -> Column:
    """Extract all runs of digits, from left to right."""
    return regexp_extract_all(text, lit(DIGITS), 0)


def strict_bigint(text: Column) -> Column:
    """Parse optionally signed digits as a bigint. Anything else, including whitespace padding, returns null."""
    return when(text.rlike(INTEGER), text.try_cast("bigint"))
