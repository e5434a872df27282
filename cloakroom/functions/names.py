"""Normalization and fuzzy matching helpers for names and birth dates."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Honorifics and generational suffixes, which are treated as non-identifying.
TITLES = [
    "dr",
    "prof",
    "mr",
    "mrs",
    "ms",
    "miss",
    "mx",
    "jr",
    "sr",
    "ii",
    "iii",
    "md",
    "phd",
]

# Consuming one code point per match keeps the search from resuming inside a surrogate pair.
_TRIGRAM_PATTERN = r"(?s)(?=(...))."


def plain_name(name: Column) -> Column:
    """Lowercase a name, strip accents and normalize whitespace."""

    # Spark has no built-in Unicode normalization.
    @F.pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    unaccented = F.regexp_replace(decompose(F.lower(name)), r"\p{Mn}", "")
    return F.trim(F.regexp_replace(unaccented, r"[ \t\n\r]+", " "))


def tokenize_name(name: Column) -> Column:
    """Split a name into lowercase tokens, in order, dropping titles, initials and punctuation."""
    tokens = F.split(F.lower(name), r"[^\p{L}\p{M}\p{N}']+")
    return F.filter(
        tokens, lambda token: ~token.rlike(rf"\A([a-z]?|{'|'.join(TITLES)})\z")
    )


def trigrams(text: Column) -> Column:
    """Return the distinct code point trigrams in a string."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_TRIGRAM_PATTERN), 1))


def character_bitmask(text: Column) -> Column:
    """Build a 64-bit mask of the characters in a string. One edit flips at most two bits."""
    one = F.lit(1).cast("bigint")
    return F.aggregate(
        F.split(text, ""),
        one - 1,
        lambda mask, char: mask.bitwiseOR(
            F.call_function("shiftleft", one, F.ascii(char))
        ),
    )


def edit_distance(left: Column, right: Column, threshold: int) -> Column:
    """Return the Levenshtein distance in code points, capped at `threshold + 1`."""
    return F.pmod(F.levenshtein(left, right, threshold), F.lit(threshold + 2))


def swap_day_and_month(date: Column) -> Column:
    """Return the date with day and month swapped, or null if the result is invalid."""
    return F.when(
        F.day(date) <= 12, F.make_date(F.year(date), F.day(date), F.month(date))
    )
