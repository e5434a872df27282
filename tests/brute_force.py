"""Brute-force reference implementations for checking the library's results."""

from functools import cache


@cache
def levenshtein(first, second):
    if not first or not second:
        return len(first) + len(second)
    return min(
        levenshtein(first[1:], second) + 1,
        levenshtein(first, second[1:]) + 1,
        levenshtein(first[1:], second[1:]) + (first[0] != second[0]),
    )


@cache
def _trigrams(text):
    return {text[i : i + 3] for i in range(len(text) - 2)}


def trigram_similarity(first, second):
    left = _trigrams(first.lower())
    right = _trigrams(second.lower())
    return len(left & right) / len(left | right) if left and right else 0.0


def latest_colors(records, ids):
    """Return the latest colour for each ID by applying the records in timestamp order."""
    return {
        ids[record.name, record.dob]: record.favorite_color
        for record in sorted(records)
    }
