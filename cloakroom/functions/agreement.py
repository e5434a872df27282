"""Symmetric similarity measures for comparing two identities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cloakroom.functions.names import edit_distance, swap_day_and_month

# Token lists beyond this edit distance are all treated as different.
_MAX_EDITS = 6


def word_edits(left: Column, right: Column) -> Column:
    """Return the minimum edit distance between two token lists, in original or sorted order."""

    def joined_distance(a: Column, b: Column) -> Column:
        return edit_distance(F.array_join(a, " "), F.array_join(b, " "), _MAX_EDITS)

    return F.least(
        joined_distance(left, right),
        joined_distance(F.sort_array(left), F.sort_array(right)),
    )


def unshared_words(left: Column, right: Column) -> Column:
    """Count the tokens in the smaller set that the other lacks. 0 means it is a subset."""
    return F.least(
        F.size(F.array_except(left, right)), F.size(F.array_except(right, left))
    )


def remove_shared_words(left: Column, right: Column) -> tuple[Column, Column]:
    """Remove the tokens common to both lists and return each remainder as a string."""
    return (
        F.array_join(F.array_except(left, right), " "),
        F.array_join(F.array_except(right, left), " "),
    )


def date_blocking_key(date: Column) -> Column:
    """Return a numeric blocking key that ignores day/month transposition and the century."""
    smaller = F.least(F.day(date), F.month(date))
    larger = F.greatest(F.day(date), F.month(date))
    return F.year(date) % 100 * 10_000 + smaller * 100 + larger


def classify_date_match(left: Column, right: Column) -> Column:
    """Classify a date pair as `same`, `swapped`, `century` or `different`.

    `swapped` means day and month are transposed; `century` means off by whole centuries.
    """
    return (
        F.when(left == right, "same")
        .when(swap_day_and_month(left) == right, "swapped")
        .when(date_blocking_key(left) == date_blocking_key(right), "century")
        .otherwise("different")
    )


def name_agreement(left: Column, right: Column) -> Column:
    """Classify two tokenized names as `same`, `one_edit`, `two_edits`, `contained` or `different`."""
    edit_label = F.get(
        F.lit(["same", "one_edit", "two_edits"]), word_edits(left, right)
    )
    are_full_names = F.least(F.size(left), F.size(right)) > 1
    is_contained = are_full_names & (unshared_words(left, right) == 0)
    return F.coalesce(
        edit_label, F.when(is_contained, "contained").otherwise("different")
    )
