"""Synthetic patient records for load testing the ingest pipeline."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.draws import hash_randint

_CONSONANTS = "bdfghjklmnprstvwyz"
_VOWELS = "aeiou"
_MAX_AGE = 90

# Capped because the colours are sent to every task as a single array.
_MAX_COLORS = 100_000


def generate_synthetic_patients(
    colors_df: DataFrame, num_records: int, today: date, seed: int = 42
) -> DataFrame:
    """Generate records numbered from 0, each with a name, an age of 0 to 90 and a sampled `color`.

    Values are derived deterministically from the seed and the record number. With 90^7 possible
    names, duplicate identities are rare even among a trillion records.
    """
    num_colors = colors_df.count()
    if num_records and not 0 < num_colors <= _MAX_COLORS:
        raise ValueError(f"give 1 to {_MAX_COLORS} colours, not {num_colors}")
    record_no = F.col("record_no")

    def random_int(upper_bound: int | Column, salt: str) -> Column:
        return hash_randint(upper_bound, record_no, seed, salt).cast("int")

    def random_name(salt: str, num_syllables: int) -> Column:
        alphabets = [_CONSONANTS.upper(), _VOWELS] + [_CONSONANTS, _VOWELS] * (
            num_syllables - 1
        )
        letters = [
            F.substring(
                F.lit(alphabet), random_int(len(alphabet), f"{salt} {position}") + 1, 1
            )
            for position, alphabet in enumerate(alphabets)
        ]
        return F.concat(*letters)

    age_range_days = F.datediff(
        F.lit(today), F.add_months(F.lit(today), -12 * (_MAX_AGE + 1))
    )
    color_array = colors_df.agg(F.sort_array(F.collect_list("color"))).scalar()
    return (
        colors_df.sparkSession.range(num_records)
        .toDF("record_no")
        .select(
            record_no,
            F.concat_ws(
                " ", random_name("given name", 3), random_name("family name", 4)
            ).alias("name"),
            F.date_sub(F.lit(today), random_int(age_range_days, "age")).alias("dob"),
            F.get(color_array, random_int(num_colors, "colour")).alias(
                "favorite_color"
            ),
        )
    )
