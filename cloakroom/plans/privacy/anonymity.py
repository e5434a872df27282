"""Re-identification risk and k-anonymous generalization for birth date and colour releases."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloakroom.operators.skew import lookup_join
from cloakroom.runtime.sizes import materialize_for_size_estimate
from cloakroom.runtime.workspace import materialize, create_temp_folder
from cloakroom.sources.inputs import read_table
from cloakroom.sources.tables import write_table

# k-anonymity threshold: each released combination of values must cover at least this many patients.
MIN_CLASS_SIZE = 5


def _read_patients_with_dob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the public records of registered patients, joined to their earliest birth date."""
    registry = read_table(spark, data_dir, "identity_registry")
    birth_dates = registry.groupBy("uuid").agg(F.min("dob").alias("dob"))
    return read_table(spark, data_dir, "public_records").join(birth_dates, "uuid")


def _decade(year: Column) -> Column:
    return year - F.pmod(year, F.lit(10))


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients in singleton or small equivalence classes at five birth date granularities.

    An equivalence class holds the patients who share a colour and birth date at that granularity.
    A patient in a singleton class could be re-identified from a release.
    """
    year = F.year("dob")
    levels = {
        "day": F.unix_date("dob"),
        "month": year * 12 + F.month("dob"),
        "year": year,
        "decade": _decade(year),
        "none": F.lit(0),
    }
    class_sizes = (
        _read_patients_with_dob(spark, data_dir)
        .select(
            "favorite_color",
            F.posexplode(F.array(*levels.values())).alias("level", "born"),
        )
        .groupBy("level", "born", "favorite_color")
        .count()
    )

    def summarize_level(level: int, name: str) -> Column:
        size = F.when(F.col("level") == level, F.col("count"))
        return F.struct(
            F.lit(name).alias("dob_detail"),
            F.zeroifnull(F.sum(size)).alias("n_patients"),
            F.count(size).alias("n_classes"),
            F.count_if(size == 1).alias("n_alone"),
            F.zeroifnull(F.sum(F.when(size < MIN_CLASS_SIZE, size))).alias("n_below_5"),
            F.min(size).alias("smallest_class"),
        )

    # A global aggregation yields a row for every level, even if there are no patients.
    summaries = F.array(
        *[summarize_level(level, name) for level, name in enumerate(levels)]
    )
    return class_sizes.agg(summaries.alias("levels")).select(F.inline("levels"))


def generalize(patients: DataFrame, min_class_size: int = MIN_CLASS_SIZE) -> DataFrame:
    """Generalize each patient to the finest level shared by enough of the remaining patients.

    The levels are birth `year` with colour, `decade` with colour, `color` alone, and `suppressed`.
    They are chosen from the counts per year and colour, so a colour has at most one row per year.
    """
    cell = F.struct(F.year("dob").alias("year"), "favorite_color")
    patient_cells = materialize(patients.select("uuid", cell.alias("cell")))
    year = F.col("cell.year")
    color = F.col("cell.favorite_color")
    detail = F.col("detail")
    cells = patient_cells.groupBy("cell").count()
    cells = cells.withColumn("detail", F.when(F.col("count") >= min_class_size, "year"))
    for level, keys in [("decade", [color, _decade(year)]), ("color", [color])]:
        n_remaining = F.sum(F.when(detail.isNull(), F.col("count"))).over(
            Window.partitionBy(*keys)
        )
        fallback_level = F.when(n_remaining >= min_class_size, level)
        cells = cells.withColumn("detail", F.coalesce(detail, fallback_level))

    def year_bound(year_offset: int) -> Column:
        return F.when(detail == "year", year).when(
            detail == "decade", _decade(year) + year_offset
        )

    return lookup_join(
        patient_cells, materialize_for_size_estimate(cells), ["cell"]
    ).select(
        "uuid",
        F.coalesce(detail, F.lit("suppressed")).alias("detail"),
        year_bound(0).alias("year_from"),
        year_bound(9).alias("year_to"),
        F.when(detail.isNotNull(), color).alias("favorite_color"),
    )


def generalized_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write colours and birth years, generalized to at least five patients per combination."""
    release = generalize(_read_patients_with_dob(spark, data_dir))
    return write_table(release, output_dir or create_temp_folder(spark, "release"))
