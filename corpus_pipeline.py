"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve their input columns, including extra columns of any name. Texts are never truncated, and
empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.llm.domains import fit_domain_classifier
from cloakroom.llm.jaccard_join import drop_near_duplicates
from cloakroom.llm.mixing import mix_documents
from cloakroom.llm.packing import pack_documents
from cloakroom.llm.quality_rules import drop_low_quality
from cloakroom.llm.queries import LANGUAGE_WEIGHTS, explode_pieces
from cloakroom.llm.substring_dedup import remove_repeated_passages
from cloakroom.llm.support.frames import (
    repartition_documents,
    read_corpus_table,
    restored,
    materialize_step,
)
from cloakroom.llm.support.words import WORD_PATTERN

# Mixing never upsamples, so it meets the target weights by keeping only this fraction of tokens.
MIX_FRACTION = 0.8


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or atypical for their language.

    Null and empty texts count as short. If `lang` is null, characters are compared against the
    whole corpus. Nulls in other columns are ignored. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(repartition_documents(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each near-duplicate cluster (Jaccard threshold 0.8).

    Null IDs sort last, ties go to the text with the lowest SHA-256, and duplicate rows are reduced
    to one. Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(repartition_documents(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and drop documents left empty.

    `n_chars` is recomputed for modified texts. Null and empty texts and rows with a null ID are
    unchanged. Rows that share an ID, including duplicates, are not deduplicated against each other.
    """
    passthrough = F.struct("*").withField("text", F.lit("")).alias("carried")
    cleaned = remove_repeated_passages(
        repartition_documents(docs).select(passthrough, "doc_id", "text", "n_chars")
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    retained_docs = cleaned.where(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    return restored(retained_docs.withColumn("n_chars", n_chars), "text", "n_chars")


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target language weights.

    Rows with a null `lang` are excluded from training but still classified. Null and empty texts
    are sampled at the rate given by the class priors. Duplicate rows are kept or dropped together.
    """
    docs = repartition_documents(docs)
    classifier = fit_domain_classifier(docs, "lang")
    return mix_documents(
        docs, classifier, LANGUAGE_WEIGHTS, size=MIX_FRACTION, max_rate=1.0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of 4096 tokens: one row per piece, with its token `ids`.

    A null or empty text encodes to just the end token, and a long one is split into several pieces.
    Duplicate rows and rows with a null ID are packed like any others. Other columns are ignored.
    """
    return explode_pieces(pack_documents(repartition_documents(docs)))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return docs
