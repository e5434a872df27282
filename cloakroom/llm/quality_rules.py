"""Quality rules that compare each document with a baseline profile for its language.

Each document has two histograms: character classes and the language's most common words. Excessive
capitalization, markup, keyword lists and repeated words all shift one of them away from the
baseline, as measured by Jensen-Shannon distance. Only built-in functions are used, and evaluation
does not shuffle document text.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.llm.support.frames import (
    select_with_original_row,
    with_non_inlined_columns,
    restored,
    stored,
)
from cloakroom.llm.support.words import WORD_PATTERN, extract_words
from cloakroom.operators.skew import lookup_join

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROFILE_DOCUMENTS = 20

# Uppercase letters, digits, prose punctuation and all other symbols. Two implicit classes cover the
# remaining characters: whitespace, and lowercase or uncased letters.
_PROSE_MARKS = r""".,;:!?'"()\p{Pd}\p{Pi}\p{Pf}¿¡、。，"""
_CHARACTER_CLASSES = (
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    f"[{_PROSE_MARKS}]",
    rf"[^\p{{L}}\p{{M}}\p{{N}}\x20\x09-\x0D{_PROSE_MARKS}]",
)
_N_CLASSES = len(_CHARACTER_CLASSES) + 2

# A language's most common words are short, so longer words are not considered.
_N_COMMON_WORDS = 16
_MAX_COMMON_WORD_LENGTH = 4

_HISTOGRAM_COLUMNS = (
    "lang",
    "n_characters",
    "n_words",
    "character_counts",
    "word_counts",
)
_COUNT_COLUMNS = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT_COLUMNS = (
    "n_words",
    *_COUNT_COLUMNS,
    "base_failed",
    "kept",
    "character_distance",
    "word_distance",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum distances for long documents, and the minimum lengths needed to compute them.

    Thresholds are relaxed for shorter documents to account for sampling noise.
    """

    character_distance: float = 0.2
    word_distance: float = 0.25
    min_characters: int = 200
    min_words: int = 80


@dataclass(frozen=True)
class LanguageProfiles:
    """Baseline distributions per `lang`, plus the corpus-wide baseline character distribution."""

    by_language: DataFrame
    overall_characters: list[float] | None


def fit_language_profiles(
    documents: DataFrame, min_documents: int = MIN_PROFILE_DOCUMENTS
) -> LanguageProfiles:
    """Fit a baseline profile from `lang` and `text` for each language with enough documents.

    Each baseline frequency is the median over distinct histograms, making it robust to outliers
    and large duplicate groups. Texts with fewer than 50 words are excluded from the median.
    """
    texts = documents.select("lang", "text")
    common_words = stored(_find_common_words(texts))
    histograms = _with_histograms(lookup_join(texts, common_words, ["lang"]))
    return _build_profiles(histograms, common_words, min_documents)


def evaluate_documents(
    documents: DataFrame,
    profiles: LanguageProfiles,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add count metrics, character and word distances, and the `kept` flag to each document.

    `base_failed` is true if the text has fewer than 50 words or over half of its words are in
    repeated trigrams. A document is kept unless `base_failed` is true or either distance exceeds
    its threshold. A distance is null, and passes, if the text is too short or no baseline exists.
    If `lang` is null or has no profile, only the character distribution is checked, against the
    corpus-wide baseline.

    Null texts are treated as empty and fail. Long texts are not truncated, and values exactly at a
    threshold pass. Rows are evaluated independently, including duplicates. Other columns are
    preserved unless an output column has the same name. Empty input returns an empty result.
    """
    df = lookup_join(
        select_with_original_row(documents, "lang", "text"),
        profiles.by_language,
        ["lang"],
    )
    return _apply_quality_rules(_with_counts(df), profiles, thresholds)


def evaluate_corpus(
    documents: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the `evaluate_documents` result for profiles fitted on this corpus, without `text`.

    Counts are computed once and materialized, then reused for both fitting and evaluation.
    """
    common_words = stored(_find_common_words(documents.select("lang", "text")))
    df = documents.select(
        F.struct("*").dropFields("text").alias("carried"), "lang", "text"
    )
    counts_df = _with_counts(lookup_join(df, common_words, ["lang"]))
    counts_df = stored(
        counts_df.select("carried", *_HISTOGRAM_COLUMNS, *_COUNT_COLUMNS)
    )
    profiles = _build_profiles(counts_df, common_words, MIN_PROFILE_DOCUMENTS)
    return _apply_quality_rules(
        lookup_join(counts_df, profiles.by_language, ["lang"]), profiles, thresholds
    )


def drop_low_quality(
    documents: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the input rows that pass `evaluate_documents` with profiles fitted on this corpus."""
    df = select_with_original_row(documents, "lang", "text")
    return restored(
        evaluate_documents(df, fit_language_profiles(documents), thresholds).where(
            "kept"
        )
    )


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the distance in [0, 1] between unnormalized histograms, or null if either is null."""
    totals = F.array(F.struct(_sum(first).alias("first"), _sum(second).alias("second")))

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    def divergence(total: Column) -> Column:
        def bin_divergence(a: Column, b: Column) -> Column:
            p = F.try_divide(a, total["first"])
            q = F.try_divide(b, total["second"])
            return (kl_term(p, q) + kl_term(q, p)) / 2

        return _sum(F.zip_with(first, second, bin_divergence))

    return F.sqrt(F.abs(F.transform(totals, divergence)[0]))


def _build_profiles(
    df: DataFrame, common_words: DataFrame, min_documents: int
) -> LanguageProfiles:
    histograms = (
        df.where(F.col("n_words") >= MIN_WORDS).select(*_HISTOGRAM_COLUMNS).distinct()
    )
    character_baseline = _median_shares("character_counts", "n_characters", _N_CLASSES)
    baselines = stored(
        histograms.rollup("lang")
        .agg(
            F.count("*").alias("n_documents"),
            (F.grouping("lang") == 1).alias("is_overall"),
            character_baseline.alias("usual_characters"),
            _median_shares("word_counts", "n_words", _N_COMMON_WORDS + 1).alias(
                "usual_words"
            ),
        )
        .where(F.col("n_documents") >= min_documents)
    )
    corpus_baseline = baselines.where("is_overall").first()
    by_language = baselines.join(common_words, "lang").drop("is_overall", "n_documents")
    return LanguageProfiles(
        stored(by_language), corpus_baseline and corpus_baseline.usual_characters
    )


def _apply_quality_rules(
    df: DataFrame, profiles: LanguageProfiles, thresholds: QualityThresholds
) -> DataFrame:
    """Evaluate rows that have counts and baselines, returning the original and result columns."""
    corpus_baseline = F.lit(profiles.overall_characters).cast("array<double>")
    n_characters = F.col("n_characters")
    n_words = F.col("n_words")
    character_distance = jensen_shannon_distance(
        F.col("character_counts"), F.coalesce("usual_characters", corpus_baseline)
    )
    word_distance = jensen_shannon_distance(F.col("word_counts"), F.col("usual_words"))
    df = df.withColumns(
        {
            "character_distance": F.when(
                n_characters >= thresholds.min_characters, character_distance
            ),
            "word_distance": F.when(n_words >= thresholds.min_words, word_distance),
        }
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    is_outlier = _exceeds_threshold(
        "character_distance", thresholds.character_distance, _N_CLASSES, n_characters
    ) | _exceeds_threshold(
        "word_distance", thresholds.word_distance, _N_COMMON_WORDS + 1, n_words
    )
    flagged_df = df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~is_outlier}
    )
    return restored(flagged_df, *_RESULT_COLUMNS)


def _exceeds_threshold(
    distance_col: str, threshold: float, n_bins: int, sample_size: Column
) -> Column:
    """Check if a distance exceeds the threshold, allowing twice the mean sampling divergence."""
    noise = F.try_divide(F.lit((n_bins - 1) / (8 * math.log(2))), sample_size)
    return F.coalesce(
        F.col(distance_col) > F.sqrt(threshold**2 + 2 * noise), F.lit(False)
    )


def _find_common_words(texts: DataFrame) -> DataFrame:
    """Return the short words with the highest document frequency in each language."""
    distinct_words = F.explode(
        F.array_distinct(_short_words(extract_words(F.col("text"))))
    )
    doc_frequencies = (
        texts.dropna()
        .select("lang", distinct_words.alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    return (
        doc_frequencies.withColumn("rank", rank)
        .where(F.col("rank") <= _N_COMMON_WORDS)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list("word")).alias("common_words"))
    )


def _short_words(words: Column) -> Column:
    short_words = F.filter(
        words, lambda word: F.length(word) <= _MAX_COMMON_WORD_LENGTH
    )
    return F.transform(short_words, lambda word: F.lower(word))


def _with_counts(df: DataFrame) -> DataFrame:
    """Add the histograms and the count metrics for the base rules."""

    def count_newly_covered_words(start: Column, index: Column) -> Column:
        return F.least(F.lit(3), start - F.get("starts", index - 1))

    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    return with_non_inlined_columns(
        _with_repeated_windows(_with_histograms(df)).withColumn("lines", lines),
        n_repeat_words=_sum(F.transform("starts", count_newly_covered_words)).cast(
            "long"
        ),
        n_symbols=_count_characters("[#*$%&|<>]", F.col("unusual")).cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
    )


def _with_histograms(df: DataFrame) -> DataFrame:
    """Add `words`, length metrics, `character_counts` and `word_counts` (bin 0: uncommon words)."""
    df = with_non_inlined_columns(
        df.withColumn("text", F.coalesce("text", F.lit(""))),
        words=extract_words(F.col("text")),
        n_characters=F.length("text"),
        # Strip most of the text in one pass so the per-class regexes have little left to scan.
        unusual=F.regexp_replace("text", "[a-z ]+", ""),
    )
    df = with_non_inlined_columns(
        df,
        n_words=F.size("words").cast("long"),
        word_chars=F.length(F.concat_ws("", "words")).cast("long"),
        short_words=_short_words(F.col("words")),
        classed=F.array(
            *[
                _count_characters(pattern, F.col("unusual"))
                for pattern in _CHARACTER_CLASSES
            ]
        ),
    )
    common_word_counts = F.transform(
        "common_words",
        lambda word: F.size("short_words")
        - F.size(F.array_remove("short_words", word)),
    )
    n_whitespace = F.col("n_characters") - F.col("word_chars")
    n_lowercase = F.col("word_chars") - _sum(F.col("classed"))
    return with_non_inlined_columns(
        df.withColumn("common", common_word_counts),
        character_counts=F.concat("classed", F.array(n_whitespace, n_lowercase)),
        word_counts=F.concat(
            F.array(F.col("n_words") - _sum(F.col("common"))), "common"
        ),
    )


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add `starts`, the sorted start indices of word trigrams that are repeated in the text.

    Sorting integers is much faster than sorting strings, so trigrams are first sorted by hash, with
    the start index in the low bits. Only those with matching hashes are then compared as strings.
    """
    words = F.col("words")

    def encode_trigram(word: Column, start: Column) -> Column:
        trigram_hash = F.hash(word, words[start + 1], words[start + 2])
        return F.shiftleft(trigram_hash.cast("long"), 32) + start

    def decode_trigram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**31 - 1).cast("int")
        trigram_text = F.concat_ws(
            " ", words[start], words[start + 1], words[start + 2]
        )
        return F.struct(trigram_text.alias("spelling"), start.alias("start"))

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    df = with_non_inlined_columns(df, hashed=F.transform(first_words, encode_trigram))
    df = df.withColumn("hashed", F.sort_array("hashed"))
    candidates = _filter_adjacent_duplicates(
        F.col("hashed"), lambda packed_key: F.shiftright(packed_key, 32)
    )
    df = df.withColumn("windows", F.sort_array(F.transform(candidates, decode_trigram)))
    duplicates = _filter_adjacent_duplicates(
        F.col("windows"), lambda trigram: trigram["spelling"]
    )
    return df.withColumn("starts", F.sort_array(duplicates["start"]))


def _filter_adjacent_duplicates(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    def has_adjacent_duplicate(value: Column, index: Column) -> Column:
        prev_key, next_key = (key(F.get(values, index + offset)) for offset in (-1, 1))
        return (key(value) == prev_key) | (key(value) == next_key)

    return F.filter(values, has_adjacent_duplicate)


def _median_shares(counts_col: str, total_col: str, n_bins: int) -> Column:
    """Return each bin's median fraction. Rounding to 10,001 values bounds exact-median memory."""
    scaled_fractions = [
        F.rint(10_000 * F.get(counts_col, index) / F.col(total_col))
        for index in range(n_bins)
    ]
    return F.array_compact(
        F.array(*[F.median(fraction) / 10_000 for fraction in scaled_fractions])
    )


def _count_characters(character_class: str, text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
