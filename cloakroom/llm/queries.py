"""Queries that run each corpus operator on a data directory's full tables with production settings.

Results contain counts and digests instead of text, so runs are cheap to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.llm.chat_template import extract_loss_texts, parse_turns
from cloakroom.llm.domains import fit_domain_classifier
from cloakroom.llm.embedding_dedup import cluster_embeddings
from cloakroom.llm.jaccard_join import jaccard_join
from cloakroom.llm.katz import fit_katz, score_documents
from cloakroom.llm.mixing import fit_sampling_rates
from cloakroom.llm.packing import ID_BYTES, pack_documents
from cloakroom.llm.quality_classifier import fit_quality_model, score_quality
from cloakroom.llm.quality_rules import evaluate_corpus
from cloakroom.llm.reply_trees import to_reply_chains, format_best_branches
from cloakroom.llm.sharding import shard_documents
from cloakroom.llm.substring_dedup import remove_repeated_passages
from cloakroom.llm.support.frames import read_corpus_table, read_documents
from cloakroom.llm.support.words import extract_words

N_SHARDS = 40

# Target fraction of tokens for each language in the training mix.
LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the location of each piece."""
    return explode_pieces(pack_documents(read_documents(spark, data_dir))).drop("ids")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token `ids` and their CRC-32."""

    def with_token_ids(piece: Column) -> Column:
        start_byte = piece["offset"] * ID_BYTES + 1
        n_bytes = piece["length"] * ID_BYTES
        return piece.withField("ids", F.substring("ids", start_byte, n_bytes))

    pieces = sequences.select(
        "sequence_id", F.inline(F.transform("pieces", with_token_ids))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all documents against the base quality rules and their language profiles."""
    return evaluate_corpus(read_documents(spark, data_dir, "lang")).drop("lang")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, parse them back, and hash the turns and loss text."""
    formatted = format_best_branches(to_reply_chains(conversations))
    loss_texts = extract_loss_texts(F.col("formatted"), F.col("loss_spans"))
    parsed = formatted.withColumns(
        {
            "turns": parse_turns(F.col("formatted")),
            "loss_text": F.concat_ws("", loss_texts),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards balanced by row count. `size` is text bytes plus 16."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shard_documents(read_documents(spark, data_dir), N_SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-document sampling rates so the predicted language mix matches the target weights."""
    documents = read_documents(spark, data_dir, "lang", "source")
    classifier = fit_domain_classifier(documents, "lang")
    return fit_sampling_rates(documents, classifier, LANGUAGE_WEIGHTS).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with boosted trees fitted on labels from a two-thirds training split."""
    documents = read_documents(spark, data_dir)
    is_held_out = _is_held_out(n_folds=3)
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    return score_quality(documents, fit_quality_model(documents, labels)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a Katz bigram model fitted on an 80% training split."""
    documents = read_documents(spark, data_dir)
    is_held_out = _is_held_out(n_folds=5)
    model = fit_katz(documents.where(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.smoothing.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 over five-word shingles."""
    clustered = jaccard_join(read_documents(spark, data_dir)).drop("text")
    return clustered.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document and hash the remaining words."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    return cleaned.withColumn("kept_words", extract_words(F.col("text"))).select(
        "doc_id",
        (F.size("kept_words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept_words"), 256).alias("kept_sha256"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at cosine similarity >= 0.9, keeping the first per connected component."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    return cluster_embeddings(embeddings).drop("embedding")


def _is_held_out(n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` assigns the document to fold 1. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)
