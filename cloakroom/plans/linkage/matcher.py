"""Train a classifier on manually labelled pairs to predict whether two identities match."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.agreement import (
    classify_date_match,
    remove_shared_words,
    unshared_words,
    word_edits,
)
from cloakroom.functions.names import edit_distance, tokenize_name
from cloakroom.runtime.sizes import core_count, repartition_if_small
from cloakroom.runtime.workspace import cached, materialize, create_temp_folder
from cloakroom.sources.inputs import read_table

# Declare both classes, even if the training labels contain only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def with_match_features(pairs: DataFrame) -> DataFrame:
    """Add `evidence`, an array of symmetric features comparing the two names and birth dates."""
    tokenized = pairs.withColumns(
        {
            "words_a": tokenize_name(F.col("name_a")),
            "words_b": tokenize_name(F.col("name_b")),
        }
    )
    tokens = (F.col("words_a"), F.col("words_b"))
    dobs = (F.col("dob_a"), F.col("dob_b"))
    unshared_a, unshared_b = remove_shared_words(*tokens)

    def sort_characters(text: Column) -> Column:
        return F.sort_array(F.split(text, ""))

    features = {
        "edits": edit_distance(F.lower("name_a"), F.lower("name_b"), 8),
        "word_edits": word_edits(*tokens),
        "shared_words": F.size(F.array_intersect(*tokens)),
        "unshared_words": unshared_words(*tokens),
        "is_shortened": unshared_a.startswith(unshared_b)
        | unshared_b.startswith(unshared_a),
        "is_transposed": sort_characters(unshared_a) == sort_characters(unshared_b),
        "ends_alike": F.right(unshared_a, F.lit(2)) == F.right(unshared_b, F.lit(2)),
        "is_date_slip": classify_date_match(*dobs) != "different",
        "log_days_apart": F.log1p(F.abs(F.datediff(*dobs))),
        "shared_date_parts": sum(
            (part(dobs[0]) == part(dobs[1])).cast("int")
            for part in (F.year, F.month, F.day)
        ),
    }
    feature_columns = [feature.cast("double") for feature in features.values()]
    return tokenized.select(*pairs.columns, F.array(*feature_columns).alias("evidence"))


def train_matcher(labelled_pairs: DataFrame, model_path: str) -> None:
    """Train a random forest to predict `same_person` from `evidence`, and save the model.

    Each leaf must contain several pairs, which limits overfitting to mislabelled ones.
    """
    # Bootstrap sampling depends on row position, so put the pairs in a deterministic order.
    n_partitions = core_count(labelled_pairs.sparkSession)
    ordered = labelled_pairs.repartition(n_partitions, "pair_id").sortWithinPartitions(
        "pair_id"
    )
    examples = ordered.select(
        array_to_vector(F.col("evidence")).alias("features"),
        F.col("same_person")
        .cast("double")
        .alias("label", metadata=_BINARY_LABEL_METADATA),
    )
    classifier = RandomForestClassifier(
        numTrees=15,
        maxDepth=6,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.6",
        seed=42,
    )
    with cached(examples):
        classifier.fit(examples).save(model_path)


def score_pairs(model_path: str, pairs: DataFrame) -> DataFrame:
    """Add `score`, the match probability that the saved model predicts from `evidence`."""
    model = RandomForestClassificationModel.load(model_path)
    scored = model.transform(
        pairs.withColumn("features", array_to_vector(F.col("evidence")))
    )
    return scored.select(
        *pairs.columns, vector_to_array(F.col("probability"))[1].alias("score")
    )


def learn_identity_matcher(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on labelled pairs, holding out a test set, and score all pairs, labelled or not.

    The train/test split is by birth date, which keeps a person's name variants in the same split.
    If the training set is empty, every score is 0.5.
    """
    split = (
        F.when(F.col("same_person").isNull(), "unlabelled")
        .when(F.day(F.least("dob_a", "dob_b")) % 5 == 0, "test")
        .otherwise("train")
    )
    pairs = repartition_if_small(read_table(spark, data_dir, "reviewed_pairs"))
    pairs = materialize(
        with_match_features(pairs).select(
            "pair_id", split.alias("pair_role"), "evidence", "same_person"
        )
    )
    training_pairs = pairs.where(F.col("pair_role") == "train")
    if training_pairs.isEmpty():
        scored = pairs.withColumn("score", F.lit(0.5))
    else:
        model_path = f"{output_dir or create_temp_folder(spark, 'matcher')}/model"
        train_matcher(training_pairs, model_path)
        scored = score_pairs(model_path, pairs)
    predicted = F.col("score") >= 0.5
    return scored.select("pair_id", "pair_role", "score", predicted.alias("predicted"))
