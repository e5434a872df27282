"""Resolve transitively linked identities and IDs into persons using connected components."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.ids import decode_identity, encode_identity
from cloakroom.operators.components import connected_components
from cloakroom.operators.latest import current_colors, latest_per_key
from cloakroom.operators.skew import lookup_join
from cloakroom.runtime.sizes import materialize_for_size_estimate
from cloakroom.runtime.workspace import materialize, side_by_side
from cloakroom.schemas import IDENTITY_COLUMNS, RECORD_ORDER
from cloakroom.sources.inputs import read_table
from cloakroom.sources.stores import Stores, open_working_stores
from cloakroom.sources.tables import write_table

# Distinguishes ID nodes from identity nodes, which start with a date.
_ID_PREFIX = "id:"


def _side(side: str) -> Column:
    return encode_identity(F.col(f"name_{side}"), F.col(f"dob_{side}")).alias(side)


def cluster_identities(pairs: DataFrame) -> DataFrame:
    """Cluster the identities in reviewed pairs, using confirmed matches as edges.

    Each identity is returned with its cluster's smallest identity, size and conflict count. A
    conflict is a pair within the cluster that was labelled as a non-match.
    """
    encoded_pairs = pairs.select(_side("a"), _side("b"), "same_person")
    # Without a confirmed match, each side gets only a self-loop, so it is still assigned a cluster.
    neighbor = F.when(F.col("same_person"), F.col("b")).otherwise(F.col("a"))
    components = connected_components(
        encoded_pairs.select(F.stack(F.lit(2), "a", neighbor, "b", "b"))
    )

    non_matches = encoded_pairs.where(~F.col("same_person")).groupBy("a", "b").count()
    for side in "ab":
        side_components = components.toDF(side, f"component_{side}")
        non_matches = lookup_join(
            non_matches, side_components, [side], costly_rows=True
        )
    conflicts = non_matches.where(F.col("component_a") == F.col("component_b")).select(
        F.col("component_a").alias("component"), "count"
    )
    identity = F.struct(*decode_identity(F.col("node")))
    members = components.select("component", identity.alias("identity"))
    clusters = materialize(
        members.unionByName(conflicts, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("identity").alias("root"),
            F.count("identity").alias("cluster_size"),
            F.zeroifnull(F.sum("count")).alias("n_conflicts"),
        )
    )
    return lookup_join(members, clusters, ["component"]).select(
        "identity.*",
        F.col("root.name").alias("root_name"),
        F.col("root.dob").alias("root_dob"),
        "cluster_size",
        "n_conflicts",
    )


def cluster_reviewed_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster manually reviewed identities into persons, and report conflicting labels."""
    return cluster_identities(read_table(spark, data_dir, "reviewed_pairs"))


def resolve_survivor_ids(
    registry: DataFrame, master: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Map each `uuid` to its person's smallest ID (`survivor_uuid`) and ID count (`n_ids`)."""
    id_edges = registry.unionByName(master.select(*registry.columns)).select(
        encode_identity(F.col("name"), F.col("dob")),
        F.concat(F.lit(_ID_PREFIX), "uuid"),
    )
    match_edges = pairs.where("same_person").select(_side("a"), _side("b"))
    ids = (
        connected_components(id_edges.union(match_edges))
        .where(F.col("node").startswith(_ID_PREFIX))
        .select("component", F.substr("node", F.lit(len(_ID_PREFIX) + 1)).alias("uuid"))
    )
    duplicate_groups = materialize_for_size_estimate(
        ids.groupBy("component")
        .agg(F.min("uuid").alias("survivor_uuid"), F.count("*").alias("n_ids"))
        .where(F.col("n_ids") > 1)
    )
    return lookup_join(ids, duplicate_groups, ["component"]).select(
        "uuid",
        F.coalesce("survivor_uuid", "uuid").alias("survivor_uuid"),
        F.coalesce("n_ids", F.lit(1)).alias("n_ids"),
    )


def merge_ids(
    registry: DataFrame, master: DataFrame, pairs: DataFrame, target: Stores
) -> DataFrame:
    """Write the survivor ID mapping, then rewrite the registry and public store with those IDs.

    Audit records keep their original IDs and can be joined through the returned mapping.
    """
    survivors = resolve_survivor_ids(registry, master, pairs)
    mapping = write_table(survivors, f"{target.private_dir}/merged_ids")
    retired_ids = materialize_for_size_estimate(
        mapping.where(F.col("uuid") != F.col("survivor_uuid")).drop("n_ids")
    )

    def remap_ids(df: DataFrame) -> DataFrame:
        return lookup_join(df, retired_ids, ["uuid"], costly_rows=True).withColumn(
            "uuid", F.coalesce("survivor_uuid", "uuid")
        )

    latest = latest_per_key(
        master.select("uuid", *RECORD_ORDER, "favorite_color"), ["uuid"]
    )
    side_by_side(
        registry.sparkSession,
        lambda: target.registry.replace(
            remap_ids(registry.select(*IDENTITY_COLUMNS, "uuid"))
        ),
        lambda: target.public.replace(current_colors(remap_ids(latest))),
    )
    return mapping


def merge_duplicate_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each person's duplicate IDs, and return every ID with its survivor ID and colour.

    IDs are merged if they share an identity in the registry or the audit store, or if their
    identities are linked by confirmed matches. The smallest ID is kept as the survivor.
    """
    stores = open_working_stores(spark, data_dir, output_dir=output_dir)
    mapping = merge_ids(
        read_table(spark, data_dir, "identity_registry"),
        read_table(spark, data_dir, "master_records"),
        read_table(spark, data_dir, "reviewed_pairs"),
        stores,
    )
    colors = stores.public.read().withColumnRenamed("uuid", "survivor_uuid")
    mapping_with_colors = lookup_join(mapping, colors, ["survivor_uuid"])
    return mapping_with_colors.select(*mapping.columns, "favorite_color")
