"""Entity resolution for candidates who share contact details but pass the exact-match unique email constraint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_replace, trim

from hirestream.functions.constraints import ascii_lower
from hirestream.operators.components import connected_components
from hirestream.operators.joins import lookup_join
from hirestream.plans.scratch import materialize
from hirestream.sources.dataset import read_table


def _normalise_contacts(candidates: DataFrame) -> DataFrame:
    """Return one row per candidate and non-empty normalised email or phone number."""
    normalised_df = candidates.select(
        "id",
        ascii_lower(trim("email")).alias("email"),
        regexp_replace("phone", "[^0-9]+", "").alias("phone"),
    )
    return normalised_df.unpivot("id", None, "kind", "contact").where(
        col("contact") != ""
    )


def _build_contact_edges(candidates: DataFrame) -> DataFrame:
    """Link candidates sharing a contact to the lowest id among them, forming a star rather than all pairs."""
    contacts = _normalise_contacts(candidates)
    contact_groups = contacts.groupBy("kind", "contact").agg(
        F.min("id").alias("hub"), count("*").alias("size")
    )
    shared_contacts = materialize(contact_groups.where(col("size") > 1).drop("size"))
    edges = lookup_join(contacts, shared_contacts, ["kind", "contact"], "inner").where(
        col("id") != col("hub")
    )
    return edges.select("id", "hub").toDF("a", "b")


def cluster_identities(candidates: DataFrame) -> DataFrame:
    """Cluster linked records and return each candidate's cluster id (the lowest member id) and cluster size."""
    components = connected_components(_build_contact_edges(candidates))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    assignments = lookup_join(components, clusters, "component").withColumnRenamed(
        "node", "id"
    )
    return candidates.join(assignments, "id", "left").select(
        col("id").alias("candidate_id"),
        coalesce("least", "id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def candidate_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters of candidates transitively linked by shared emails or phone numbers."""
    return cluster_identities(read_table(spark, data_dir, "candidates"))
