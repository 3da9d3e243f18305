"""Entity resolution and dependency-based load ordering for organisations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.text import strip
from rowferry.operators.graphs import connected_components, find_roots
from rowferry.operators.joins import grid_join, lookup_join
from rowferry.operators.similarity import find_similar_pairs
from rowferry.sources.crm import CrmSource
from rowferry.storage import checkpoint

_PHONE_DIGITS = 10


def management_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each client to the load wave after its management company's, and flag cycles."""
    edges = (
        CrmSource(spark, data_dir)
        .table("crm_client")
        .select("client_id", "management_company_id")
    )
    hierarchy = find_roots(edges.toDF("node", "parent"))
    return hierarchy.select(
        F.col("node").alias("client_id"),
        F.col("state").alias("chain_state"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int").alias("wave"),
    )


def duplicate_lead_clusters(
    spark: SparkSession, data_dir: str, max_holders: int = 20
) -> DataFrame:
    """Cluster leads that are transitively connected by shared emails or phone numbers.

    Values shared by more than ``max_holders`` leads are treated as placeholders and ignored.
    """
    crm = CrmSource(spark, data_dir)
    leads = crm.table("lead_client").filter(~crm.is_missing("crm_client_id"))
    leads = leads.withColumnRenamed("crm_client_id", "node")
    email = F.lower(strip(F.col("email")))
    phone_digits = F.regexp_replace("phone_number", "[^0-9]+", "")
    match_keys = F.array(
        F.when(email.contains("@"), email),
        F.when(
            F.length(phone_digits) >= _PHONE_DIGITS,
            F.right(phone_digits, F.lit(_PHONE_DIGITS)),
        ),
    )
    tokens = checkpoint(
        leads.select("node", F.explode(match_keys).alias("token")).dropna().distinct()
    )
    shared_tokens = (
        tokens.groupBy("token")
        .agg(F.min("node").alias("first_holder"), F.count("*").alias("n_holders"))
        .filter(F.col("n_holders").between(2, max_holders))
    )
    edges = lookup_join(tokens, shared_tokens, ["token"], ["node"], "inner").select(
        "node", "first_holder"
    )

    non_root_nodes = connected_components(edges)
    component_sizes = non_root_nodes.groupBy("component").agg(
        (F.count("*") + 1).alias("size")
    )
    clustered = lookup_join(
        non_root_nodes, component_sizes, ["component"], ["node"]
    ).unionByName(component_sizes.withColumn("node", F.col("component")))
    return (
        leads.select("node")
        .distinct()
        .join(clustered, "node", "left")
        .select(
            F.col("node").alias("crm_client_id"),
            F.coalesce("component", "node").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def match_leads_to_clients(
    spark: SparkSession, data_dir: str, max_distance: int = 2, min_length: int = 8
) -> DataFrame:
    """Fuzzy-match leads to existing clients by name, within an edit distance of ``max_distance``.

    Names are normalised to lowercase alphanumerics, then skipped if shorter than ``min_length``.
    """
    crm = CrmSource(spark, data_dir)

    def normalize_name(col_name: str) -> Column:
        return F.regexp_replace(F.lower(col_name), "[^a-z0-9]+", "").alias("text")

    meets_min_length = F.length("text") >= min_length
    leads = crm.leads("company_name").select(
        "crm_client_id", normalize_name("company_name")
    )
    leads = checkpoint(leads.filter(meets_min_length))
    clients = crm.table("crm_client").select("client_id", normalize_name("client_name"))
    clients = checkpoint(clients.filter(meets_min_length))

    pairs = find_similar_pairs(leads, clients, max_distance).withColumnRenamed(
        "left_text", "text"
    )
    matched_leads = lookup_join(leads, pairs, ["text"], ["crm_client_id"], "inner")
    leads_by_client_name = matched_leads.select(
        "crm_client_id", "distance", F.col("right_text").alias("text")
    )
    matches = grid_join(checkpoint(leads_by_client_name), clients, "text")
    return matches.select("crm_client_id", "client_id", "distance")
