"""Audit reports on how the export rules affect the source data and where they lack coverage."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import constant_array, collect_ordered
from rowferry.functions.matching import (
    first_true_index,
    matches,
    find_matching_rule,
    recode,
)
from rowferry.operators.joins import star_join
from rowferry.plans.exports import (
    address_lookup,
    client_class,
    exclusion_reasons,
    lookup_rows,
    clients_with_property_type,
)
from rowferry.sources.crm import CrmSource


def export_exclusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients excluded by each property export filter, and those exported.

    ``n_first`` counts a client under its first matching reason only, so it sums to the client
    total. ``n_any`` counts it under every matching reason, and ``n_only`` when no other applies.
    """
    crm = CrmSource(spark, data_dir)
    reasons = exclusion_reasons(crm.rules)
    reasons["not_property"] = ~client_class(crm.rules).eqNullSafe("Property")
    flags = (condition.alias(reason) for reason, condition in reasons.items())
    counts_df = (
        clients_with_property_type(crm).groupBy(*flags).agg(F.count("*").alias("n"))
    )
    counts_df = counts_df.withColumn(
        "exported", first_true_index(map(F.col, reasons)).isNull()
    )

    steps = [*reasons, "exported"]
    first_step = first_true_index(map(F.col, steps))
    n_matched_steps = sum(F.col(step).cast("int") for step in steps)

    def count_clients(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    funnel_rows = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(step).alias("reason"),
            count_clients(first_step == step_no).alias("n_first"),
            count_clients(F.col(step)).alias("n_any"),
            count_clients(F.col(step) & (n_matched_steps == 1)).alias("n_only"),
        )
        for step_no, step in enumerate(steps, 1)
    ]
    return counts_df.agg(F.array(*funnel_rows).alias("lines")).select(F.inline("lines"))


def recode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw property type and country with its recoded value and client count."""
    crm = CrmSource(spark, data_dir)
    values_df = _clients_with_country(crm).unpivot(
        [], ["property_type", "country"], "field", "raw_value"
    )
    raw = F.col("raw_value")
    counts_df = values_df.filter(raw.isNotNull()).groupBy("field", "raw_value").count()
    rule = F.when(
        F.col("field") == "country", find_matching_rule(raw, crm.rules.country_map)
    ).otherwise(find_matching_rule(raw, crm.rules.type_map))
    return counts_df.withColumn("rule", rule).select(
        "field",
        "raw_value",
        F.when(F.col("rule").isNull(), raw)
        .otherwise(F.col("rule.to_value"))
        .alias("new_value"),
        "rule.rule_id",
        F.col("count").alias("n_clients"),
    )


def collation_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients whose class, type or country would change under exact string comparison."""
    crm = CrmSource(spark, data_dir)
    rule_sets = {
        "loose": replace(crm.rules, exact=False),
        "exact": replace(crm.rules, exact=True),
    }
    builders = {
        "class": client_class,
        "type": lambda rules: recode(
            F.col("property_type"), rules.type_map, rules.exact
        ),
        "country": lambda rules: recode(
            F.col("country"), rules.country_map, rules.exact
        ),
    }
    comparison_df = _clients_with_country(crm).select(
        "client_id",
        *(
            build_column(rules).alias(f"{name}_{match_mode}")
            for name, build_column in builders.items()
            for match_mode, rules in rule_sets.items()
        ),
    )
    mismatches = (
        ~F.col(f"{name}_loose").eqNullSafe(F.col(f"{name}_exact")) for name in builders
    )
    return comparison_df.filter(F.greatest(*mismatches))


def legacy_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join fan-out per legacy lead source key and the duplicate export rows it causes."""
    crm = CrmSource(spark, data_dir)
    join_key = F.col("lead_source_id")
    key_counts_df = (
        crm.table("crm_client").filter(join_key.isNotNull()).groupBy(join_key).count()
    )
    lead_sources_df = (
        lookup_rows(crm, "lead_source")
        .groupBy(F.col("old_type_id").alias("lead_source_id"))
        .agg(collect_ordered("type_name", "type_id").alias("type_names"))
    )
    type_names = F.coalesce("type_names", F.array())
    n_matches = F.size(type_names).cast("bigint")
    n_joined_rows = F.col("count") * F.greatest(n_matches, F.lit(1))
    return key_counts_df.join(lead_sources_df, "lead_source_id", "left").select(
        join_key,
        F.col("count").alias("n_clients"),
        n_matches.alias("n_matches"),
        type_names.alias("type_names"),
        n_joined_rows.alias("n_joined_rows"),
        (n_joined_rows - F.col("count")).alias("n_extra_rows"),
    )


def suggest_country_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a mapping for each country spelling missing from the country map.

    Spellings are normalized to lowercase letters before comparison. The nearest known spelling is
    suggested if its Levenshtein distance is at most one edit per three letters.
    """
    crm = CrmSource(spark, data_dir)
    spellings = [
        {"spelling": spelling, "rule_id": entry.rule_id, "to_value": entry.to_value}
        for entry in crm.rules.country_map
        for spelling in (entry.from_value, entry.to_value)
        if spelling is not None
    ]
    country = F.col("country")
    is_known = matches(country, (known["spelling"] for known in spellings))
    unmapped_df = crm.table("crm_address").filter(country.isNotNull() & ~is_known)

    def normalize(text: Column) -> Column:
        return F.regexp_replace(F.lower(text), "[^a-z]", "")

    candidates = F.transform(
        constant_array(
            spellings, "struct<spelling:string,rule_id:bigint,to_value:string>"
        ),
        lambda known: F.struct(
            F.levenshtein(normalize(country), normalize(known["spelling"])).alias(
                "distance"
            ),
            known["rule_id"].alias("rule_id"),
            known["to_value"].alias("suggestion"),
        ),
    )
    counts_df = unmapped_df.groupBy(country).agg(F.count("*").alias("n_addresses"))
    length = F.length(normalize(country))
    best_match = F.when(
        (length > 0) & (3 * F.col("nearest.distance") <= length), F.col("nearest")
    )
    return (
        counts_df.withColumn("nearest", F.array_min(candidates))
        .withColumn("nearest", best_match)
        .select("country", "n_addresses", "nearest.suggestion", "nearest.distance")
    )


def _clients_with_country(crm: CrmSource) -> DataFrame:
    return star_join(
        clients_with_property_type(crm), [address_lookup(crm, "country")], ["client_id"]
    )
