"""Licence detection by exact match on the digest of canonicalised text.

Texts are normalised, hashed, and joined to a catalogue of digests. The full canonical text must
match; changing a single word prevents a match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import column
from rowferry.llm.license_texts import known_digests, known_licenses
from rowferry.llm.license_wording import with_canonical_forms
from rowferry.operators.frames import constant_rows
from rowferry.operators.joins import lookup_join
from rowferry.storage import store

# Ordered from most to least permissive.
TERMS = ("permissive", "copyleft", "restricted")

_MAX_BROADCAST_WORDINGS = 100_000


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return common licences as ``license_id``, ``terms`` and ``digest``. Add rows to extend it."""
    fields = {"license_id": "string", "terms": "string"}
    hashed_df = build_catalogue(
        constant_rows(spark, known_licenses(), **fields, text="string")
    )
    return hashed_df.union(
        constant_rows(spark, known_digests(), **fields, digest="string")
    )


def build_catalogue(licenses: DataFrame) -> DataFrame:
    """Build a catalogue from ``license_id``, ``terms`` and ``text``, skipping empty canonical texts."""
    canonical_df = with_canonical_forms(licenses.select("license_id", "terms", "text"))
    # Use explode rather than a filter: predicate pushdown would repeat every canonicalisation step.
    non_empty_text = F.explode(F.array_remove(F.array("whole"), "")).alias("wording")
    non_empty_df = canonical_df.select("license_id", "terms", non_empty_text)
    return non_empty_df.select(
        "license_id", "terms", F.sha2("wording", 256).alias("digest")
    )


def scan_licenses(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match each full text, and each licence body, paragraph and line in it, against a catalogue.

    Returns the id, the ``digest`` of the canonical text, ``is_license`` (whether the full text is
    a licence), the sorted matching ``licenses``, and their strictest ``terms`` (null if none).
    "All rights reserved" after a copyright statement or before a grant is reported only when
    nothing else matches. See ``license_wording`` for the canonicalisation rules.

    The catalogue needs ``license_id``, ``terms``, and either ``digest`` or ``text``. If several
    licences share a digest, the smallest id is reported.

    Null text is treated as empty and matches nothing. Texts are never truncated, and empty input
    returns no rows. Duplicate rows and rows with a null id are preserved; rows with the same id
    and digest get the same result. Other columns are ignored.
    """
    catalogue = (
        built_in_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    catalogue = build_catalogue(catalogue) if "text" in catalogue.columns else catalogue
    by_digest = catalogue.groupBy(F.col("digest").alias("unit"))
    lookup_df = store(
        by_digest.agg(F.min(F.struct("license_id", "terms")).alias("known"))
    )

    texts_df = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    canonical_df = with_canonical_forms(texts_df).select(
        "id",
        F.sha2("whole", 256).alias("digest"),
        F.concat(F.array(F.lit(""), "reservation"), "parts").alias("units"),
    )
    is_full_text = F.col("place") == 0
    is_part = F.col("place") > 1
    is_match = F.isnotnull("known")
    units_df = canonical_df.select(
        "id", "digest", F.posexplode_outer("units").alias("place", "unit")
    )
    units_df = units_df.withColumn(
        "unit", F.when(is_full_text, units_df.digest).otherwise(F.sha2("unit", 256))
    )
    if lookup_df.count() <= _MAX_BROADCAST_WORDINGS:
        joined_df = units_df.join(F.broadcast(lookup_df), "unit", "left")
    else:
        joined_df = lookup_join(units_df, lookup_df, ["unit"], ["id"])

    by_doc = joined_df.filter(is_full_text | is_match).groupBy("id", "digest")
    by_doc = by_doc.agg(
        F.count_if(is_full_text).alias("n_rows"),
        F.collect_set(F.when(is_full_text, F.col("known"))).alias("as_whole"),
        F.collect_set(F.when(is_part, F.col("known"))).alias("in_parts"),
        F.collect_set("known").alias("anywhere"),
    )
    # Prefer a full-text match, to ignore a licence's own sample notices and "all rights reserved".
    is_license = F.size("as_whole") > 0
    matches = (
        F.when(is_license, F.col("as_whole"))
        .when(F.size("in_parts") > 0, F.col("in_parts"))
        .otherwise(F.col("anywhere"))
    )
    return by_doc.withColumn(
        "row_no", F.explode(F.sequence(F.lit(1), "n_rows"))
    ).select(
        F.col("id").alias(id_column),
        "digest",
        is_license.alias("is_license"),
        F.sort_array(F.array_distinct(matches["license_id"])).alias("licenses"),
        F.get(F.array_intersect(F.lit(list(TERMS[::-1])), matches["terms"]), 0).alias(
            "terms"
        ),
    )
