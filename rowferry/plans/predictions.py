"""Classifiers for the lead classes and load outcomes that the rules and logs do not cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.text import null_to_empty, shape
from rowferry.operators.scoring import data_split, train_and_score
from rowferry.plans.call_log import parse_logged_results, summarize_row_results
from rowferry.sources.crm import CrmSource
from rowferry.storage import resolve_output_folder

# Words up to this length (e.g. NULL, TBD) become literal tokens. Other cells use a format pattern.
_MAX_SHORT_WORD_LENGTH = 4


def predict_unknown_lead_class(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on rule-classified leads and predict the probability that each lead is a property.

    Features are word tokens from the name and brands. Inputs used by the rules are excluded.
    """
    feature_cols = ("company_name", "brand", "sub_brand")
    leads = CrmSource(spark, data_dir).leads("company_vs_property", *feature_cols)
    lead_class = F.col("company_vs_property")
    label = F.when(lead_class.isin("Property", "Company"), lead_class == "Property")
    examples = leads.select(
        "crm_client_id",
        label.alias("label"),
        data_split(label, F.col("crm_client_id")).alias("data_split"),
        F.concat(*map(_words, feature_cols)).alias("tokens"),
    )
    return train_and_score(
        examples, resolve_output_folder(spark, out_dir, "lead-class")
    ).select(
        "crm_client_id",
        "data_split",
        F.col("score").alias("p_property"),
        F.when(F.col("score") >= 0.5, "Property")
        .otherwise("Company")
        .alias("predicted_class"),
    )


def predict_rejected_leads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on the target's logged responses and predict each lead row's rejection probability.

    The target validates value formats, so the features are the format patterns of the cells.
    """
    crm = CrmSource(spark, data_dir)
    responses = parse_logged_results(crm, ["lead_client"]).filter(
        F.col("answered") & (F.col("outcome") != "unanswered")
    )
    was_rejected = (F.col("outcome") == "failed").alias("label")
    labels = summarize_row_results(responses).select("file_pos", was_rejected)
    extract = crm.raw_extract("lead_client", "crm_client_id")
    examples = extract.rows.join(labels, "file_pos", "left").select(
        "file_pos",
        "label",
        data_split(F.col("label"), F.col("crm_client_id")).alias("data_split"),
        F.zip_with(extract.headers, "cells", _cell_token).alias("tokens"),
    )
    return train_and_score(
        examples, resolve_output_folder(spark, out_dir, "lead-risk")
    ).select(
        "file_pos",
        "data_split",
        F.col("label").alias("was_rejected"),
        F.col("score").alias("p_rejected"),
    )


def _words(name: str) -> Column:
    words = F.regexp_extract_all(
        F.lower(null_to_empty(F.col(name))), F.lit(r"\p{L}+"), 0
    )
    return F.transform(words, lambda word: F.concat_ws("=", F.lit(name), word))


def _cell_token(header: Column, cell: Column) -> Column:
    is_short_word = (F.octet_length(cell) <= _MAX_SHORT_WORD_LENGTH) & ~cell.between(
        "0", ":"
    )
    return F.concat_ws("=", header, F.when(is_short_word, cell).otherwise(shape(cell)))
