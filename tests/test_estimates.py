"""Tests that validate sketches, samples and models against exact counts and held-out labels."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter
from math import ceil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rowferry.plans import leads, predictions, profiles
from rowferry.sources.crm import EXTRACT_KEYS, CrmSource
from tests.support import assert_scalable_plan, collect_rows


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large", "awkward", "empty"])
def any_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def read_text_columns(data_dir: str, table_name: str) -> dict[str, list]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return {
        f.name: table[f.name].to_pylist() for f in table.schema if f.type == "string"
    }


def area_under_curve(scores_and_labels: list[tuple[float, bool]]) -> float:
    negatives = sorted(score for score, label in scores_and_labels if not label)
    positives = [score for score, label in scores_and_labels if label]
    doubled_ranks = [
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    ]
    return sum(doubled_ranks) / (2 * len(doubled_ranks) * len(negatives))


def test_distinct_counts_are_within_five_percent(spark, any_dir):
    report = collect_rows(profiles.approx_column_cardinality(spark, any_dir))
    estimates = {row[:2]: row[2:] for row in report}
    null_values = {None, *CrmSource(spark, any_dir).rules.null_tokens}
    for table in EXTRACT_KEYS:
        for column, values in read_text_columns(any_dir, table).items():
            non_null_values = [value for value in values if value not in null_values]
            n_values, estimate = estimates.pop((table, column))
            assert estimate <= n_values == len(non_null_values)
            assert estimate == pytest.approx(len(set(non_null_values)), rel=0.05, abs=2)
    assert not estimates


def test_size_quantile_rank_error_is_within_half_a_percent(spark, any_dir):
    stats_by_table = {
        row.table_name: row
        for row in profiles.approx_record_sizes(spark, any_dir).collect()
    }
    for table in EXTRACT_KEYS:
        records = zip(*read_text_columns(any_dir, table).values())
        sizes = sorted(
            len("".join(filter(None, record)).encode()) for record in records
        )
        if not sizes:
            assert table not in stats_by_table
            continue
        assert stats_by_table[table][1:4] == (len(sizes), sum(sizes), sizes[-1])
        for quantile, size in zip((0.5, 0.9, 0.99), stats_by_table[table][4:]):
            assert size in sizes
            assert bisect_left(sizes, size) <= (quantile + 0.005) * len(sizes)
            assert bisect_right(sizes, size) >= (quantile - 0.005) * len(sizes)


def test_reports_all_heavy_hitter_parents_and_no_infrequent_keys(spark, any_dir):
    report_df = profiles.approx_heavy_parents(spark, any_dir)
    assert_scalable_plan(report_df)
    report_rows = report_df.collect()
    for table, column in profiles.PARENT_COLUMNS.items():
        key_counts = Counter(
            (key or "").strip() for key in read_text_columns(any_dir, table)[column]
        )
        total, actual = key_counts.total(), [
            row for row in report_rows if row.table_name == table
        ]
        heavy_hitters = {
            key for key, count in key_counts.items() if count >= 0.01 * total
        }
        assert heavy_hitters <= {row.parent_key for row in actual}
        for row in actual:
            assert (
                row.table_rows == total and key_counts[row.parent_key] >= 0.005 * total
            )
            assert abs(row.approx_rows - key_counts[row.parent_key]) <= 0.002 * total


def test_stratified_sample_is_proportional_and_includes_all_child_rows(
    spark, any_dir, out
):
    sample = leads.sample_leads_for_staging(spark, any_dir, out).collect()
    population = CrmSource(spark, any_dir).leads("company_vs_property").collect()
    stratum_sizes = Counter(lead.company_vs_property or "" for lead in population)
    sample_counts = Counter((lead.stratum, lead.stratum_size) for lead in sample)
    assert sample_counts == {
        (stratum, size): ceil(size / 20) for stratum, size in stratum_sizes.items()
    }

    ids = [lead.crm_client_id for lead in sample]
    assert sorted(read_text_columns(out, "lead_client")["crm_client_id"]) == sorted(
        set(ids)
    )
    for table, count_col in (
        ("lead_person", "n_contacts"),
        ("lead_history", "n_notes"),
    ):
        child_counts = Counter(read_text_columns(any_dir, table)["crm_lead_id"])
        assert [lead[count_col] for lead in sample] == [
            child_counts[lead_id] for lead_id in ids
        ]
        written_counts = Counter(read_text_columns(out, table)["crm_lead_id"])
        assert written_counts == Counter(
            {lead_id: child_counts[lead_id] for lead_id in ids}
        )


def test_sample_is_deterministic_per_seed_and_unbiased(
    spark, strict_spark, generated_dir
):
    def draw_sample(session, seed):
        sample_df = leads.sample_leads_for_staging(
            session, generated_dir, share=0.4, seed=seed
        )
        return set(collect_rows(sample_df.select("crm_client_id", "file_pos")))

    sample = draw_sample(spark, 1)
    assert sample == draw_sample(strict_spark, 1) != draw_sample(spark, 2)
    population = collect_rows(CrmSource(spark, generated_dir).leads())
    for field_idx in (0, 1):
        lower_half = sorted(population, key=lambda lead: lead[field_idx])[
            : len(population) // 2
        ]
        assert 0.4 < len(sample.intersection(lower_half)) / len(sample) < 0.6


def test_predicts_lead_class_from_names(spark, large_dir, out):
    scores_df = predictions.predict_unknown_lead_class(spark, large_dir, out)
    labels_df = CrmSource(spark, large_dir).leads("company_vs_property")
    rows = scores_df.join(labels_df, "crm_client_id").collect()
    held_out = [row for row in rows if row.data_split == "holdout"]
    assert {row.crm_client_id[-1] for row in held_out} == set("0123")
    assert all(0 <= row.p_property <= 1 for row in rows)
    auc = area_under_curve(
        [(r.p_property, r.company_vs_property == "Property") for r in held_out]
    )
    assert auc >= 0.8
    metrics = json.loads(Path(out, "quality.json").read_text())
    assert metrics["holdout_auc"] == pytest.approx(auc, abs=0.01)
    assert Path(out, "model").is_dir()


def test_predicts_rejections_from_field_formats(spark, large_dir):
    rows = predictions.predict_rejected_leads(spark, large_dir).collect()
    assert len(rows) == CrmSource(spark, large_dir).table("lead_client").count()
    assert all(
        (row.was_rejected is None) == (row.data_split == "unlabelled") for row in rows
    )
    held_out = [
        (row.p_rejected, row.was_rejected)
        for row in rows
        if row.data_split == "holdout"
    ]
    assert area_under_curve(held_out) >= 0.75


def test_scores_default_to_half_when_a_class_is_missing(spark, make_tables):
    company = {"company_vs_property": "Company"}
    rows = [{"file_pos": n, "crm_client_id": f"id{n}", **company} for n in range(9)]
    data_dir = make_tables(lead_client=rows)
    class_scores_df = predictions.predict_unknown_lead_class(spark, data_dir)
    assert (
        collect_rows(class_scores_df.select("p_property", "predicted_class"))
        == [(0.5, "Property")] * 9
    )
    rejection_scores_df = predictions.predict_rejected_leads(spark, data_dir)
    assert (
        collect_rows(rejection_scores_df.select("data_split", "p_rejected"))
        == [("unlabelled", 0.5)] * 9
    )
