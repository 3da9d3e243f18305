"""Query plan tests for column pruning, predicate pushdown and size-based join selection."""

import re

from pyspark.sql import functions as F

from rowferry.operators.joins import grid_join, lookup_join
from rowferry.operators.numbering import NumberedTable
from rowferry.plans import call_log, exports, orders
from rowferry.sources.crm import CrmSource
from rowferry.storage import store


def explain_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def scanned_columns(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_classify_clients_scans_only_required_columns(spark, generated_dir, capsys):
    plan = explain_plan(exports.classify_clients(spark, generated_dir), capsys)
    required_columns = {
        "client_id",
        "number_of_rooms",
        "is_parent_company",
        "property_type_id",
    }
    assert required_columns in scanned_columns(plan)
    assert "hashpartitioning" not in plan


def test_export_filters_are_pushed_down(spark, generated_dir, capsys):
    plan = explain_plan(exports.company_rows(CrmSource(spark, generated_dir)), capsys)
    assert re.search(
        r"PushedFilters: .*EqualTo\(is_deleted,0\).*EqualTo\(is_prospect,0\)", plan
    )


def test_type_lookups_reuse_one_broadcast_exchange(spark, generated_dir):
    df = exports.property_extract(CrmSource(spark, generated_dir)).rows
    df.collect()
    final_plan = (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )
    assert final_plan.count("ReusedExchange") == len(exports.TYPE_LOOKUPS)


def test_held_group_line_lookup_avoids_shuffle(spark, generated_dir, monkeypatch):
    session, joins = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "5k")
    monkeypatch.setattr(
        orders,
        "lookup_join",
        lambda *args: joins.append(lookup_join(*args)) or joins[0],
    )
    orders.plan_grouped_batches(session, generated_dir)
    assert (
        "hashpartitioning"
        not in joins[0]._jdf.queryExecution().executedPlan().toString()
    )


def test_grid_join_distributes_key_skewed_on_both_sides(spark):
    left_df, right_df = (
        spark.range(400).selectExpr("greatest(id, 299) key", f"id {alias}")
        for alias in "ab"
    )
    pairs_df = grid_join(left_df, right_df, "key", max_side=30)
    assert sorted(pairs_df.select("a", "b").collect()) == sorted(
        left_df.join(right_df, "key").select("a", "b").collect()
    )
    assert (
        pairs_df.groupBy(F.spark_partition_id())
        .count()
        .filter("count > 25000")
        .isEmpty()
    )


def test_file_extract_pushes_down_entity_filter_and_parses_once(
    spark, generated_dir, capsys
):
    plan = explain_plan(
        CrmSource(spark, generated_dir).file_extract("companies").rows, capsys
    )
    assert "EqualTo(entity,companies)" in plan
    assert plan.count("regexp_extract_all(concat(_record#") == 1


def test_order_lines_are_partially_aggregated_before_shuffle(
    spark, generated_dir, capsys
):
    plan = explain_plan(orders.reconcile_order_totals(spark, generated_dir), capsys)
    assert {"crm_proposal_id", "quantity", "unit_price"} in scanned_columns(plan)
    assert "partial_sum" in plan


def test_read_range_filter_is_pushed_down(spark, out, capsys):
    table = NumberedTable.write(spark.range(100).coalesce(1).orderBy("id"), out)
    plan = explain_plan(table.read_range(spark, 10, 20), capsys)
    assert "GreaterThanOrEqual(_sequence,10), LessThanOrEqual(_sequence,19)" in plan


def test_lookup_table_is_broadcast_only_within_threshold(spark, capsys):
    def explain_join(n_rows: int) -> str:
        joined_df = lookup_join(
            spark.range(1000), spark.range(n_rows), ["id"], ["id"], "inner"
        )
        return explain_plan(joined_df, capsys)

    assert "BroadcastHashJoin" in explain_join(1000)
    assert "BroadcastHashJoin" not in explain_join(10**9)


def test_broadcast_threshold_applies_to_uncompressed_size(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")

    def explain_join(text_length: int) -> str:
        df = (
            session.range(1000).coalesce(1).withColumn("text", F.lit("x" * text_length))
        )
        lookup_df = store(df, str(tmp_path / str(text_length)))
        return explain_plan(
            lookup_join(session.range(10**6), lookup_df, ["id"], ["id"]), capsys
        )

    assert "BroadcastHashJoin" in explain_join(10)
    assert "BroadcastHashJoin" not in explain_join(1000)


def test_rejected_row_lookup_does_not_broadcast_extract(
    spark, awkward_dir, monkeypatch, capsys
):
    written_dfs = []
    monkeypatch.setattr(
        call_log, "write_extract", lambda extract, _: written_dfs.append(extract.rows)
    )
    call_log.load_error_summary(spark, awkward_dir)
    assert len(written_dfs) == len(call_log.LOGGED_LOADS)
    assert not any(
        "BroadcastExchange" in explain_plan(df, capsys) for df in written_dfs
    )
