"""Index, batch, nest and reconcile proposals and their order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowferry.functions.casts import parse_amount
from rowferry.functions.columns import column, collect_ordered, integer_divide
from rowferry.functions.text import strip, strip_or_empty
from rowferry.operators.frames import string_columns
from rowferry.operators.joins import lookup_join
from rowferry.operators.merge import latest_per_key
from rowferry.operators.numbering import number_rows, rank_within
from rowferry.session import side_by_side
from rowferry.sources.crm import CrmSource
from rowferry.storage import resolve_output_folder, store

# Sentinel batch ID for proposals that are too large to send.
HELD_BACK = -1

# Lines with these keys are grouped as usual, but do not belong to any proposal.
_MISSING_PROPOSAL_KEYS = ("", "NULL")

_BLOCK_ROWS = 16_384


def proposal_key() -> Column:
    """Return the key used to group order lines and join them to their proposal."""
    return strip_or_empty(F.col("crm_proposal_id")).alias("proposal_key")


def proposal_group_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank proposals by the position of their first line, with line counts and fragmentation.

    ``n_stretches`` counts the contiguous runs of a proposal's lines in the extract.
    """
    lines = (
        CrmSource(spark, data_dir)
        .table("proposal_line")
        .select("file_pos", proposal_key())
    )
    # Compare each line with the previous one in a window partitioned by block. The last line of
    # each block is duplicated into the next so that lag() works across block boundaries.
    block_id = integer_divide(F.col("row_no"), _BLOCK_ROWS)
    window_blocks = F.sequence(
        block_id, integer_divide(F.col("row_no") + 1, _BLOCK_ROWS)
    )
    previous_key = F.lag("proposal_key").over(
        Window.partitionBy("block").orderBy("row_no")
    )
    flagged_lines = (
        number_rows(lines, ["file_pos"])
        .withColumn("block", F.explode(window_blocks))
        .withColumn("starts_stretch", ~F.col("proposal_key").eqNullSafe(previous_key))
        .filter(F.col("block") == block_id)
    )
    groups = flagged_lines.groupBy("proposal_key").agg(
        F.min("file_pos").alias("first_pos"),
        F.max("file_pos").alias("last_pos"),
        F.count("*").alias("n_lines"),
        F.count_if("starts_stretch").alias("n_stretches"),
    )
    ranked = number_rows(groups, ["first_pos"], "group_rank")
    return ranked.select("proposal_key", "group_rank", *groups.columns[1:])


def plan_grouped_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_lines: int = 500,
    groups_per_batch: int = 100,
) -> DataFrame:
    """Plan the batches of the order line load as a dry run, quarantining oversized proposals.

    Writes each proposal's batch ID to ``groups`` and oversized proposals' lines to ``quarantine``.
    """
    table = CrmSource(spark, data_dir).table("proposal_line")
    lines = table.select("*", proposal_key())
    line_bytes = sum(
        F.octet_length(strip_or_empty(column(name))) for name in string_columns(table)
    )
    groups = lines.groupBy("proposal_key").agg(
        F.count("*").alias("n_lines"),
        F.min("file_pos").alias("first_pos"),
        F.sum(line_bytes).alias("payload_bytes"),
    )
    is_oversized = F.col("n_lines") > max_lines
    batch_id = F.when(is_oversized, HELD_BACK).otherwise(
        integer_divide(F.col("row_no"), groups_per_batch)
    )
    batch_plan = number_rows(groups, [is_oversized, "first_pos"]).withColumn(
        "batch_id", batch_id
    )

    folder = resolve_output_folder(spark, out_dir, "batch-plan")
    oversized_keys = store(batch_plan.filter(is_oversized).select("proposal_key"))
    quarantined = lookup_join(
        lines, oversized_keys, ["proposal_key"], ["file_pos"], "left_semi"
    )
    with side_by_side(spark) as submit:
        submit(batch_plan.drop("row_no").write.parquet, f"{folder}/groups")
        submit(quarantined.select(*table.columns).write.parquet, f"{folder}/quarantine")
    return batch_plan.groupBy("batch_id").agg(
        F.count("*").alias("n_groups"),
        F.sum("n_lines").alias("n_lines"),
        F.max("n_lines").alias("largest_group"),
        F.min("first_pos").alias("first_pos"),
        F.sum("payload_bytes").alias("payload_bytes"),
    )


def nest_order_lines(
    spark: SparkSession, data_dir: str, page_size: int = 1000
) -> DataFrame:
    """Build paginated order documents, each with a proposal header and its lines in file order."""
    crm = CrmSource(spark, data_dir)
    fields = ("catalog_code", "quantity", "unit_price")
    line = F.struct(
        "file_pos", *(strip_or_empty(F.col(name)).alias(name) for name in fields)
    )
    lines = crm.table("proposal_line").select(
        proposal_key(), "file_pos", line.alias("line")
    )
    line_counts = lines.groupBy("proposal_key").agg(F.count("*").alias("total_lines"))
    headers = line_counts.join(
        _latest_proposal_headers(crm, "proposal_number", "stage"),
        "proposal_key",
        "left",
    )
    # Replicate the header per page so that a large proposal does not skew the join onto one task.
    page_numbers = F.sequence(
        F.lit(0).cast("bigint"), integer_divide(F.col("total_lines") - 1, page_size)
    )
    pages = (
        rank_within(lines, ["proposal_key"], "file_pos", "line_no")
        .groupBy(
            "proposal_key", integer_divide(F.col("line_no"), page_size).alias("page_no")
        )
        .agg(collect_ordered("line", "file_pos").alias("order_lines"))
    )
    paged_headers = headers.withColumn("page_no", F.explode(page_numbers))
    return paged_headers.join(pages, ["proposal_key", "page_no"]).select(
        "proposal_key",
        "page_no",
        "proposal_number",
        "stage",
        "total_lines",
        "order_lines",
    )


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every order has lines, every line has an order, and their totals match."""
    crm = CrmSource(spark, data_dir)
    amount = parse_amount(strip(F.col("quantity"))) * parse_amount(
        strip(F.col("unit_price"))
    )
    lines = crm.table("proposal_line").select(proposal_key(), amount.alias("amount"))
    line_totals = (
        lines.filter(~F.col("proposal_key").isin(*_MISSING_PROPOSAL_KEYS))
        .groupBy("proposal_key")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("amount").isNull()).alias("n_bad_lines"),
            F.sum("amount").alias("line_total"),
        )
    )
    joined = _latest_proposal_headers(crm, "total_amount").join(
        line_totals, "proposal_key", "full"
    )
    orders = joined.fillna(0, ["n_lines", "n_bad_lines"]).withColumns(
        {
            "stated_total": parse_amount(strip(F.col("total_amount"))).cast(
                "decimal(38,4)"
            ),
            "line_total": F.coalesce("line_total", F.lit(0)).cast("decimal(38,4)"),
        }
    )
    status = (
        F.when(F.col("file_pos").isNull(), "no_header")
        .when(F.col("n_lines") == 0, "no_lines")
        .when(F.col("stated_total").isNull() | (F.col("n_bad_lines") > 0), "unreadable")
        .when(F.col("stated_total") != F.col("line_total"), "differs")
        .otherwise("agrees")
    )
    return orders.select(
        *("proposal_key", "n_lines", "n_bad_lines", "stated_total", "line_total"),
        status.alias("verdict"),
    )


def _latest_proposal_headers(crm: CrmSource, *columns: str) -> DataFrame:
    """Return the latest record for each proposal by file position, ignoring missing keys."""
    proposals = crm.table("proposal").select(proposal_key(), "file_pos", *columns)
    keyed_proposals = proposals.filter(
        ~F.col("proposal_key").isin(*_MISSING_PROPOSAL_KEYS)
    )
    return latest_per_key(keyed_proposals, ["proposal_key"], ["file_pos"])
