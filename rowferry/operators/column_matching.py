"""Match columns across layouts by name and value similarity.

Each column is profiled in three views: name trigrams, values, and value shapes (empty counts as a
shape). In each view, the similarity of two columns is the Bhattacharyya coefficient of their term
distributions: 0 for no overlap, 1 for identical distributions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.text import null_to_empty, shape
from rowferry.operators.frames import stack
from rowferry.storage import store

# Weight of each view in a column pair's score.
WEIGHTS = {"name": 0.4, "value": 0.4, "shape": 0.2}

_COLUMN_KEYS = ["layout", "column"]
_LAYOUT_PAIR_KEYS = ["old_layout", "new_layout"]


def match_columns(
    cells: DataFrame, layout_pairs: DataFrame, min_score: float = 0.45
) -> DataFrame:
    """Match each column of a ``new_layout`` to its counterpart in the ``old_layout``.

    ``cells`` has ``layout``, ``column`` and ``cell`` columns. The ``verdict`` is ``same`` if the
    name is unchanged. Otherwise it is ``renamed`` if the column is the best match for a removed
    column, ``reworked`` if its best match still exists or is better matched by another column, and
    ``new`` if no candidate reaches ``min_score``.
    """
    terms = store(_term_counts(cells))
    totals = store(
        terms.groupBy(*_COLUMN_KEYS, "view").agg(F.sum("count").alias("total"))
    )

    # Compare only columns that share a term and belong to the same layout pair.
    overlaps = (
        _prefix_columns(terms, "new")
        .join(layout_pairs, "new_layout")
        .join(_prefix_columns(terms, "old"), ["old_layout", "view", "term"])
        .groupBy(*_LAYOUT_PAIR_KEYS, "old_column", "new_column", "view")
        .agg(F.sum(F.sqrt("old_count") * F.sqrt("new_count")).alias("overlap"))
        .join(_prefix_columns(totals, "old"), ["old_layout", "old_column", "view"])
        .join(_prefix_columns(totals, "new"), ["new_layout", "new_column", "view"])
    )
    similarity = F.round(
        F.col("overlap") / (F.sqrt("old_total") * F.sqrt("new_total")), 6
    )
    pairs = overlaps.groupBy(*_LAYOUT_PAIR_KEYS, "old_column", "new_column").agg(
        *(
            F.sum(F.when(F.col("view") == view, similarity).otherwise(0)).alias(
                f"{view}_likeness"
            )
            for view in WEIGHTS
        )
    )
    score = sum(weight * F.col(f"{view}_likeness") for view, weight in WEIGHTS.items())
    matches = _select_best_matches(
        pairs.withColumn("score", F.round(score, 6)), min_score
    )
    return (
        _prefix_columns(totals.select(*_COLUMN_KEYS).distinct(), "new")
        .join(layout_pairs, "new_layout")
        .join(matches, [*_LAYOUT_PAIR_KEYS, "new_column"], "left")
        .fillna("new", ["verdict"])
    )


def _term_counts(cells: DataFrame) -> DataFrame:
    """Compute term frequencies per column and view. Terms are replaced by their hashes."""
    # Spreadsheets append ".0" to integers; strip it so that it does not affect similarity.
    cell = F.lower(F.trim("cell"))
    value = F.when(cell.endswith(".0"), F.left(cell, F.length(cell) - 2)).when(
        cell != "", cell
    )
    cell_counts = cells.groupBy(*_COLUMN_KEYS, "cell").count()
    values = store(cell_counts.select(*_COLUMN_KEYS, value.alias("term"), "count"))
    names = values.select(*_COLUMN_KEYS).distinct().withColumn("count", F.lit(1))
    views = {
        "name": names.withColumn("term", F.explode(_trigrams(F.col("column")))),
        "value": values.dropna(),
        "shape": values.withColumn("term", null_to_empty(shape(F.col("term")))),
    }
    terms = stack(views, "view").groupBy(
        *_COLUMN_KEYS, "view", F.xxhash64("term").alias("term")
    )
    return terms.agg(F.sum("count").alias("count"))


def _select_best_matches(pairs: DataFrame, min_score: float) -> DataFrame:
    """Select the best match for each new column and assign its verdict."""
    is_same_name = F.col("old_column") == F.col("new_column")

    def rank_matches(side: str, other_side: str) -> Column:
        sort_keys = (is_same_name.desc(), F.desc("score"), f"{other_side}_column")
        return F.row_number().over(
            Window.partitionBy(*_LAYOUT_PAIR_KEYS, f"{side}_column").orderBy(*sort_keys)
        )

    best_matches = (
        pairs.filter(is_same_name | (F.col("score") >= min_score))
        .withColumn("rank", rank_matches("new", "old"))
        .filter(F.col("rank") == 1)
    )
    verdict = F.when(is_same_name, "same").when(
        rank_matches("old", "new") == 1, "renamed"
    )
    return best_matches.withColumn("verdict", verdict.otherwise("reworked")).drop(
        "rank"
    )


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{prefix}_{name}" for name in (*_COLUMN_KEYS, "count", "total")}
    )


def _trigrams(name: Column) -> Column:
    padded = F.concat(
        F.lit("<"), F.regexp_replace(F.lower(name), r"[^\p{L}0-9]", ""), F.lit(">")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1)))
    return F.transform(starts, lambda start: F.substr(padded, start, F.lit(3)))
