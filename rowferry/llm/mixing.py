"""Mix sources to target weights using full epochs followed by a quality-weighted sample.

Sampling follows Efraimidis and Spirakis ("Weighted random sampling with a reservoir", 2006).
Each document's sampling key is an exponential random value divided by its quality. Taking a
source's documents in key order is equivalent to quality-weighted sampling without replacement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import column, constant_array
from rowferry.llm.rows import pack, row_hash, uniform, unpack
from rowferry.operators.joins import lookup_join
from rowferry.operators.numbering import number_rows, sum_before
from rowferry.storage import store

_WORD = r"[^\x20\x09-\x0D]+"
_MIN_QUALITY = 1e-30
_SLICE_BITS = 10


def count_words(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def prose_quality(text: Column) -> Column:
    """Score text from 0 to 1, penalizing duplicate lines, digits and symbols."""
    lines = F.array_remove(F.split(text, "\n"), "")
    unique_line_ratio = F.try_divide(F.size(F.array_distinct(lines)), F.size(lines))
    n_symbols = F.regexp_count(text, F.lit(r"[\p{Digit}\p{Punct}]"))
    return unique_line_ratio * (1 - F.try_divide(n_symbols, F.length(text)))


def measure_texts(doc_id: Column, text: Column, seed: int = 0) -> dict[str, Column]:
    """Return the metrics that ``plan_mix`` needs. Store them to avoid rereading the text."""
    draw = uniform(seed, doc_id, text)
    return {"size": count_words(text), "quality": prose_quality(text), "draw": draw}


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sorted sources, with null last."""
    sources = docs.select(column(source_column).alias("source")).distinct()
    ranked = number_rows(sources, [F.col("source").asc_nulls_last()])
    weight = F.get(
        constant_array(cycle, "double"), (F.col("row_no") % len(cycle)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    quality: Column | None = None,
    draw: Column | None = None,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in a mix of ``budget`` tokens.

    ``weights`` maps each ``source`` to a ``weight``; unlisted sources get no tokens. The budget
    defaults to the corpus size and is allocated by weight. Each source is capped at ``max_epochs``
    times its size, and any excess is redistributed to the other sources. A source's target is
    filled with full epochs and then with whole documents in sampling key order, to within half a
    document. ``size``, ``quality`` and the uniform ``draw`` default to ``measure_texts``.

    Adds or replaces ``size``, ``source_size``, ``target`` and ``copies``. Null is treated as its
    own source. Rows with a null or zero size get no copies. Rows whose quality is null, NaN or not
    positive are sampled last. Sampling is deterministic given the seed, id and text. Rows with the
    same values for all three are selected one at a time until the target is reached. Text is never
    truncated, and empty input produces empty output.
    """
    defaults = measure_texts(column(id_column), column(text_column), seed)
    size = defaults["size"] if size is None else size.cast("bigint")
    quality = defaults["quality"] if quality is None else quality.cast("double")
    exponential = -F.log(defaults["draw"] if draw is None else draw)
    rows = pack(
        docs,
        id=column(id_column),
        source=_source_key(column(source_column)),
        size=F.greatest(size, F.lit(0)),
        key=exponential / F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(_MIN_QUALITY)),
    )
    sampling_keys = store(rows.select("source", "key", "size"))
    sources = store(
        _with_cutoff_key(
            sampling_keys,
            store(_compute_targets(sampling_keys, weights, budget, max_epochs)),
        )
    )
    plan = lookup_join(rows, sources, ["source"], ["id"])
    plan = plan.withColumn("drawn", F.col("key") <= F.col("last_key"))
    if not sources.filter(F.col("room").isNotNull()).isEmpty():
        plan = _break_ties(plan)
    extra_copy = F.when(F.col("drawn"), 1).otherwise(0)
    return unpack(
        plan,
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=F.when(F.col("size") > 0, F.col("epochs") + extra_copy)
        .otherwise(0)
        .cast("int"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    **settings: Column | int,
) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, preserving the input columns.

    Computing the metrics costs far more than reading them, so rows are materialized once with them.
    """
    defaults = measure_texts(
        column(id_column), column(text_column), settings.pop("seed", 0)
    )
    metrics = {name: settings.pop(name, default) for name, default in defaults.items()}
    rows = store(
        pack(docs, doc_id=column(id_column), source=column(source_column), **metrics)
    )
    plan = plan_mix(
        rows, weights, **{name: F.col(name) for name in metrics}, **settings
    )
    return unpack(plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))))


def _source_key(source: Column) -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _compute_targets(
    sampling_keys: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Compute each source's token ``target``, split into full ``epochs`` and a ``remainder``."""
    size = F.col("source_size")
    weight = F.col("weight")
    target = F.col("target")
    source_weights = weights.groupBy(_source_key(F.col("source")).alias("source")).agg(
        F.sum(F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))).alias(
            "weight"
        )
    )
    source_sizes = sampling_keys.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    sources = store(
        source_sizes.join(source_weights, "source", "left").fillna({"weight": 0.0})
    )
    max_tokens = max_epochs * size

    # Water-filling: raise the tokens per unit of weight until no further source reaches its cap.
    tokens_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = max_tokens <= tokens_per_weight * weight
        total_tokens, n_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum(size),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_tokens).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        remaining = (total_tokens if budget is None else budget) - capped_tokens
        tokens_per_weight = max(tokens_per_weight, remaining / uncapped_weight)
        prev_n_capped = n_capped

    epochs = F.floor(target / F.greatest(size, F.lit(1)))
    targets = sources.select(
        "source", size, F.least(max_tokens, tokens_per_weight * weight).alias("target")
    )
    return targets.withColumns({"epochs": epochs, "remainder": target - epochs * size})


def _with_cutoff_key(sampling_keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the cutoff key at which each source's cumulative size is closest to its remainder.

    If several rows tie at the cutoff and not all of them fit, ``room`` is their remaining budget.
    """
    size = F.col("size")
    n_rows = F.col("n_rows")
    remaining = F.col("remainder") - F.col("before")
    by_key = sampling_keys.groupBy("source", "key")
    key_totals = by_key.agg(F.sum(size).alias("size"), F.count("*").alias("n_rows"))
    cumulative = _with_preceding_size(key_totals, "key")
    with_budget = lookup_join(
        cumulative, targets.select("source", "remainder"), ["source"], ["row_no"]
    )
    tie_budget = F.when((n_rows > 1) & (size > remaining), remaining)
    cutoff = F.max(
        F.struct(F.col("key").alias("last_key"), tie_budget.alias("room"))
    ).alias("last")
    cutoffs = (
        with_budget.filter(size / n_rows / 2 < remaining).groupBy("source").agg(cutoff)
    )
    return targets.join(cutoffs.select("source", "last.*"), "source", "left")


def _break_ties(plan: DataFrame) -> DataFrame:
    """Mark rows tied at a source's cutoff key as ``drawn`` only up to the remaining budget."""
    is_tied = F.col("room").isNotNull() & (F.col("key") == F.col("last_key"))
    # A unique id lets the sort spread identical rows across partitions. Materializing it keeps it
    # stable across retries.
    tied = store(
        plan.filter(is_tied).withColumn("serial", F.monotonically_increasing_id())
    )
    cumulative = _with_preceding_size(tied, row_hash(), "serial")
    resolved = cumulative.withColumn(
        "drawn", F.col("before") + F.col("size") / 2 < F.col("room")
    )
    return plan.filter(~is_tied).unionByName(resolved.select(plan.columns))


def _with_preceding_size(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``before``, the cumulative size of all preceding rows in the same source."""
    ordered = number_rows(rows, ["source", *order])
    return sum_before(
        ordered, ["source"], "row_no", F.col("size"), "before", _SLICE_BITS
    )
