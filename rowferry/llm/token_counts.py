"""Token counts for every prefix of a text, for applying token budgets without re-encoding."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import column
from rowferry.llm.prefix_counter import PrefixCounter
from rowferry.llm.rows import pack, unpack
from rowferry.llm.tokenizer_files import read_definition
from rowferry.llm.words import text_chunks

# Larger chunks process more words together, so more of their state transitions are shared.
_CHUNK_BYTES = 3 << 20


def with_prefix_counts(
    docs: DataFrame, tokenizer_path: str | Path, *, text_column: str = "text"
) -> DataFrame:
    """Add ``prefix_tokens`` and ``n_tokens``, replacing any existing columns with those names.

    ``prefix_tokens[i]`` is the exact token count of the first ``i`` code points encoded in
    isolation. The column can be persisted and passed to the functions below without the tokenizer.
    Null text is treated as empty and yields ``[0]``. Duplicate rows are each counted, and empty
    input produces empty output. Texts, words and sequences of combining marks of any length are
    counted in linear time, without truncation.

    The tokenizer file is read on the driver and broadcast to the executors. See ``PrefixCounter``
    for the supported tokenizers.
    """
    definition = read_definition(tokenizer_path)
    PrefixCounter(definition)
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    @F.arrow_udf("array<int>")
    def count_prefix_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers retain the broadcast value, so later tasks reuse the counter's cached transitions.
        if "counter" not in broadcast.value:
            broadcast.value["counter"] = PrefixCounter(broadcast.value["definition"])
        counter = broadcast.value["counter"]
        for texts in text_chunks(batches, _CHUNK_BYTES):
            prefix_counts = counter.tables(texts.fill_null("").to_pylist())
            yield pa.ListArray.from_arrays(prefix_counts.bounds, prefix_counts.values)

    # Spark would inline a deterministic UDF into each filter on its result and re-evaluate it.
    counts_df = pack(
        docs, table=count_prefix_tokens.asNondeterministic()(column(text_column))
    )
    n_tokens = F.element_at("table", -1).cast("bigint")
    return unpack(counts_df, prefix_tokens=F.col("table"), n_tokens=n_tokens)


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points, or the whole text if shorter."""
    last_index = F.size(prefix_tokens) - 1
    return F.get(
        prefix_tokens,
        F.least(F.greatest(F.lit(n_chars), F.lit(0)), last_index).cast("int"),
    )


def longest_prefix_length(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix that fits in ``budget`` tokens.

    Returns null for a negative budget. Counts are not monotonic, since completing a word can lower
    them, so the search continues past the first prefix that exceeds the budget.
    """
    valid_lengths = F.transform(
        prefix_tokens, lambda n_tokens, n_chars: F.when(n_tokens <= budget, n_chars)
    )
    return F.array_max(valid_lengths)


def truncate(text: Column, prefix_tokens: Column, budget: Column | int) -> Column:
    """Truncate the text to its longest prefix that encodes to at most ``budget`` tokens."""
    return F.left(text, longest_prefix_length(prefix_tokens, budget))
