"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowferry.functions.columns import constant_array


def string_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns in schema order."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def stack(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, prepending a ``label`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )


def constant_rows(
    spark: SparkSession, rows: Iterable[Sequence], **types: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as the fixed lines of a report."""
    fields = ",".join(f"{name}:{data_type}" for name, data_type in types.items())
    values = constant_array(
        (dict(zip(types, row)) for row in rows), f"struct<{fields}>"
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(values))


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect config or schema metadata, raising ``ValueError`` if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected
