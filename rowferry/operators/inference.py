"""Type inference and optional casting for string columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.casts import is_full_match
from rowferry.functions.columns import column
from rowferry.operators.frames import string_columns

# The regex a cell must fully match for each type, narrowest type first.
_TYPE_PATTERNS = {
    "integer": r"[+-]?[0-9]{1,18}",
    "float": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "boolean": r"(?i:true|false)",
}
_SPARK_TYPES = {"integer": "bigint", "float": "double", "boolean": "boolean"}


def type_profile(cell: Column) -> list[Column]:
    """Return aggregate expressions that profile a column's values.

    ``inferred_type`` is ``empty``, ``integer``, ``float``, ``boolean`` or ``string``.
    ``n_leading_zero`` counts values, such as postal codes, that would lose zeros in a numeric cast.
    """
    type_matches = (
        F.when(F.bool_and(is_full_match(cell, pattern)), name)
        for name, pattern in _TYPE_PATTERNS.items()
    )
    inferred_type = F.coalesce(
        F.when(F.count(cell) == 0, "empty"), *type_matches, F.lit("string")
    )
    return [
        inferred_type.alias("inferred_type"),
        F.count(cell).alias("n_values"),
        F.count_if(cell.isNull()).alias("n_missing"),
        F.count_if(cell.startswith("0") & is_full_match(cell, "0[0-9]+")).alias(
            "n_leading_zero"
        ),
    ]


def cast_inferred(df: DataFrame) -> DataFrame:
    """Cast each string column to its inferred type, skipping columns with leading zeros.

    Integer columns keep an integer type even if they contain nulls.
    """
    names = string_columns(df)
    values = F.array(*map(column, names)).cast("array<string>")
    cells_df = df.select(F.posexplode(values).alias("place", "cell"))
    types = {
        names[profile.place]: _SPARK_TYPES[profile.inferred_type]
        for profile in cells_df.groupBy("place")
        .agg(*type_profile(F.col("cell")))
        .collect()
        if profile.inferred_type in _SPARK_TYPES and not profile.n_leading_zero
    }
    return df.withColumns(
        {name: column(name).cast(spark_type) for name, spark_type in types.items()}
    )
