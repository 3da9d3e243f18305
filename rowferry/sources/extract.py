"""The common record format shared by all sources and sinks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.casts import columns_to_text
from rowferry.functions.columns import constant_array, distinct_names, to_column_name
from rowferry.functions.csv_text import distinct_headers
from rowferry.functions.text import Cleaner, missing_to_null
from rowferry.operators.frames import collect_bounded

# Maximum number of columns Spark writes to a CSV file.
MAX_COLUMNS = 20_480


def cell_under(header: str) -> Column:
    """Return the cell for the first exact match in the row's ``headers``, or null if none."""
    return F.get("cells", F.array_position("headers", header).cast("int") - 1)


@dataclass(frozen=True)
class Extract:
    """An ordered dataset of string records.

    Attributes:
        rows: One row per record, with values in ``cells: array<string>``. Other columns pass through.
        order: Columns that uniquely identify a record and define the input order.
        layout: Headers shared by all records. None if the source files have different layouts,
            in which case each row has its own in a ``headers`` column.
        rejects: Malformed records for the job to quarantine.

    A header such as ``CRM Lead ID`` also matches its normalized column name, ``crm_lead_id``, so
    the same configuration works for files and tables.
    """

    rows: DataFrame
    order: Sequence[str]
    layout: Sequence[str] | None = None
    rejects: DataFrame | None = None

    @classmethod
    def from_table(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        columns: Sequence[str] | None = None,
        headers: Sequence[str] | None = None,
        keep: Sequence[str] = (),
    ) -> Extract:
        """Cast ``columns`` (default: all) to string cells, named by ``headers`` if given.

        Columns in ``order_by`` and ``keep`` also pass through unchanged.
        """
        columns = df.columns if columns is None else columns
        cells = F.array(*columns_to_text(df, columns))
        records_df = df.select(*order_by, *keep, cells.alias("cells"))
        return cls(records_df, order_by, distinct_names(headers or columns))

    @classmethod
    def from_records(cls, records_df: DataFrame) -> Extract:
        """Wrap parsed CSV records, null-padding short ones and rejecting those with extra cells."""
        n_missing = F.size("headers") - F.size("cells")
        padded_cells = F.concat(
            "cells", F.array_repeat(F.lit(None).cast("string"), n_missing)
        )
        valid_df = records_df.filter(n_missing >= 0).withColumn("cells", padded_cells)
        return cls(
            valid_df, ("file_id", "record_no"), rejects=records_df.filter(n_missing < 0)
        )

    @property
    def headers(self) -> Column:
        """Each record's headers, in cell order."""
        return F.col("headers") if self.layout is None else constant_array(self.layout)

    def has(self, header: str) -> Column:
        """Return whether a record's layout contains ``header``."""
        return self._place(header) >= 0

    def cell(self, header: str) -> Column:
        """Return the value for ``header``, or null if it is not in the layout."""
        return F.get("cells", self._place(header))

    def record(self, null_as_false: bool = False) -> Column:
        """Return each record as a header-to-cell map for JSON serialization."""
        cells = F.col("cells")
        if null_as_false:
            false_variant = F.lit(False).cast("variant")
            cells = F.transform(
                cells, lambda cell: F.coalesce(cell.cast("variant"), false_variant)
            )
        return F.map_from_arrays(self.headers, cells)

    def with_rows(self, df: DataFrame) -> Extract:
        """Return a copy with ``rows`` replaced by a DataFrame derived from them."""
        return replace(self, rows=df)

    def clean(self, *cleaners: Cleaner) -> Extract:
        """Apply the cleaners to every cell, in order."""
        cells = F.transform(
            "cells", lambda cell: reduce(lambda acc, fn: fn(acc), cleaners, cell)
        )
        return self.with_rows(self.rows.withColumn("cells", cells))

    def with_nulls(self, null_tokens: Sequence[str]) -> Extract:
        """Replace cells that match ``null_tokens`` with null."""
        return self.clean(lambda cell: missing_to_null(cell, null_tokens))

    def with_cell(self, header: str, value: Column) -> Extract:
        """Replace a column if it is in the layout, otherwise append it."""
        position = self._place(header)

        def replace_or_append(array_col: str, element: Column) -> Column:
            tail = F.slice(array_col, position + 2, F.size(array_col))
            replaced = F.concat(
                F.slice(array_col, 1, F.greatest(position, F.lit(0))), element, tail
            )
            return F.when(position < 0, F.concat(array_col, element)).otherwise(
                replaced
            )

        df = self.rows.withColumn("cells", replace_or_append("cells", F.array(value)))
        if self.layout is None:
            return self.with_rows(
                df.withColumn("headers", replace_or_append("headers", F.lit([header])))
            )
        index = self._index(header)
        layout = [header if i == index else name for i, name in enumerate(self.layout)]
        return replace(
            self, rows=df, layout=layout if index >= 0 else [*layout, header]
        )

    def with_headers(self, header_map: Mapping[str, str]) -> Extract:
        """Rename columns using ``header_map``, suffixing duplicates (``X``, ``X.1``).

        Columns already named after a target header keep it. Other unmapped ones raise ``ValueError``.
        """
        names = self.all_headers()
        known_names = {*header_map, *distinct_names(list(header_map.values()))}
        if unmapped := [name for name in names if name not in known_names]:
            raise ValueError(f"no header is given for {', '.join(unmapped)}")
        new_names = [header_map.get(name, name) for name in names]
        if self.layout is not None:
            return replace(self, layout=distinct_names(new_names))
        rename_map = F.map_from_arrays(constant_array(names), constant_array(new_names))
        df = self.rows.withColumn(
            "headers", F.transform("headers", lambda name: rename_map[name])
        )
        return self.with_rows(
            df.withColumn("headers", distinct_headers(F.col("headers")))
        )

    def all_headers(self) -> list[str]:
        """Return the union of all records' headers, in approximate source column order."""
        if self.layout is not None:
            return list(self.layout)
        positions_df = (
            self.rows.select("headers").distinct().select(F.posexplode("headers"))
        )
        max_pos_df = (
            positions_df.groupBy("col")
            .agg(F.max("pos").alias("pos"))
            .select("pos", "col")
        )
        return [
            name
            for _, name in sorted(collect_bounded(max_pos_df, MAX_COLUMNS, "headers"))
        ]

    def in_one_layout(self) -> Extract:
        """Align records to a single layout by header, filling missing columns with null."""
        if self.layout is not None:
            return self
        layout = self.all_headers()
        df = self.rows.withColumn("cells", F.array(*map(cell_under, layout))).drop(
            "headers"
        )
        return replace(self, rows=df, layout=layout)

    def to_table(self) -> DataFrame:
        """Return the records in input order, with one string column per distinct header."""
        aligned = self.in_one_layout()
        sorted_df = aligned.rows.select(*self.order, "cells").orderBy(*self.order)
        cells_df = sorted_df.selectExpr(
            *(f"cells[{i}]" for i in range(len(aligned.layout)))
        )
        return cells_df.toDF(*aligned.layout)

    def _index(self, header: str) -> int:
        matches = (
            name for name in (header, to_column_name(header)) if name in self.layout
        )
        return next(map(self.layout.index, matches), -1)

    def _place(self, header: str) -> Column:
        """Return the 0-based index of ``header`` in each record, or -1 if it is absent."""
        if self.layout is not None:
            return F.lit(self._index(header))
        exact_pos = F.array_position("headers", header)
        normalized_pos = F.array_position("headers", to_column_name(header))
        return (
            F.when(exact_pos > 0, exact_pos).otherwise(normalized_pos).cast("int") - 1
        )
