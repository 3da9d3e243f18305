"""Shared test helpers."""

from __future__ import annotations

import csv
import json
import re
import time
import uuid
from collections import Counter
from dataclasses import dataclass
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession

from rowferry.sinks.endpoint import Call, Endpoint, Send
from rowferry.sinks.scripted import ScriptedEndpoint

SESSION_SETTINGS = {
    # Allow two attempts per task so tests can fail a task and verify that Spark retries it.
    "spark.master": "local[*,2]",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}

# Maps DuckDB types returned by the reference queries to Spark types.
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts keyed by the names in ``columns``. Short rows omit the trailing columns."""
    return [dict(zip(columns.split(), row)) for row in rows]


def extract(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts with ``file_pos`` set to 0, 10, 20 and so on."""
    return table(f"file_pos {columns}", *((10 * i, *row) for i, row in enumerate(rows)))


def run_sql(query: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the Parquet tables in ``data_dir`` with DuckDB and return the Spark dtypes and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        result = conn.sql(query)
        types = [_spark_type(str(data_type)) for data_type in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples of plain Python values."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the query result, ignoring row order."""
    dtypes, rows = run_sql(query, data_dir)
    assert df.dtypes == dtypes
    actual = Counter(map(repr, collect_rows(df)))
    expected = Counter(map(repr, rows))
    extra = sorted(actual - expected)
    missing = sorted(expected - actual)
    assert not extra and not missing, f"surplus: {extra[:2]}\nlacking: {missing[:2]}"


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert the plan has no Python UDF, Cartesian or nested loop join, or unpartitioned window."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("EvalPython|MapIn|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def evaluate(
    spark: SparkSession, column_fn, values: list, types: str = "string"
) -> list:
    """Apply a column function to each value, or to each tuple if there are several ``types``."""
    fields = [f"c{i} {data_type}" for i, data_type in enumerate(types.split(", "))]
    rows = values if len(fields) > 1 else [(value,) for value in values]
    df = spark.createDataFrame(rows, ", ".join(fields))
    result: Column = column_fn(*(df[name] for name in df.columns))
    return [value for (value,) in collect_rows(df.select(result))]


def csv_files(output_dir: str | Path) -> list[list[list[str]]]:
    """Read each part file under ``output_dir`` with Python's CSV reader, in path order."""
    files = []
    for path in sorted(Path(output_dir).rglob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            files.append(list(csv.reader(file)))
    return files


def read_csv_output(output_dir: str | Path) -> list[list[str]]:
    """Return the header followed by all records, asserting that every part file has that header."""
    files = csv_files(output_dir)
    assert all(file[0] == files[0][0] for file in files)
    return [files[0][0], *(record for file in files for record in file[1:])]


@dataclass(frozen=True)
class RecordingEndpoint:
    """Endpoint wrapper that logs each call to a file so tests can inspect what tasks sent."""

    folder: Path
    inner: Endpoint = ScriptedEndpoint()
    seconds_per_call: float = 0.0

    def connect(self) -> Send:
        send = self.inner.connect()

        def record_and_send(call: Call):
            start_ns = time.time_ns()
            time.sleep(self.seconds_per_call)
            entry = {
                **vars(call),
                "records": list(call.records),
                "ended": time.time_ns(),
            }
            path = self.folder / f"{start_ns}-{uuid.uuid4().hex}.call"
            path.write_text(json.dumps({**entry, "started": start_ns}))
            return send(call)

        return record_and_send

    def calls(self) -> list[dict]:
        """Return all recorded calls, ordered by start time."""
        return [
            json.loads(path.read_text()) for path in sorted(self.folder.glob("*.call"))
        ]

    def batches(self, column: str) -> list[list[str]]:
        """Return the values of ``column`` sent in each call."""
        return [[record[column] for record in call["records"]] for call in self.calls()]


def _spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_spark_type(duckdb_type[:-2])}>"
    if duckdb_type.startswith("STRUCT("):
        fields = (
            field.split(" ") for field in duckdb_type[len("STRUCT(") : -1].split(", ")
        )
        return f"struct<{','.join(f'{field}:{_spark_type(data_type)}' for field, data_type in fields)}>"
    return _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())
