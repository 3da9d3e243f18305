"""The source tables of a CRM migration."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.text import is_missing
from rowferry.operators.frames import collect_bounded, string_columns
from rowferry.operators.merge import latest_per_key
from rowferry.sources.csv_files import parse_csv
from rowferry.sources.extract import Extract
from rowferry.sources.rules import MAX_RULES, RULE_SCHEMA, Rules
from rowferry.storage import exists

# The key column of each extract that is stored as a table.
EXTRACT_KEYS = {
    "lead_client": "crm_client_id",
    "lead_person": "crm_person_id",
    "lead_history": "crm_history_id",
    "proposal": "crm_proposal_id",
    "proposal_line": "crm_line_id",
}

_HEADER_SCHEMA = "header_id bigint, layout string, column_name string, header string"


class CrmSource:
    """Reads CRM tables from a folder, each stored as a ``<name>.parquet`` file or subfolder."""

    def __init__(
        self, spark: SparkSession, data_dir: str, rules: Rules | None = None
    ) -> None:
        self.spark = spark
        self._rules = rules
        self.data_dir = data_dir
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a source table without any transformations."""
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(self._path(name))
        return self._tables[name]

    @property
    def rules(self) -> Rules:
        """The rules passed to the constructor, falling back to the ``migration_rule`` table."""
        if self._rules is None:
            reader = self.spark.read.schema(RULE_SCHEMA)
            self._rules = Rules.from_table(reader.parquet(self._path("migration_rule")))
        return self._rules

    @cached_property
    def layouts(self) -> dict[str, dict[str, str]]:
        """An ordered mapping of column names to target headers for each layout.

        Loaded from the ``display_header`` table, and empty if that table does not exist.
        """
        path, layouts = self._path("display_header"), {}
        if exists(self.spark, path):
            df = self.spark.read.schema(_HEADER_SCHEMA).parquet(path)
            for _, layout, name, header in sorted(
                collect_bounded(df, MAX_RULES, "headers")
            ):
                layouts.setdefault(layout, {}).setdefault(name, header)
        return layouts

    def layout(self, name: str) -> dict[str, str]:
        """Return the named layout, or raise ``ValueError`` if it does not exist."""
        if name not in self.layouts:
            raise ValueError(f"display_header has no layout {name}")
        return self.layouts[name]

    def is_missing(self, name: str) -> Column:
        """Return a predicate for whether a column is null or one of the rules' null tokens."""
        return is_missing(F.col(name), self.rules.null_tokens)

    def raw_extract(self, name: str, *keep: str) -> Extract:
        """Return an extract of a table's raw string columns, passing through those in ``keep``."""
        df = self.table(name)
        return Extract.from_table(df, ["file_pos"], string_columns(df), keep=keep)

    def extract(self, name: str, *keep: str) -> Extract:
        """Return ``raw_extract`` with missing values converted to null."""
        return self.raw_extract(name, *keep).with_nulls(self.rules.null_tokens)

    def file_records(self, entity: str | None = None) -> DataFrame:
        """Return the raw records of the source CSV files, optionally filtered by entity."""
        files_df = self.table("extract_file")
        return parse_csv(
            files_df if entity is None else files_df.filter(F.col("entity") == entity)
        )

    def file_extract(self, entity: str | None = None) -> Extract:
        """Return the parseable records of the source CSV files, with missing values as null."""
        return Extract.from_records(self.file_records(entity)).with_nulls(
            self.rules.null_tokens
        )

    def leads(self, *columns: str) -> DataFrame:
        """Return ``file_pos`` and ``columns`` from the latest record for each lead id."""
        valid_df = self.table("lead_client").filter(~self.is_missing("crm_client_id"))
        leads_df = valid_df.select("crm_client_id", "file_pos", *columns)
        return latest_per_key(leads_df, ["crm_client_id"], ["file_pos"])

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
