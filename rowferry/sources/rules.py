"""Lookup lists and value mappings that configure a migration."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from rowferry.functions.matching import RecodeRule
from rowferry.operators.frames import collect_bounded

RULE_SCHEMA = "rule_id bigint, rule_set string, from_value string, to_value string"

# Rules are maintained manually and inlined as query plan literals, so a larger table is an error.
MAX_RULES = 100_000

# Strings that databases, spreadsheets and DataFrame libraries use for missing values.
DEFAULT_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


@dataclass(frozen=True)
class Rules:
    """Configuration for classifying, recoding and cleaning records.

    Attributes:
        override_ids: IDs of clients treated as properties regardless of type.
        exclude_ids: IDs of clients that are never exported.
        company_types: Property types that identify an organisation.
        venue_types: Property types that identify a venue.
        type_map: Recode rules for property types.
        country_map: Recode rules for country names.
        export_headers: Display header for each column of the property export.
        null_tokens: Strings that represent a missing value. Always matched exactly.
        exact: Match the other lists and mappings exactly, instead of ignoring case and
            trailing spaces as the source database does.
    """

    override_ids: Sequence[str] = ()
    exclude_ids: Sequence[str] = ()
    company_types: Sequence[str] = ()
    venue_types: Sequence[str] = ()
    type_map: Sequence[RecodeRule] = ()
    country_map: Sequence[RecodeRule] = ()
    export_headers: Mapping[str, str] = field(default_factory=dict)
    null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS
    exact: bool = False

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> Rules:
        """Load the rules from a DataFrame matching ``RULE_SCHEMA``."""
        rows = collect_bounded(rules_df, MAX_RULES, "migration rules")
        rule_sets: dict[str, list[RecodeRule]] = defaultdict(list)
        for row in sorted(rows, key=lambda row: row.rule_id):
            rule_sets[row.rule_set].append(
                RecodeRule(row.rule_id, row.from_value, row.to_value)
            )

        def get_source_values(rule_set: str) -> list[str]:
            return [rule.from_value for rule in rule_sets[rule_set]]

        return cls(
            override_ids=get_source_values("override_id"),
            exclude_ids=get_source_values("exclude_id"),
            company_types=get_source_values("company_type"),
            venue_types=get_source_values("venue_type"),
            type_map=rule_sets["type_map"],
            country_map=rule_sets["country_map"],
            export_headers={
                name: header for _, name, header in rule_sets["export_header"] if header
            },
            null_tokens=get_source_values("null_token"),
        )
