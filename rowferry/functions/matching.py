"""Match and recode values using the source database's string comparison semantics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.functions.columns import constant_array


class RecodeRule(NamedTuple):
    """A value mapping rule. If several rules match, the lowest ``rule_id`` takes precedence."""

    rule_id: int
    from_value: str
    to_value: str | None


def normalize_for_match(text: Column) -> Column:
    """Normalize a string for comparison by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(text))


def matches(text: Column, values: Iterable[str], exact: bool = False) -> Column:
    """Check whether a string is in ``values``, returning false for null.

    Case and trailing spaces are ignored unless ``exact`` is set.
    """
    match_key, values = _normalize_operands(text, values, exact)
    return F.coalesce(match_key.isin(values), F.lit(False))


def find_matching_rule(
    text: Column, rules: Sequence[RecodeRule], exact: bool = False
) -> Column:
    """Return the matching rule as ``struct<rule_id, to_value>``, or null if none matches."""
    sorted_rules = sorted(rules, key=lambda rule: rule.rule_id)
    match_key, values = _normalize_operands(
        text, (rule.from_value for rule in sorted_rules), exact
    )
    rule_array = constant_array(
        (rule._asdict() for rule in sorted_rules),
        "struct<rule_id:bigint,to_value:string>",
    )
    return F.get(
        rule_array, F.array_position(constant_array(values), match_key).cast("int") - 1
    )


def recode(text: Column, rules: Sequence[RecodeRule], exact: bool = False) -> Column:
    """Apply a value mapping without chaining rules. Unmatched values and nulls are unchanged."""
    rule = find_matching_rule(text, rules, exact)
    return F.when(rule.isNull(), text).otherwise(rule["to_value"])


def first_true_index(conditions: Iterable[Column]) -> Column:
    """Return the 1-based index of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, index) for index, condition in enumerate(conditions, 1))
    )


def is_unset(flag: Column) -> Column:
    """Check whether an integer flag is 0 or null. Any other value counts as set."""
    return flag.isNull() | (flag == 0)


def _normalize_operands(
    text: Column, values: Iterable[str], exact: bool
) -> tuple[Column, list[str]]:
    if exact:
        return text, list(values)
    return normalize_for_match(text), [value.rstrip(" ").lower() for value in values]
