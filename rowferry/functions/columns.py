"""Column naming helpers and expressions that have no single Spark built-in."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a top-level column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def constant_array(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal, sent to the JVM as a single JSON string regardless of its size."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, which unlike ``/`` is exact for every bigint."""
    return F.call_function("div", dividend, F.lit(divisor))


def collect_ordered(value: Column | str, position: Column | str) -> Column:
    """Aggregate a group of bounded size into an array, sorted by a unique ``position``."""
    pairs = F.named_struct(F.lit("position"), position, F.lit("value"), value)
    return F.sort_array(F.collect_list(pairs))["value"]


def to_column_name(header: str) -> str:
    """Convert a header to a column name, e.g. ``CRM Lead ID`` to ``crm_lead_id``."""
    return header.lower().replace(" ", "_")


def distinct_names(names: Sequence[str], key: Callable[[str], str] = str) -> list[str]:
    """Rename duplicates of ``X`` to ``X.1``, ``X.2`` and so on, skipping names already in use.

    Names are compared after applying ``key``.
    """
    used_keys = {key(name) for name in names}
    names_by_key: dict[str, str] = {}
    for name in names:
        if key(name) in names_by_key:
            candidates = (f"{name}.{suffix}" for suffix in count(1))
            name = next(
                candidate for candidate in candidates if key(candidate) not in used_keys
            )
            used_keys.add(key(name))
        names_by_key[key(name)] = name
    return list(names_by_key.values())
