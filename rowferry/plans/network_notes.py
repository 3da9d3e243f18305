"""Parse the free-text network fields entered by technicians into structured records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions import ip_addresses
from rowferry.functions.text import is_missing, strip
from rowferry.sources.crm import CrmSource
from rowferry.sources.rules import DEFAULT_NULL_TOKENS

NETWORK_FIELDS = ("device_locations", "ip_info", "isp_info")

# A line that starts with "and" continues the previous entry.
_LINE_CONTINUATION = r"(?i)[\r\n]++(?=\h*+and\h)"
_ENTRY_DELIMITER = r"[;\r\n]"
_WHITESPACE = r"[\x00-\x20\h\x{200B}]+"

# A label ends at the first colon, unless that colon is part of an IPv6 address.
_LABEL = r"\A(?!\p{XDigit}{0,4}:\p{XDigit}{0,4}:)([^:]*+):"

# Patterns that classify an entry by its label, or by its text if it has no label.
_MASK_LABEL = r"(?i)mask"
_PROVIDER_LABEL = r"(?i)\b(isp|provider|carrier)\z"
_PHONE_LABEL = r"(?i)\b(support|phone|tel|hotline)\b"
_ACCOUNT_LABEL = r"(?i)\b(account|acct|circuit)\b"
_REMARK = r"(?i)\A(ask|call|check|contact|see|no|none|not|unknown|tbd|todo)\b"


def parse_network_records(
    df: DataFrame, keys: Sequence[str] = ("client_id",)
) -> DataFrame:
    """Return one row per item parsed from ``NETWORK_FIELDS``, with the ``keys`` of its source row.

    ``record_kind`` determines which columns are populated: a ``device`` has an optional
    ``location``; an IPv4 or IPv6 ``address`` has an optional ``prefix_length``, which a ``netmask``
    always has; a ``provider`` has a name; a ``support_phone`` or ``account`` has a ``number``.
    Remarks and invalid addresses or masks are marked ``unparsed``. ``entry`` holds the source text,
    and ``label`` holds the part before the colon.
    """
    source = F.col("source_column")
    label = F.col("label")
    value = F.col("value")
    entries = _explode_entries(df, keys).withColumns(
        {
            "label": _trim_to_null(F.regexp_extract("entry", _LABEL, 1)),
            "value": _trim_to_null(F.regexp_replace("entry", _LABEL, "")),
        }
    )
    networks = F.when(source == "ip_info", ip_addresses.extract_ip_addresses(value))
    items = entries.select(
        "*", F.posexplode_outer(networks).alias("item_no", "network")
    )

    address = F.lower(F.substring_index("network", "/", 1))
    mask_length = ip_addresses.netmask_to_prefix_length(address)
    is_invalid_mask = F.coalesce(
        label.rlike(_MASK_LABEL), F.lit(False)
    ) | address.startswith("255.")
    is_name = value.rlike(r"\A[\p{L}\p{N}].*\p{L}") & ~value.rlike(_REMARK)
    is_isp = source == "isp_info"
    has_digit = value.rlike(r"\d")
    record_kind = (
        F.when(mask_length.isNotNull(), "netmask")
        .when(~is_invalid_mask, "address")
        .when(
            (source == "device_locations") & F.nvl2(label, value.isNotNull(), is_name),
            "device",
        )
        .when(is_isp & label.rlike(_PHONE_LABEL) & has_digit, "support_phone")
        .when(is_isp & label.rlike(_ACCOUNT_LABEL) & has_digit, "account")
        .when(
            is_isp & (label.isNull() | label.rlike(_PROVIDER_LABEL)) & is_name,
            "provider",
        )
        .otherwise("unparsed")
    )

    def when_kind(kinds: str, expr: Column) -> Column:
        return F.when(F.col("record_kind").isin(*kinds.split()), expr)

    prefix_length = F.coalesce(
        mask_length, F.regexp_extract("network", "/(.*)", 1).try_cast("int")
    )
    return items.withColumn("record_kind", record_kind).select(
        *(*keys, "source_column", "entry_no"),
        F.coalesce("item_no", F.lit(0)).alias("item_no"),
        "record_kind",
        when_kind("device", F.coalesce(label, value)).alias("device"),
        when_kind("device", F.when(label.isNotNull(), value)).alias("location"),
        when_kind("address netmask", address).alias("address"),
        when_kind("address netmask", prefix_length).alias("prefix_length"),
        when_kind("provider", F.trim(F.regexp_extract(value, r"[^,(]*", 0))).alias(
            "provider"
        ),
        when_kind("support_phone account", value).alias("number"),
        "label",
        "entry",
    )


def parse_network_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the plain-text network fields of the property export into records."""
    return parse_network_records(CrmSource(spark, data_dir).table("crm_client"))


def parse_network_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the technicians' network sheets into records. A client can have multiple sheets."""
    return parse_network_records(
        CrmSource(spark, data_dir).table("network_sheet"), ["sheet_id", "client_id"]
    )


def _explode_entries(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    fields = df.unpivot(list(keys), list(NETWORK_FIELDS), "source_column", "text")
    entries = F.split(
        F.regexp_replace("text", _LINE_CONTINUATION, " "), _ENTRY_DELIMITER
    )
    normalized = F.transform(
        entries, lambda text: strip(F.regexp_replace(text, _WHITESPACE, " "))
    )
    non_missing = F.filter(
        normalized, lambda text: ~is_missing(text, DEFAULT_NULL_TOKENS)
    )
    return fields.select(
        *keys, "source_column", F.posexplode(non_missing).alias("entry_no", "entry")
    )


def _trim_to_null(text: Column) -> Column:
    return F.nullif(F.trim(text), F.lit(""))
