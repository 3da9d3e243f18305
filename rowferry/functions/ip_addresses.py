"""Extract IP addresses, networks and netmasks from free text."""

from __future__ import annotations

from ipaddress import IPv4Network

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.functions.casts import is_full_match
from rowferry.functions.columns import constant_array

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}(?:/0?(?:3[0-2]|[12]?\d))?"

# An IPv6 address has eight groups, or at most seven when compressed with a single "::".
_GROUP = r"\p{XDigit}{1,4}+"
_OPTIONAL_GROUPS = rf"(?:{_GROUP}(?::{_GROUP}){{0,6}})?"
_COMPRESSED_IPV6 = rf"(?!(?::*+{_GROUP}){{8}}){_OPTIONAL_GROUPS}::{_OPTIONAL_GROUPS}"
_IPV6 = rf"(?:{_GROUP}(?::{_GROUP}){{7}}|{_COMPRESSED_IPV6})(?:/0?(?:12[0-8]|1[01]\d|[1-9]?\d))?"

_NETMASKS = [str(IPv4Network((0, length)).netmask) for length in range(8, 33)]


def extract_ip_addresses(text: Column) -> Column:
    """Extract tokens that fully match an IPv4 or IPv6 address, with an optional CIDR prefix."""
    tokens = F.regexp_extract_all(text, F.lit(r"[\w:./-]*[\w:/]"), 0)
    return F.filter(tokens, lambda token: is_full_match(token, f"{_IPV4}|{_IPV6}"))


def netmask_to_prefix_length(address: Column) -> Column:
    """Convert a netmask to its prefix length (8 to 32). Any other value becomes null."""
    position = F.array_position(constant_array(_NETMASKS), address)
    return F.when(position > 0, position + 7).cast("int")
