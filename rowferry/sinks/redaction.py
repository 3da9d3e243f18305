"""Redact cell values from error messages before they reach ledgers and logs.

A target may echo any part of a request in any format, so messages are not parsed. Instead, all cell
values go into an Aho-Corasick automaton, which finds their occurrences in one pass over the text.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from os.path import commonprefix
from xml.sax.saxutils import escape

import ahocorasick

from rowferry.sinks.endpoint import LENGTH_MISMATCH, Record

MASK = "***"

# Fixed messages from import methods and connections that never include record data.
KNOWN_ERROR_MESSAGES = (
    "bad character",
    "lead not found",
    "missing city",
    "missing key",
    "missing name",
    "missing proposal",
    "timed out",
    "unknown field",
    LENGTH_MISMATCH,
)

_SECRET_HEADER = re.compile(r"pass(word|phrase)|secret|token|api.?key", re.IGNORECASE)
_NO_ESCAPING_PATTERN = re.compile(r"[\w .,:;/@()+-]*", re.ASCII)
_DELIMITERS = ("''", '""', "><")

# Shorter values would cause false positives in ordinary text.
_MIN_SUBSTRING_LENGTH = 4

# Each automaton holds the prefixes of this many values, which bounds memory for calls of any size.
_VALUES_PER_PASS = 20_000
_PREFIX_LENGTH = 48

# A search string, and the number of context characters at each end that are left unmasked.
_SearchTerm = tuple[str, int]


@dataclass(frozen=True)
class MaskingPolicy:
    """Controls which parts of an error message are replaced with ``***``. The rest is unchanged.

    Every exact occurrence of a cell value of four or more characters is masked. Overlapping or
    adjacent matches are merged into a single mask.

    Attributes:
        exact_only: Mask only those exact matches. Otherwise, also mask stripped values and their
            Python, JSON or XML escaped forms; shorter values between quotes or tags; and any
            occurrence of a short password, token or key, identified by its header.
        stock_messages: Allowlist of complete messages that contain no record data and are not
            masked.
    """

    exact_only: bool = False
    stock_messages: Sequence[str] = KNOWN_ERROR_MESSAGES

    def is_stock(self, text: str) -> bool:
        """Return whether ``text`` is an allowlisted message that is never masked."""
        return text in self.stock_messages

    def apply(self, text: str, records: Iterable[Record]) -> str:
        """Mask the records' cell values in ``text``. The records may have different headers."""
        if self.is_stock(text):
            return text
        end_by_start: dict[int, int] = {}
        for terms in batched(self._sought(records, len(text)), _VALUES_PER_PASS):
            for start, end in _find_match_spans(text, set(terms)):
                end_by_start[start] = max(end, end_by_start.get(start, end))
        return _mask_spans(text, sorted(end_by_start.items()))

    def _sought(
        self, records: Iterable[Record], max_length: int
    ) -> Iterator[_SearchTerm]:
        for record in records:
            for header, cell in record.items():
                if not isinstance(cell, str) or not cell:
                    continue
                for variant in (
                    [cell] if self.exact_only else _get_escaped_variants(cell)
                ):
                    if len(variant) > max_length:
                        continue
                    if len(variant) >= _MIN_SUBSTRING_LENGTH:
                        yield variant, 0
                    elif not self.exact_only:
                        yield from _build_short_value_terms(header, variant)


def _get_escaped_variants(cell: str) -> set[str]:
    variants = {cell, cell.strip()} if cell.strip() else set()
    if not _NO_ESCAPING_PATTERN.fullmatch(cell):
        for unescaped in list(variants):
            variants |= {
                repr(unescaped)[1:-1],
                escape(unescaped),
                json.dumps(unescaped)[1:-1],
            }
            variants.add(json.dumps(unescaped, ensure_ascii=False)[1:-1])
    return variants


def _build_short_value_terms(header: str, value: str) -> list[_SearchTerm]:
    if _SECRET_HEADER.search(header):
        return [(value, 0)]
    return [(prefix + value + suffix, 1) for prefix, suffix in _DELIMITERS]


class _LazyPrefixTrie:
    """A lazily built trie of values that share a prefix, such as URLs or templated text."""

    def __init__(self) -> None:
        self.values: list[_SearchTerm] = []

    def candidates(self, text: str, start: int) -> Iterator[_SearchTerm]:
        """Yield terms that may match at ``start``, comparing only characters at branch points."""
        node = self
        while node and len(node.values) > 1:
            offset, terminal_values, children = node._fork
            yield from terminal_values
            node = children.get(text[start + offset : start + offset + 1])
        if node:
            yield from node.values

    @cached_property
    def _fork(self) -> tuple[int, list[_SearchTerm], dict[str, _LazyPrefixTrie]]:
        """The common prefix length, the values ending there, and child nodes by next character."""
        offset = len(commonprefix([value for value, _ in self.values]))
        children = defaultdict(_LazyPrefixTrie)
        for value, context_length in self.values:
            children[value[offset : offset + 1]].values.append((value, context_length))
        return offset, children.pop("", _LazyPrefixTrie()).values, children


def _find_match_spans(
    text: str, terms: Iterable[_SearchTerm]
) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of every match, excluding its context characters."""
    tries_by_prefix = defaultdict(_LazyPrefixTrie)
    for value, context_length in terms:
        tries_by_prefix[value[:_PREFIX_LENGTH]].values.append((value, context_length))
    automaton = ahocorasick.Automaton()
    for prefix, trie in tries_by_prefix.items():
        automaton.add_word(prefix, (len(prefix), trie))
    automaton.make_automaton()

    skip_until: dict[str, int] = {}
    for last_index, (prefix_length, trie) in automaton.iter(text):
        start = last_index + 1 - prefix_length
        for value, context_length in trie.candidates(text, start):
            if start < skip_until.get(value, 0):
                continue
            if text.startswith(value, start):
                yield start + context_length, start + len(value) - context_length
            else:
                # A periodic value partially matches at every repetition, so look ahead once.
                next_match = text.find(value, start, start + 2 * len(value))
                skip_until[value] = (
                    next_match if next_match >= 0 else start + len(value)
                )


def _mask_spans(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """Merge overlapping or adjacent spans and mask each one. ``spans`` must be sorted by start."""
    unmasked_parts, last_end = [], 0
    for start, end in spans:
        if start > last_end or not unmasked_parts:
            unmasked_parts.append(text[last_end:start])
        last_end = max(last_end, end)
    return MASK.join([*unmasked_parts, text[last_end:]])
