"""Incremental, linear-time Unicode normalisation of a base character and its combining marks.

Normalisation sorts marks by combining class, so a new mark may be inserted in the middle. The sort
is stable, and only the first few marks of each class can compose with the base, so only a short
prefix (the head) is normalised. Later marks go into per-class buffers and are never reordered.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import pairwise

from tokenizers.normalizers import NFD

# At most three marks compose with a base. The rest let the scan state converge before a buffer.
_HEAD_MARKS = 8

# Marks of the highest and lowest combining class, which swap unless a starter separates them.
_LAST_CLASS, _FIRST_CLASS = chr(0x345), chr(0x334)

# Transition function: (state, normalised character) -> (next state, count increment).
Step = Callable[[int, str], tuple[int, int]]


def classed_parts(char: str) -> list[tuple[str, int]]:
    """Decompose a character into (part, combining class) pairs using the tokenizer's NFD.

    The tokenizer's Unicode tables may be older than Python's. Marks unknown to it get class 0.
    """
    decompose = NFD().normalize_str

    def is_non_starter(part: str) -> bool:
        return not decompose(_LAST_CLASS + part + _FIRST_CLASS).startswith(_LAST_CLASS)

    return [
        (part, unicodedata.combining(part) * is_non_starter(part))
        for part in decompose(char)
    ]


@dataclass
class _MarkBuffer:
    """An append-only character buffer that caches scan progress for each start state."""

    chars: list[str] = field(default_factory=list)
    walked: dict[int, tuple[int, int, int]] = field(default_factory=dict)

    def walk(self, start_state: int, step: Step) -> tuple[int, int]:
        offset, state, total = self.walked.get(start_state, (0, start_state, 0))
        if offset < len(self.chars):
            for char in self.chars[offset:]:
                state, delta = step(state, char)
                total += delta
            self.walked[start_state] = len(self.chars), state, total
        return state, total


class MarkStack:
    """A base character and its marks. ``decompose`` is ``classed_parts``, optionally memoised."""

    def __init__(
        self,
        head: str,
        normalize: Callable[[str], str],
        decompose: Callable[[str], list[tuple[str, int]]],
    ) -> None:
        self._head = head
        self._normalize = normalize
        self._parts_of = decompose
        self._in_head: Counter[int] = Counter()
        self._queues: dict[int, _MarkBuffer] = {}
        self._stretches: list[_MarkBuffer] = []

    def add(self, char: str) -> None:
        """Append a combining character to the stack."""
        for part, combining_class in self._parts_of(char):
            if combining_class in self._queues:
                self._queues[combining_class].chars.append(part)
                continue
            if combining_class and self._in_head[combining_class] == _HEAD_MARKS:
                self._queues[combining_class] = _MarkBuffer([part])
            else:
                self._head += part
                self._in_head[combining_class] += 1
            self._stretches = []

    def walk(self, state: int, step: Step) -> tuple[int, int]:
        """Scan the normalised sequence with ``step`` and return the final state and total count."""
        self._stretches, total = self._stretches or self._lay_out(), 0
        for segment in self._stretches:
            state, delta = segment.walk(state, step)
            total += delta
        return state, total

    def _lay_out(self) -> list[_MarkBuffer]:
        """Split the normalised head, inserting each buffer after the last mark of its class."""
        normalized = self._normalize(self._head)
        class_ends = {
            self._parts_of(char)[0][1]: end for end, char in enumerate(normalized, 1)
        }
        buffers_by_offset = {
            class_ends[combining_class]: buffer
            for combining_class, buffer in self._queues.items()
        }
        segments = []
        for start, end in pairwise(sorted({0, *buffers_by_offset, len(normalized)})):
            segments += [
                _MarkBuffer(list(normalized[start:end])),
                buffers_by_offset.get(end, _MarkBuffer()),
            ]
        return segments
