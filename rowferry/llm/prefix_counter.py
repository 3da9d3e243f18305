"""Compute the exact BPE token count of every prefix of a text using dynamic programming.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of that pair's text (van Antwerpen and Neubeck, "So many tokens, so little time", 2024). Of the
tokens ending at a given position, exactly one can therefore follow the last token of the preceding
prefix, and the count at that position is the prefix's count plus one. A prefix that ends mid-word
has the end-of-word suffix on its last token, so the same rule is applied to the suffixed tokens.

The recurrence looks back at most one token length, so states recur across words and each transition
is computed once and cached. The words in a batch are then processed in vectorised form, one
character position at a time.
"""

from __future__ import annotations

import json
import marshal
import re
import unicodedata
from collections.abc import Callable, Hashable, Sequence
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rowferry.llm.mark_stacks import MarkStack, classed_parts
from rowferry.llm.tokenizer_files import (
    CONTRACTIONS,
    marks_word_ends,
    parse_merge_pairs,
)
from rowferry.llm.words import RaggedArray, sizes_to_offsets

_CONTRACTION_PREFIXES = ("'r", "'v", "'l")

# Code points below this one never combine with the preceding character. From here on, combining
# marks do, as do Hangul vowels and final consonants.
_FIRST_COMBINING = 0x300
_HANGUL_COMBINING_JAMO = range(0x1161, 0x11C3)

# A character other than a combining mark composes with at most this many preceding characters.
_CLUSTER_CONTEXT = 3

# A base character and its combining marks are cached as one transition up to this length.
_MAX_STEP_LENGTH = 4

# This marshal format version serialises equal values to identical bytes.
_CANONICAL = 2

_MAX_STATES = 1 << 19
_MAX_REMEMBERED = 1 << 18
_MAX_VECTORIZED_WORD_LENGTH = 64
_CODE_POINTS = 1 << 21

# Candidate starts of the last token, as (symbols since the start, previous token, previous count).
_Starts = tuple[tuple[str, str, int], ...]

# Everything later counts depend on: the character class that continues the current pre-token, its
# candidate starts, any partial contraction, and the count before that contraction. Counts in a
# state are relative to the token count of the text so far.
_State = tuple[str, _Starts, str, int]
_BETWEEN_PIECES: _State = ("", (), "", 0)


class _BoundedCache(dict):
    """Memoises a single-argument function. The cache is cleared once it holds ``limit`` entries."""

    __slots__ = ("_compute", "_limit")

    def __init__(
        self, compute: Callable[[Any], Any], limit: int = _MAX_REMEMBERED
    ) -> None:
        self._compute, self._limit = compute, limit

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class PrefixCounter:
    """Counts as the ``tokenizers`` library does for a lower-casing BPE with word-end marks.

    ``definition`` is the content of the tokenizer's JSON file. No special tokens are added, and
    their strings in a text count as one token each.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        if not marks_word_ends(config):
            raise ValueError(
                "only a lower-casing byte BPE with word-end marks is supported"
            )
        model = config["model"]
        self._ranks = {
            pair: rank for rank, pair in enumerate(parse_merge_pairs(config))
        }
        self._word_end = model["end_of_word_suffix"]
        self._tokens = set(model["vocab"])
        stripped_tokens = {token.removesuffix(self._word_end) for token in self._tokens}
        self._unfinished = {
            token[:end] for token in stripped_tokens for end in range(1, len(token))
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

        # Use the library's own Unicode tables for casing, composition and character classes.
        tokenizer = Tokenizer.from_str(definition)
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

        self._parts = _BoundedCache(classed_parts)
        self._joining = _BoundedCache(self._joins)
        self._neighbours = _BoundedCache(self._are_neighbours)
        self._forget_steps()

    def tables(self, texts: Sequence[str]) -> RaggedArray:
        """For each text, return the token count of ``text[:i]`` for ``0 <= i <= len(text)``."""
        if self._n_steps > 3 * _MAX_STATES or len(self._states) > _MAX_STATES:
            self._forget_steps()
        # The space before each text represents its empty prefix.
        joined = "".join(f" {text}" for text in texts)
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        starts = (
            np.flatnonzero((code_points == ord(" ")) | (code_points == ord("\n"))) + 1
        )
        ends = np.append(starts, len(code_points) + 1)[1:] - 1

        needs_fallback = ends - starts > _MAX_VECTORIZED_WORD_LENGTH
        needs_fallback[
            np.searchsorted(
                starts, self._irregular_places(joined, code_points), "right"
            )
            - 1
        ] = True
        deltas = self._gains_abreast(
            code_points, starts[~needs_fallback], ends[~needs_fallback]
        )
        for start, end in zip(
            starts[needs_fallback].tolist(), ends[needs_fallback].tolist()
        ):
            deltas[start:end] = self._word_gains(joined[start:end])

        sizes = np.array([len(text) + 1 for text in texts], np.int64)
        totals = deltas.cumsum(out=deltas)
        offsets = sizes_to_offsets(sizes)
        return RaggedArray(totals - np.repeat(totals[offsets[:-1]], sizes), offsets)

    def _irregular_places(self, text: str, code_points: np.ndarray) -> np.ndarray:
        """Return the positions of potential combining characters and of special token starts."""
        candidates = np.flatnonzero(code_points >= _FIRST_COMBINING)
        combining = [
            code_point
            for code_point in np.unique(code_points[candidates]).tolist()
            if _may_combine(code_point)
        ]
        special_starts = [match.start() for match in self._special.finditer(text)]
        return np.append(
            candidates[np.isin(code_points[candidates], combining)],
            np.array(special_starts, np.int64),
        )

    def _gains_abreast(
        self, code_points: np.ndarray, places: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute token count deltas for many words at once, from offsets ``places`` to ``ends``.

        Each distinct transition is looked up only once per iteration.
        """
        deltas = np.zeros(len(code_points), np.int32)
        states = np.zeros(len(places), np.int64)
        while (is_active := places < ends).any():
            places = places[is_active]
            ends = ends[is_active]
            states = states[is_active]
            transitions = pa.array(
                states * _CODE_POINTS + code_points[places]
            ).dictionary_encode()
            source_states, input_codes = np.divmod(
                transitions.dictionary.to_numpy(), _CODE_POINTS
            )
            caches = map(self._steps.__getitem__, map(chr, input_codes.tolist()))
            next_states = [
                cache[source] for cache, source in zip(caches, source_states.tolist())
            ]
            transition_indices = transitions.indices.to_numpy()
            deltas[places] = np.array(
                [self._last_gain[state] for state in next_states]
            )[transition_indices]
            places = places + 1
            states = np.array(next_states)[transition_indices]
        return deltas

    def _word_gains(self, word: str) -> list[int]:
        """Return each character's token count delta. Partial special tokens count as plain text."""
        deltas, offset = [], 0
        while match := self._special.search(word, offset):
            deltas += self._text_gains(word[offset : match.end() - 1])
            deltas.append(1 - sum(deltas[match.start() :]))
            offset = match.end()
        return deltas + self._text_gains(word[offset:])

    def _text_gains(self, text: str) -> list[int]:
        """Return each character's token count delta for plain text.

        A combining mark replays the previous transition with the mark included.
        """
        deltas = []
        transitions = self._steps
        last_delta = self._last_gain
        combines = self._joining
        base_state = state = 0
        cluster = ""
        for char in text:
            if (
                ord(char) < _FIRST_COMBINING
                or not combines[cluster[-_CLUSTER_CONTEXT:] + char]
            ):
                base_state = state
                cluster = char
                state = transitions[char][state]
                deltas.append(last_delta[state])
                continue
            if len(cluster) <= 1:
                previous_total, stack = last_delta[state], None
            if len(cluster) < _MAX_STEP_LENGTH:
                state = transitions[cluster + char][base_state]
                total = last_delta[state]
            else:
                stack = stack or MarkStack(
                    cluster, self._normalize, self._parts.__getitem__
                )
                stack.add(char)
                state, total = stack.walk(base_state, self._take_step)
            cluster = (cluster + char)[-_MAX_STEP_LENGTH:]
            deltas.append(total - previous_total)
            previous_total = total
        return deltas

    def _take_step(self, state: int, char: str) -> tuple[int, int]:
        state = self._steps[char][state]
        return state, self._last_gain[state]

    def _joins(self, text: str) -> bool:
        """Return whether the last character can change how the preceding ones are normalised."""
        if self._parts[text[-1]][0][1]:
            return True
        normalized_separately = self._normalize(text[:-1]) + self._normalize(text[-1])
        return not text[-1].isspace() and self._normalize(text) != normalized_separately

    def _forget_steps(self) -> None:
        """Reset the state table and transition cache.

        Each state has an integer id and is serialised with the delta of the transition into it.
        """
        self._states = [marshal.dumps((0, _BETWEEN_PIECES), _CANONICAL)]
        self._numbers = {self._states[0]: 0}
        self._last_gain = [0]
        self._steps = _BoundedCache(self._steps_for)
        self._n_steps = 0

    def _steps_for(self, cluster: str) -> _BoundedCache:
        characters = [
            (char, *self._classify(char)) for char in self._normalize(cluster)
        ]
        return _BoundedCache(partial(self._step, characters), _MAX_STATES)

    def _step(self, characters: list[tuple[str, str, str]], state_id: int) -> int:
        total = 0
        state = marshal.loads(self._states[state_id])[1]
        for character in characters:
            state, delta = self._append(state, *character)
            total += delta
        key = marshal.dumps((total, state), _CANONICAL)
        if key not in self._numbers:
            self._numbers[key] = len(self._states)
            self._states.append(key)
            self._last_gain.append(total)
        self._n_steps += 1
        return self._numbers[key]

    def _append(
        self, state: _State, char: str, char_class: str, symbols: str
    ) -> tuple[_State, int]:
        """Append a normalised character to the current pre-token, or start a new one with it."""
        current_class, starts, contraction, count_before_contraction = state
        continues = char_class != "" and char_class == current_class
        if not continues:
            starts = (("", "", 0),)
        if contraction + char in CONTRACTIONS:
            char_class, symbols, starts = (
                "",
                contraction + char,
                (("", "", count_before_contraction),),
            )
        if contraction + char in _CONTRACTION_PREFIXES:
            contraction += char
        else:
            contraction = "'" if char == "'" and not continues else ""
            count_before_contraction = 0

        total = 0
        for symbol in symbols:
            starts, total = self._advance(starts, symbol)
        starts = tuple(
            [
                (text, token, count - total)
                for text, token, count in starts
                if char_class
            ]
        )
        return (
            char_class,
            starts,
            contraction,
            count_before_contraction - total if contraction else 0,
        ), total

    def _advance(self, starts: _Starts, symbol: str) -> tuple[_Starts, int]:
        """Consume one symbol and return the new starts and the token count if the word ends here."""
        tokens = self._tokens
        is_valid_pair = self._neighbours
        active_starts = []
        for text, previous, count in starts:
            text += symbol
            suffixed = text + self._word_end
            if text in tokens and is_valid_pair[f"{previous} {text}"]:
                new_start = ("", text, count + 1)
            if suffixed in tokens and is_valid_pair[f"{previous} {suffixed}"]:
                total = count + 1
            if text in self._unfinished:
                active_starts.append((text, previous, count))
        return (*active_starts, new_start), total

    def _are_neighbours(self, pair: str) -> bool:
        """Return whether BPE-merging two tokens' symbols reproduces them. The first may be empty."""
        *parts, last = pair.removesuffix(self._word_end).replace(" ", "")
        parts.append(last + self._word_end if pair.endswith(self._word_end) else last)
        ranks = self._ranks
        while merges := [
            (ranks[bigram], i)
            for i, bigram in enumerate(pairwise(parts))
            if bigram in ranks
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == pair.lstrip(" ").split(" ")

    def _classify(self, char: str) -> tuple[str, str]:
        """Return the class of pre-token a character can continue, if any, and its byte symbols."""
        pre_tokens = self._split(char)
        if not pre_tokens:
            return "", ""
        class_examples = {"letters": "a", "signs": "!"}
        char_class = next(
            (
                name
                for name, example in class_examples.items()
                if len(self._split(example + char)) == 1
            ),
            "",
        )
        return char_class, pre_tokens[0][0]


def _may_combine(code_point: int) -> bool:
    """Return whether a code point may combine with the preceding character.

    Code points unassigned in Python's Unicode tables are included, as ``tokenizers`` may treat them
    as combining marks.
    """
    return code_point in _HANGUL_COMBINING_JAMO or unicodedata.category(
        chr(code_point)
    ) in ("Mn", "Mc", "Cn")
