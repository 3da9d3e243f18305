"""Byte-pair encoding (BPE) and decoding, compatible with the ``tokenizers`` library.

A word's symbols are stored in a doubly linked list, and a priority queue holds the rank of every
mergeable adjacent pair. Entries invalidated by a merge stay in the queue and are skipped when
popped (lazy deletion), so encoding a word of n symbols takes O(n log n) time.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowferry.functions.columns import column, constant_array
from rowferry.llm.rows import pack, unpack
from rowferry.llm.tokenizer_files import (
    marks_word_ends,
    parse_merge_pairs,
    read_definition,
)
from rowferry.llm.words import sizes_to_offsets, text_chunks

# In a byte-level vocabulary, printable bytes map to themselves and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_SYMBOLS = [
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]

# Unicode whitespace, and Latin letters that behave the same in every Unicode version.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LATIN = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u017f"

# Tokens never cross the end of a word, or span its leading letters and a following ASCII character.
_PLAIN_WORD = re.compile(rf" ?[{_LATIN}]++")
_SEGMENT_PATTERN = re.compile(
    rf"{_PLAIN_WORD.pattern}(?![^\x00-\x7f])|[{_SPACE}]*+[^{_SPACE}]*+"
)

# Options that make a special token match other than by its exact string.
_MATCHING_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_MAX_REMEMBERED = 1 << 20
_MAX_CACHED_WORD_LENGTH = 32

# Maps a pair of adjacent token ids to (merge rank, merged token id).
Merges = Mapping[tuple[int, int], tuple[int, int]]


def merge_symbols(ids: list[int], merges: Merges) -> list[int]:
    """Apply BPE merges until none remain, lowest rank first and leftmost first on ties."""
    n = len(ids)
    prev_pos = list(range(-1, n))
    next_pos = list(range(1, n + 1))
    pending = [*map(merges.get, pairwise(ids)), None]
    heap = [merge[0] * n + pos for pos, merge in enumerate(pending) if merge]
    heapify(heap)
    while heap:
        rank, pos = divmod(heappop(heap), n)
        merge = pending[pos]
        if merge is None or merge[0] != rank:
            continue
        removed_pos, left = next_pos[pos], prev_pos[pos]
        right = next_pos[pos] = next_pos[removed_pos]
        merged_id = ids[pos] = merge[1]
        ids[removed_pos] = pending[removed_pos] = None
        prev_pos[right] = pos
        merge = pending[pos] = (
            merges.get((merged_id, ids[right])) if right < n else None
        )
        if merge:
            heappush(heap, merge[0] * n + pos)
        if left >= 0:
            merge = pending[left] = merges.get((ids[left], merged_id))
            if merge:
                heappush(heap, merge[0] * n + left)
    return [token_id for token_id in ids if token_id is not None]


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` JSON file of a byte-level BPE, plain or lower-casing with word-end marks."""

    definition: str
    tokens: Sequence[str | None]
    marks_word_ends: bool

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a tokenizer file on the driver, raising ``ValueError`` for unsupported types."""
        definition = read_definition(path)
        settings = json.loads(definition)
        if not _is_supported(settings):
            raise ValueError(
                f"{path} is not a plain byte-level BPE, nor one with word-end marks"
            )
        id_to_token = {
            token_id: token for token, token_id in settings["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in settings["added_tokens"]
        }
        tokens = [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        return cls(definition, tokens, marks_word_ends(settings))

    def decode(self, token_ids: Column) -> Column:
        """Decode an array of token ids to text by vocabulary lookup, without a Python UDF.

        A plain vocabulary restores the original text, with U+FFFD for incomplete UTF-8 sequences.
        A vocabulary with end-of-word markers loses case and spacing, and decodes to space-separated
        tokens. Null and unknown ids are skipped, and a null array decodes to an empty string.
        """
        token_strings = self.tokens
        if not self.marks_word_ends:
            symbol_to_hex = {
                symbol: f"{byte:02x}" for byte, symbol in enumerate(_BYTE_SYMBOLS)
            }
            token_strings = [
                token and "".join(map(symbol_to_hex.get, token))
                for token in token_strings
            ]
        token_lookup = constant_array(token_strings)
        tokens = F.transform(token_ids, lambda token_id: F.get(token_lookup, token_id))
        if self.marks_word_ends:
            return F.concat_ws(" ", tokens)
        return F.make_valid_utf8(F.unhex(F.concat_ws("", tokens)).cast("string"))


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, *, text_column: str = "text"
) -> DataFrame:
    """Tokenize each row's text into ``token_ids``, replacing any existing column with that name.

    No tokens are inserted, and there is no padding or truncation at any text or word length.
    Special token strings are encoded as their token ids. Null and empty texts produce an empty
    array. Duplicate rows are preserved, empty input gives empty output, and there is no shuffle.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers retain the broadcast value, so the encoder's word cache is reused across tasks.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for texts in text_chunks(batches):
            ids = [encoder.encode(text or "") for text in texts.to_pylist()]
            yield pa.ListArray.from_arrays(
                sizes_to_offsets(list(map(len, ids))), np.concatenate(ids)
            )

    # Mark the UDF nondeterministic, or Spark would inline and rerun it in each downstream filter.
    encoded_df = pack(docs, ids=encode.asNondeterministic()(column(text_column)))
    return unpack(encoded_df, token_ids=F.col("ids"))


class Encoder(dict):
    """A BPE encoder that memoizes each word's packed token ids in a size-bounded cache."""

    def __init__(self, definition: str) -> None:
        settings = json.loads(definition)
        vocab = settings["model"]["vocab"]
        word_suffix = settings["model"]["end_of_word_suffix"] or ""
        self._merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(parse_merge_pairs(settings))
        }
        self._inner = [vocab[symbol] for symbol in _BYTE_SYMBOLS]
        self._last = [vocab[symbol + word_suffix] for symbol in _BYTE_SYMBOLS]
        self._to_bytes = {
            ord(symbol): byte for byte, symbol in enumerate(_BYTE_SYMBOLS)
        }
        self._specials = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        patterns_longest_first = map(re.escape, sorted(self._specials, reverse=True))
        self._special = re.compile(f"({'|'.join(patterns_longest_first) or '(?!)'})")

        # Beyond Latin letters, use the library's Unicode tables for casing and character classes.
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as an array of token ids."""
        return np.frombuffer(
            b"".join(map(self.__getitem__, _SEGMENT_PATTERN.findall(text))), np.int32
        )

    def __missing__(self, segment: str) -> bytes:
        if not _PLAIN_WORD.fullmatch(segment):
            packed_ids = b"".join(self._mixed(segment))
        elif self._normalizer is None:
            packed_ids = self._piece(segment.encode())
        elif segment == (normalized := f" {segment.lstrip().lower()}"):
            packed_ids = self._piece(segment[1:].encode())
        else:
            packed_ids = self[normalized]
        if len(self) >= _MAX_REMEMBERED:
            self.clear()
        if len(segment) <= _MAX_CACHED_WORD_LENGTH:
            self[segment] = packed_ids
        return packed_ids

    def _mixed(self, segment: str) -> Iterator[bytes]:
        for part in self._special.split(segment):
            if part in self._specials:
                yield array("i", [self._specials[part]]).tobytes()
                continue
            normalized = (
                part
                if self._normalizer is None
                else self._normalizer.normalize_str(part)
            )
            for piece, _ in self._splitter.pre_tokenize_str(normalized):
                yield self._piece(piece.translate(self._to_bytes).encode("latin-1"))

    def _piece(self, data: bytes) -> bytes:
        ids = [*map(self._inner.__getitem__, data[:-1]), self._last[data[-1]]]
        return array("i", merge_symbols(ids, self._merges)).tobytes()


def _is_supported(settings: dict) -> bool:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    is_plain = (
        settings["normalizer"] is None
        and not model.get("end_of_word_suffix")
        and pre_tokenizer.get("type")
        == (settings["decoder"] or {}).get("type")
        == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )
    special_tokens = settings["added_tokens"]
    return (
        model.get("type") == "BPE"
        and (is_plain or (marks_word_ends(settings) and settings["decoder"] is None))
        and all(
            re.fullmatch(r"[<\[][!-~]+", token["content"]) for token in special_tokens
        )
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token[option] for token in special_tokens for option in _MATCHING_OPTIONS
        )
    )
