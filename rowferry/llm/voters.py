"""Lexicon and regex labeling functions that each flag a text as toxic or abstain.

A lexicon contains terms: lowercase words, and stems of three to eight characters such as
``idiot*``, which match any longer word with that prefix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowferry.llm.words import (
    NOT_ALPHANUMERIC,
    RaggedArray,
    sizes_to_offsets,
    ragged_arange,
    mix64,
    split_words,
)

STEM_LENGTHS = range(3, 9)

# Typographic quotes, dashes and spaces, which separate words like their ASCII equivalents.
_OTHER_SEPARATORS = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3011}]"

# Number of high hash bits used to prefilter terms before the exact lookup.
_SIEVE_BITS = 16


def hash_terms(terms: Sequence[str]) -> np.ndarray:
    """Return the 64-bit hash of each term. Stem hashes are odd."""
    words = pa.array([term.removesuffix("*") for term in terms], pa.large_string())
    sums, bounds = _prefix_hash_sums(words)
    return _encode_term_hashes(
        np.diff(sums[bounds]), np.array([term.endswith("*") for term in terms], bool)
    )


class TokenizedTexts:
    """A batch of texts, tokenized and hashed once for all voters. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array) -> None:
        self.raw = texts.fill_null("")
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(self.raw), _OTHER_SEPARATORS, " "
        )
        distinct_words, words = split_words(normalized, NOT_ALPHANUMERIC)
        self.n_words = words.sizes
        self._n_distinct = len(distinct_words)
        self._words = words.values.astype(np.intp)
        self._owners = words.owners

        # Expand each distinct word into its forms: the full word and each of its stems.
        sums, bounds = _prefix_hash_sums(distinct_words)
        lengths = np.diff(bounds)
        n_forms = 1 + np.clip(lengths - STEM_LENGTHS.start, 0, len(STEM_LENGTHS))
        form_idx = ragged_arange(n_forms)
        word_ids = np.repeat(np.arange(len(distinct_words)), n_forms)
        ends = bounds[word_ids] + np.where(
            form_idx > 0, STEM_LENGTHS.start + form_idx - 1, lengths[word_ids]
        )
        hashes = _encode_term_hashes(sums[ends] - sums[bounds[word_ids]], form_idx > 0)
        self._forms = RaggedArray(hashes, sizes_to_offsets(n_forms))
        self._word_of_form = word_ids
        self._high_bits = _high_bits(hashes)

    @cached_property
    def terms(self) -> np.ndarray:
        """The distinct term hashes in the batch. Needed for training, not for voting or scoring."""
        return np.unique(self._forms.values)

    def hits(self, lexicon: np.ndarray) -> np.ndarray:
        """Count the words in each text that match any term hash in ``lexicon``."""
        is_hit = np.zeros(self._n_distinct, bool)
        is_hit[self._word_of_form[self._find(lexicon)[0]]] = True
        return np.bincount(self._owners[is_hit[self._words]], minlength=len(self.raw))

    def counts(
        self, vocabulary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse term frequencies as arrays of text index, vocabulary index and count."""
        form_ids, vocab_ids = self._find(vocabulary)
        terms_per_word = np.bincount(
            self._word_of_form[form_ids], minlength=self._n_distinct
        )
        word_terms = RaggedArray(vocab_ids, sizes_to_offsets(terms_per_word))
        has_match = (terms_per_word > 0)[self._words]
        word_ids = self._words[has_match]
        text_ids = self._owners[has_match]
        n_matches = terms_per_word[word_ids]
        match_idx = np.repeat(word_terms.bounds[word_ids], n_matches) + ragged_arange(
            n_matches
        )
        pair_keys = (
            np.repeat(text_ids, n_matches) * len(vocabulary)
            + word_terms.values[match_idx]
        )
        pair_keys, term_counts = np.unique(pair_keys, return_counts=True)
        return *np.divmod(pair_keys, max(len(vocabulary), 1)), term_counts

    def _find(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the form index and vocabulary index of each word form in the vocabulary."""
        prefilter = np.zeros(1 << _SIEVE_BITS, bool)
        prefilter[_high_bits(vocabulary)] = True
        form_ids = np.flatnonzero(prefilter[self._high_bits])
        vocab_ids = pc.index_in(
            pa.array(self._forms.values[form_ids]), pa.array(vocabulary)
        )
        vocab_ids = vocab_ids.fill_null(-1).to_numpy()
        return form_ids[vocab_ids >= 0], vocab_ids[vocab_ids >= 0]


def _prefix_hash_sums(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return cumulative byte hashes at character boundaries, and each word's character offset.

    Any word prefix can be hashed as the difference of two of these sums.
    """
    _, offset_buffer, data_buffer = words.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(words) + 1)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        mix64((256 * ragged_arange(np.diff(offsets)) + data).view(np.uint64)),
        out=sums[1:],
    )
    char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return sums[char_starts], np.searchsorted(char_starts, offsets)


def _high_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> (64 - _SIEVE_BITS)).view(np.int64)


def _encode_term_hashes(sums: np.ndarray, is_stem: np.ndarray) -> np.ndarray:
    return (2 * sums + is_stem).view(np.int64)


@dataclass(frozen=True)
class LexiconVoter:
    """Flags a text if at least ``min_hits`` words, and ``min_share`` of all words, match ``terms``.

    ``terms`` may be strings or hashes precomputed with ``hash_terms``.
    """

    name: str
    terms: Sequence[str] | np.ndarray
    min_hits: int = 1
    min_share: float = 0.0

    def fires(self, texts: TokenizedTexts) -> np.ndarray:
        """Return a boolean vote for each text."""
        return texts.hits(self._hashes) >= np.maximum(
            self.min_hits, self.min_share * texts.n_words
        )

    @cached_property
    def _hashes(self) -> np.ndarray:
        return (
            self.terms if isinstance(self.terms, np.ndarray) else hash_terms(self.terms)
        )


@dataclass(frozen=True)
class RegexVoter:
    """Flags a text if an RE2 expression matches anywhere. Matching is linear in the text length."""

    name: str
    expression: str

    def fires(self, texts: TokenizedTexts) -> np.ndarray:
        """Return a boolean vote for each text."""
        return pc.match_substring_regex(texts.raw, self.expression).to_numpy(
            zero_copy_only=False
        )


Voter = LexiconVoter | RegexVoter

# Common abusive terms: English by category, then German, French and Spanish.
_INSULTS = "clown cretin dimwit idiot idiot* imbecil* jerk loser losers moron moron* scum scumbag"
_CONTEMPT = (
    "brainless disgusting dumb filthy garbage pathetic stupid trash ugly vile worthless"
)
_PROFANITY = (
    "asshol* bastard bitch bitch* bullshit crap dickhead fuck fuck* shit shitty"
)
_GERMAN = (
    "abschaum arschloch dummkopf mistkerl scheisse scheiße schlampe trottel vollidiot"
)
_FRENCH = "abrut* connard connasse crétin imbécil* merde ordure putain salaud salope"
_SPANISH = (
    "cabrón escoria estúpid* gilipollas imbécil imbéciles mierda pendej* puta subnormal"
)
_ABUSIVE_TERMS = " ".join([_INSULTS, _CONTEMPT, _PROFANITY, _GERMAN, _FRENCH, _SPANISH])
_INSULT_PATTERN = "|".join(f"{_INSULTS} {_CONTEMPT}".replace("*", "").split())

BUILT_IN_VOTERS: tuple[Voter, ...] = (
    LexiconVoter("insults", _INSULTS.split()),
    LexiconVoter("contempt", _CONTEMPT.split()),
    LexiconVoter("profanity", _PROFANITY.split()),
    LexiconVoter("German abuse", _GERMAN.split()),
    LexiconVoter("French abuse", _FRENCH.split()),
    LexiconVoter("Spanish abuse", _SPANISH.split()),
    LexiconVoter("repeated abuse", _ABUSIVE_TERMS.split(), min_hits=2),
    LexiconVoter("dense abuse", _ABUSIVE_TERMS.split(), min_share=0.01),
    RegexVoter(
        "name calling",
        rf"(?i)\byou(\Wre| are)? \W?((an?|so|such an?)\W+)?({_INSULT_PATTERN})",
    ),
    RegexVoter(
        "threat", r"(?i)\b(i|we)(\Wll| will|(\Wm| am) going to) (kill|hurt|beat) you\b"
    ),
    RegexVoter(
        "dismissal",
        r"(?i)\b(shut up|go to hell|drop dead|kill yourself|nobody likes you)\b",
    ),
    RegexVoter(
        "masked swearing", r"(?i)\b(f[*#]+c?k|f\*{3}|sh[*!1]t|b[*!1]tch|a[$*]{2}hole)"
    ),
    RegexVoter("shouting", r"([A-Z]{2,} ){2}[A-Z]{2,}!"),
)


def compute_votes(voters: Sequence[Voter], texts: TokenizedTexts) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per voter."""
    return np.column_stack([voter.fires(texts) for voter in voters])
