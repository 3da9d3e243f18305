"""Read tokenizer definitions in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

from pathlib import Path

# Normalization and pre-tokenization rules for tokenizers with an end-of-word suffix.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_PRE_TOKENIZER_PATTERN = "|".join(
    [*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"]
)
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]

_MAX_BYTES = 64 << 20


def read_definition(path: str | Path) -> str:
    """Read a tokenizer file, which must be small enough to broadcast to the executors."""
    if Path(path).stat().st_size > _MAX_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    return Path(path).read_text(encoding="utf-8")


def parse_merge_pairs(config: dict) -> list[tuple[str, str]]:
    """Return the BPE merge pairs, highest priority first."""
    merges = config["model"]["merges"]
    return [
        tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in merges
    ]


def marks_word_ends(config: dict) -> bool:
    """Check for byte-level BPE that lowercases, drops whitespace and adds an end-of-word suffix."""
    normalizers = (config["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        bool(config["model"].get("end_of_word_suffix"))
        and [step["type"] for step in normalizers] == _NORMALIZERS
        and [step["type"] for step in pre_tokenizers] == ["Split", "ByteLevel"]
        and pre_tokenizers[0]["pattern"] == {"Regex": _PRE_TOKENIZER_PATTERN}
    )
