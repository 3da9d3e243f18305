import json
import os
from functools import cache
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowferry.llm import byte_pairs
from rowferry.llm.byte_pairs import Encoder, Vocabulary, encode_texts, merge_symbols
from rowferry.llm.jobs import token_digests
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import evaluate, collect_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
WORD_ENDS = TOKENIZER_DIR / "word_bpe_49k.json"
PLAIN = TOKENIZER_DIR / "byte_bpe_50k.json"
parametrize_tokenizers = pytest.mark.parametrize(
    "path", [WORD_ENDS, PLAIN], ids=["word ends", "plain"]
)

# Contractions, special tokens, and Unicode characters that compose, expand or count as whitespace.
EDGE_CASE_FRAGMENTS = [
    *"aeAÉßst'  \n\t!<|>1",
    *("'re", "'LL", "<|endoftext|>", "<|startoftext|>", "</w>", "aaaa", "tion"),
    *map(
        chr,
        (0x301, 0x338, 0x130, 0x3A3, 0x1100, 0x1161, 0x1C, 0x85, 0xA0, 0x2000, 0x1F600),
    ),
]


@cache
def coders(path: Path) -> tuple[Encoder, Tokenizer]:
    return Encoder(path.read_text(encoding="utf-8")), Tokenizer.from_file(str(path))


def reference_token_ids(path: Path, text: str | None) -> list[int]:
    return coders(path)[1].encode(text or "", add_special_tokens=False).ids


@given(
    ids=st.lists(st.integers(0, 2), min_size=1),
    pairs=st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), unique=True),
)
def test_merge_symbols_matches_naive_implementation(ids, pairs):
    merges = {pair: (rank, 3 + rank) for rank, pair in enumerate(pairs)}
    expected = list(ids)
    while candidates := [
        (merges[p], pos) for pos, p in enumerate(pairwise(expected)) if p in merges
    ]:
        (_, merged_id), pos = min(candidates)
        expected[pos : pos + 2] = [merged_id]
    assert merge_symbols(list(ids), merges) == expected


@parametrize_tokenizers
@settings(deadline=None, max_examples=500)
@given(text=st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text())
def test_encode_matches_reference_for_arbitrary_text(path, text):
    assert coders(path)[0].encode(text).tolist() == reference_token_ids(path, text)


@parametrize_tokenizers
def test_splitting_and_casing_match_reference_for_common_characters(path, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_MAX_REMEMBERED", 100)
    text = "".join(
        f"a{char}b {char}  {char}{char}\n" for char in map(chr, range(0x3100))
    )
    assert coders(path)[0].encode(text).tolist() == reference_token_ids(path, text)
    assert len(coders(path)[0]) <= 100


@parametrize_tokenizers
def test_encode_and_decode_match_reference_for_edge_cases(spark, path):
    vocabulary = Vocabulary.read(path)
    reference = coders(path)[1]
    texts = [*EDGE_CASE_TEXTS, *["It's  <|endoftext|> twice"] * 2, "ab" * 100_000]
    docs = with_conflicting_columns(documents(spark, texts)).withColumn(
        "token_ids", F.lit("mine")
    )
    encoded = encode_texts(docs, vocabulary)
    actual = encoded.select(
        "doc_id", "token_ids", vocabulary.decode(F.col("token_ids")), "row"
    )
    expected = [reference_token_ids(path, text) for text in texts]
    decoded = [reference.decode(ids, skip_special_tokens=False) for ids in expected]
    assert sorted(collect_rows(actual)) == list(
        zip(range(99), expected, decoded, ["mine"] * 99)
    )
    assert path == WORD_ENDS or decoded == [text or "" for text in texts]
    assert encode_texts(docs.limit(0), vocabulary).isEmpty()

    truncated_ids = reference_token_ids(path, "\U0001fae0")[:1]
    decoded_edge_cases = evaluate(
        spark,
        vocabulary.decode,
        [None, [-1, None, 10**6, 64], truncated_ids],
        "array<int>",
    )
    assert decoded_edge_cases == ["", "a", reference.decode(truncated_ids)]


def test_rejects_unsupported_tokenizer(tmp_path):
    definition = {
        **json.loads(PLAIN.read_text(encoding="utf-8")),
        "normalizer": {"type": "NFKC"},
    }
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        Vocabulary.read(tmp_path / "other.json")


def test_token_digests_match_reference(spark, generated_dir):
    expected = []
    for doc in pq.read_table(f"{generated_dir}/documents.parquet").to_pylist():
        ids = reference_token_ids(WORD_ENDS, doc["text"])
        texts = " ".join(map(str, ids)), coders(WORD_ENDS)[1].decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert sorted(collect_rows(token_digests(spark, generated_dir))) == sorted(expected)
