import os
import random
import time
import tracemalloc
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowferry.llm import prefix_counter
from rowferry.llm.jobs import token_lengths
from rowferry.llm.prefix_counter import PrefixCounter
from rowferry.llm.token_counts import tokens_in_prefix, truncate, with_prefix_counts
from rowferry.storage import store
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_PATH = TOKENIZER_DIR / "word_bpe_49k.json"

# Contractions, special tokens, and characters that compose, reorder, expand or count as whitespace.
EDGE_CASE_FRAGMENTS = [
    *"aelnrstv'' \n!<|>=1",
    *("'re", "'ll", "<|endoftext|>", "<|startoftext|>", "</w>", "aaaa", "tion"),
    *map(
        chr,
        (
            0x301,
            0x323,
            0x338,
            0x344,
            0x130,
            0x3A3,
            0x1100,
            0x1161,
            0x11A8,
            0xB47,
            0xB3E,
        ),
    ),
    *map(chr, (0x1C, 0x85, 0x2000, 0xF73, 0x4E2D, 0x1F600)),
]

# Marks from several combining classes, some of which compose with letters or decompose.
COMBINING_MARKS = "".join(
    map(chr, (0x301, 0x302, 0x307, 0x313, 0x323, 0x338, 0x344, 0x345, 0xE49, 0xF73))
)


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(TOKENIZER_PATH.read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(str(TOKENIZER_PATH))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=4,
    )
)
def test_prefix_counts_match_tokenizer(counter, count, texts):
    tables = counter.tables(texts)
    for i, text in enumerate(texts):
        assert list(tables[i]) == [count(text[:end]) for end in range(len(text) + 1)]


@settings(deadline=None, max_examples=200)
@given(
    base=st.sampled_from(["", "'", "<", *"aEİαΩส"]),
    marks=st.text(COMBINING_MARKS, min_size=4),
)
def test_prefix_counts_match_tokenizer_for_combining_marks(counter, count, base, marks):
    text = f"{base}{marks}s{marks}"
    assert list(counter.tables([text])[0]) == [
        count(text[:end]) for end in range(len(text) + 1)
    ]


def test_long_combining_sequence_has_low_peak_memory(counter, count):
    text = "a" + COMBINING_MARKS[0] * 2000
    tracemalloc.start()
    try:
        prefix_counts = counter.tables([text])[0]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert prefix_counts[-1] == count(text) and peak_bytes < 16 << 20


@pytest.mark.parametrize("base", ["", "'", *"aÉİαส", "\N{HANGUL CHOSEONG KIYEOK}"])
def test_prefix_counts_match_tokenizer_for_long_combining_sequences(
    counter, count, base
):
    rng = random.Random(base)
    sequences = (
        "".join(rng.choices(rng.sample(COMBINING_MARKS, n), k=120))
        for n in (1, 2, 4, 10)
    )
    # The tokenizers library's Unicode tables predate U+1AC1; U+034F is never reordered.
    text = base + f"{chr(0x1AC1)}{chr(0x34F)}{base}".join(sequences)
    assert list(counter.tables([text])[0]) == [
        count(text[:end]) for end in range(len(text) + 1)
    ]


@pytest.mark.parametrize(
    "marks", [COMBINING_MARKS[0], COMBINING_MARKS], ids=["one mark", "mixed classes"]
)
def test_counts_100k_combining_marks_exactly_within_time_limit(counter, count, marks):
    text = "a" + "".join(random.Random(0).choices(marks, k=100_000))
    start_time = time.process_time()
    prefix_counts = counter.tables([text])[0]
    assert time.process_time() - start_time < 15
    assert all(
        prefix_counts[end] == count(text[:end]) for end in (777, 50_000, len(text))
    )


def test_state_cache_eviction_does_not_change_counts(counter, count, monkeypatch):
    monkeypatch.setattr(prefix_counter, "_MAX_STATES", 5)
    text = "Unforgettable counts, recomputed whenever memory's short"
    assert counter.tables([text])[0][-1] == counter.tables([text])[0][-1] == count(text)


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word-end marks"):
        PrefixCounter((TOKENIZER_DIR / "byte_bpe_50k.json").read_text(encoding="utf-8"))


def test_stored_prefix_counts_support_truncation_and_lookup(spark, count):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *["Internationalization isn't extraordinarily hard."] * 2,
    ]
    prefix_col = F.col("prefix_tokens")
    counts_df = store(
        with_prefix_counts(
            with_conflicting_columns(documents(spark, texts)), TOKENIZER_PATH
        )
    )
    result_df = counts_df.select(
        "text", truncate(F.col("text"), prefix_col, 3), tokens_in_prefix(prefix_col, 9)
    )
    assert counts_df.count() == len(texts)
    for text, truncated, n_tokens in collect_rows(result_df):
        assert n_tokens == count((text or "")[:9])
        if text is not None:
            assert truncated == max(
                text[:n] for n in range(len(text) + 1) if count(text[:n]) <= 3
            )


def test_handles_very_long_words_and_empty_input(spark, count):
    docs_df = documents(spark, ["ab" * 200_000])
    assert with_prefix_counts(docs_df, TOKENIZER_PATH).first().n_tokens == count(
        "ab" * 200_000
    )
    assert with_prefix_counts(docs_df.limit(0), TOKENIZER_PATH).isEmpty()


def test_token_lengths_job_matches_tokenizer(spark, generated_dir, count):
    docs = pq.read_table(f"{generated_dir}/documents.parquet").to_pylist()
    sizes = (
        (doc["doc_id"], len(doc["text"].encode()), count(doc["text"])) for doc in docs
    )
    expected = sorted((*row, row[-1] > 2048) for row in sizes)
    assert sorted(collect_rows(token_lengths(spark, generated_dir))) == expected
