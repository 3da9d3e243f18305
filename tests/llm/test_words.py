import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm.words import (
    WHITE_SPACE,
    hash_ngrams,
    hash_words,
    split_words,
    text_chunks,
)
from tests.llm.support import lowered_words

texts = st.lists(st.none() | st.text("aAb é\x00\n\U0001f600", max_size=30), max_size=6)


@settings(deadline=None)
@given(texts, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_words_are_equal(values, ngram_size):
    sliced = pa.array(["left out", *values], pa.string())[1:]
    ngrams = hash_ngrams(hash_words(sliced, WHITE_SPACE), ngram_size)
    expected = []
    for i, words in enumerate(map(lowered_words, values)):
        n_ngrams = max(len(words) - ngram_size + 1, min(len(words), 1))
        expected += [
            tuple(words[start : start + ngram_size]) for start in range(n_ngrams)
        ]
        assert len(ngrams[i]) == n_ngrams
    assert (
        len(set(zip(expected, ngrams.values)))
        == len(set(expected))
        == len(set(ngrams.values))
    )


@settings(deadline=None)
@given(texts)
def test_split_words_tokenizes_each_text(values):
    vocabulary, word_ids = split_words(pa.array(values, pa.string()), WHITE_SPACE)
    actual = [vocabulary.take(word_ids[i]).to_pylist() for i in range(len(values))]
    assert actual == list(map(lowered_words, values))


def test_chunks_keep_texts_whole_and_in_order():
    values = ["x" * 900, None, "y" * 5000, "z", ""]
    chunks = [
        chunk.to_pylist() for chunk in text_chunks([pa.array(values)], max_bytes=1000)
    ]
    assert len(chunks) == 3
    assert sum(chunks, []) == values
