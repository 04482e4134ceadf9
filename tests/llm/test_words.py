"""Test word hashing, shingling and text batching. Hashes must be equal if and only if the words are equal."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from procurelens.llm.arrays import split_text_batches
from procurelens.llm.words import CASE_SENSITIVE, LOWER_CASE, split_words
from tests.llm.corpora import ascii_lower, word_ngrams, words_of

PIECES = st.sampled_from(
    ["a", "A", "b", "\x00", "é", "abcdefgh", "a" * 31, " ", " ", "\n", "\t", "\xa0"]
)
TEXTS = st.lists(st.none() | st.lists(PIECES, max_size=30).map("".join), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    result = split_words(pa.array(texts, pa.string()), CASE_SENSITIVE)
    words = [word for text in texts for word in words_of(text)]
    assert np.diff(result.bounds).tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(words, result.hashes)))
        == len(set(words))
        == len(set(result.hashes))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashed_shingle_overlap_matches_word_ngram_overlap(texts):
    hashes, bounds = split_words(pa.array(texts, pa.string()), LOWER_CASE).shingle_sets(
        3
    )
    actual = [set(hashes[start:end]) for start, end in zip(bounds, bounds[1:])]
    expected = [
        set(word_ngrams(words, min(3, len(words))))
        for words in (words_of(ascii_lower(text)) for text in texts)
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_splits_batches_without_dropping_or_truncating_texts():
    texts = [None, "x" * 5000, "", "short", "y" * 900, "z" * 900]
    batches = list(
        split_text_batches(
            [pa.record_batch({"text": texts}), pa.record_batch({"text": texts})[:0]],
            size=1000,
        )
    )
    assert len(batches) > 1 and all(map(len, batches))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
