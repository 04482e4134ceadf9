"""Test substring deduplication against a brute-force index of all word n-grams."""

from __future__ import annotations

import hashlib
import random

import pytest

from procurelens.llm import queries
from procurelens.llm.substring_dedup import remove_repeated_passages
from tests.comparison import assert_agrees_with_sql, assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, Docs, random_words, word_ngrams, words_of


def brute_force(docs: Docs, width: int) -> list[tuple]:
    min_id_by_ngram, rows = {}, []
    for doc_id, text in docs:
        for ngram in word_ngrams(words_of(text), width) if doc_id is not None else ():
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    for doc_id, text in docs:
        words, removed = words_of(text), set()
        for start, ngram in enumerate(word_ngrams(words, width)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                removed.update(range(start, start + width))
        kept_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        rows.append((doc_id, len(words), len(removed), kept_text))
    return rows


def digests(docs: Docs) -> list[tuple]:
    return [
        (*fields, hashlib.sha256(kept_text.encode()).hexdigest())
        for *fields, kept_text in brute_force(docs, 13)
    ]


def test_preserves_whitespace_around_removed_passages(documents):
    docs = [
        (1, "a b c d e"),
        (2, " x\ta  b c\nd y\n\nc d e"),
        (3, "p q r p q r"),
        (4, None),
    ]
    expected = [
        (1, "a b c d e", 5, 0, []),
        (2, " x\ty\n\n", 9, 7, [(1, 4), (6, 3)]),
        (3, "p q r p q r", 6, 0, []),
        (4, None, 0, 0, []),
    ]
    assert (
        sorted(remove_repeated_passages(documents(docs), min_words=3).collect())
        == expected
    )


def test_minimum_match_is_13_words_at_every_offset(spark, corpus):
    source = [f"s{n}" for n in range(800)]
    passages = [
        source[start * 50 : start * 50 + length]
        for start, length in enumerate([13, 12] * 8)
    ]
    docs = [
        (0, " ".join(source)),
        *(
            (n, " ".join([f"own{n}"] * n + passage))
            for n, passage in enumerate(passages, 1)
        ),
    ]
    rows = sorted(queries.substring_dedup(spark, corpus(docs)).collect())
    assert [row.n_removed for row in rows] == [0, *[13, 0] * 8]


@pytest.mark.parametrize("width, vocabulary", [(13, 2), (4, 6), (1, 3000)])
def test_handles_skewed_passage_across_many_shards(
    documents, as_on_a_cluster, width, vocabulary
):
    rng = random.Random(width)
    passage = random_words(rng, 20)
    docs = [
        (
            n // 2,
            " ".join(
                random_words(rng, rng.randrange(60), vocabulary) + passage * (n % 3)
            ),
        )
        for n in range(200)
    ]
    docs += [docs[100]] * (100 if width == 4 else 1)
    rows = remove_repeated_passages(documents(docs), width, shard_bytes=4000).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.text.strip()) for row in rows
    ]
    assert_same_rows(actual, brute_force(docs, width))


def test_handles_edge_case_rows_and_long_texts(spark, corpus):
    words = random_words(random.Random(3), 150_000)
    docs = [
        *EDGE_CASE_ROWS,
        (5, " ".join(words)),
        (4, " ".join(words[70_000:90_000])),
        (None, " ".join(words[:50])),
    ]
    assert_same_rows(queries.substring_dedup(spark, corpus(docs)), digests(docs))


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, "too short")]], ids=str)
def test_handles_corpus_without_ngrams(spark, corpus, docs):
    assert_same_rows(queries.substring_dedup(spark, corpus(docs)), digests(docs))


def test_final_plan_scans_documents_once(documents, plan_of):
    result_df = remove_repeated_passages(
        documents([(1, "a b c"), (2, "a b c")]), min_words=3
    )
    result_df.collect()
    assert plan_of(result_df).split("Initial Plan")[0].count("FileScan") == 1


def test_sample_corpus_matches_sql(spark, sample_folder):
    assert_agrees_with_sql(spark, queries.substring_dedup, sample_folder("sf0.01"))
