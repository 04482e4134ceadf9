"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from procurelens.llm import near_dedup, queries
from procurelens.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    min_max_signatures,
    find_near_duplicates,
)
from tests.comparison import assert_agrees_with_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Docs,
    ascii_lower,
    random_words,
    word_ngrams,
    words_of,
)


def brute_force(docs: Docs, threshold_pct: int) -> list[tuple]:
    shingle_sets = [
        set(word_ngrams(words, min(len(words), 5)))
        for words in (words_of(ascii_lower(text)) for _, text in docs)
    ]
    shingle_sets = [set(map(hash, shingles)) for shingles in shingle_sets]
    labels = list(range(len(docs)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if labels[i] != labels[j] and 0 < threshold_pct * max(
                len(left), len(right)
            ) <= 100 * len(left):
                overlap = len(left & right)
                if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                    labels = [
                        labels[j] if label == labels[i] else label for label in labels
                    ]
    ids_by_label = defaultdict(list)
    for label, (doc_id, _) in zip(labels, docs):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    min_ids = [min(ids_by_label[label], default=None) for label in labels]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(docs, shingle_sets, min_ids)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"e{rng.randrange(10**6)}" if position in positions else word
        for position, word in enumerate(words)
    ]


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    values = np.random.default_rng(1).integers(0, 2**63, 1000).astype(np.uint64)
    first, second = min_max_signatures(
        np.concatenate([values[:800], values[200:]]), np.array([0, 800]), 2000
    )
    assert [(first == second)[offset::2].mean() for offset in (0, 1)] == pytest.approx(
        [0.6, 0.6], abs=0.04
    )


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark, corpus):
    words, other_words = ([f"{letter}{n}" for n in range(104)] for letter in "ab")
    long_doc = random_words(random.Random(12), 150_000)
    texts = [
        words,
        words[:89],
        other_words,
        other_words[:88],
        ["Few", "WORDS"],
        ["few\n", "words"],
        ["É"],
        ["é"],
    ]
    texts += [long_doc, long_doc[99:]]
    docs = [*enumerate(map(" ".join, texts)), *EDGE_CASE_ROWS, (None, "few words")]
    rows = queries.near_dedup(spark, corpus(docs)).collect()
    assert_same_rows(rows, brute_force(docs, 85))
    assert {
        (1, 85, 0, False),
        (3, 84, 3, True),
        (5, 1, 4, False),
        (7, 1, 7, True),
    } <= set(rows)


def test_finds_transitive_matches_and_large_cluster_with_small_blocks(documents):
    rng = random.Random(13)
    original = random_words(rng, 120)
    texts = [original] * 80 + [
        apply_random_edits(rng, original, rng.randrange(6)) for _ in range(110)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[-40:]]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    rng.shuffle(texts)
    docs = list(enumerate(map(" ".join, texts)))
    expected = brute_force(docs, 80)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 100
    assert_same_rows(
        find_near_duplicates(documents(docs), SimilarityConfig(block_nodes=15)),
        expected,
    )


def test_templated_pages_avoid_all_pairs_comparison_without_losing_matches(
    documents, monkeypatch
):
    rng = random.Random(17)
    template = random_words(rng, 150)
    texts = [template + random_words(rng, rng.randint(21, 30)) for _ in range(300)]
    texts += [text[:-1] for text in texts[:5]] + [
        template + random_words(rng, size) for size in (15, 16, 18, 20)
    ]
    docs = list(enumerate(map(" ".join, texts)))
    expected = brute_force(docs, 80)
    assert 200 < sum(is_kept for *_, is_kept in expected) < 290

    compared_nodes = set()
    original_crossing_tiles = near_dedup._crossing_tiles

    def spy_crossing_tiles(members, similarity):
        compared_nodes.update(
            bytes(row.node) for row in members.filter("NOT is_central").collect()
        )
        return original_crossing_tiles(members, similarity)

    monkeypatch.setattr(near_dedup, "_crossing_tiles", spy_crossing_tiles)
    monkeypatch.setattr(near_dedup, "_CROWDED_BLOCKS", 0)
    assert_same_rows(
        find_near_duplicates(documents(docs), SimilarityConfig(block_nodes=15)),
        expected,
    )
    assert 0 < len(compared_nodes) < 70


def test_keeps_exactly_one_row_per_cluster(documents):
    duplicates = [
        (1, "same words"),
        (1, "Same  words"),
        (1, "same words"),
        (2, "SAME WORDS"),
        (None, "same words"),
    ]
    docs_df = documents([*EDGE_CASE_ROWS, *duplicates])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(1,), *((doc_id,) for doc_id, _ in set(EDGE_CASE_ROWS))],
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]], ids=len)
def test_handles_empty_corpus_and_empty_texts(spark, corpus, docs):
    assert_same_rows(
        queries.near_dedup(spark, corpus(docs)),
        [(doc_id, 0, doc_id, True) for doc_id, _ in docs],
    )


def test_sample_corpus_matches_sql(spark, sample_folder):
    assert_agrees_with_sql(spark, queries.near_dedup, sample_folder("sf0.01"))
