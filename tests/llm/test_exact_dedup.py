"""Test exact deduplication against an in-memory reference implementation."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from procurelens.llm import queries
from procurelens.llm.exact_dedup import find_exact_duplicates
from procurelens.llm.radix_trie import RadixTrie
from tests.comparison import assert_agrees_with_sql, assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, Docs, words_of


def brute_force(
    docs: Docs, normalise=lambda text: "".join(words_of(text))
) -> list[tuple]:
    groups, rows = defaultdict(list), []
    for doc_id, text in docs:
        groups[normalise(text or "")].append((-len(text or ""), doc_id is None, doc_id))
    for text, members in groups.items():
        ids, digest = [member[-1] for member in sorted(members)], hashlib.sha256(
            text.encode()
        ).hexdigest()
        rows += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return rows


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=6).map(str.encode)), st.integers(0, 4000))
def test_spilling_trie_emits_each_key_once_for_sorted_input(keys, spill_threshold):
    trie, spilled = RadixTrie(), []
    for key in sorted(keys):
        terminal = trie.terminal(key)
        terminal.value = (terminal.value or 0) + 1
        if trie.size > spill_threshold:
            spilled += trie.spill(keep=key)
    assert sorted([*spilled, *trie.items()]) == sorted(Counter(keys).items())


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark, corpus):
    docs = [
        (1, "a b"),
        (3, "a\t\nb"),
        (2, " ab "),
        (4, "a\xa0b"),
        (5, "A b"),
        (6, None),
        (7, " "),
    ]
    result_df = queries.exact_dedup(spark, corpus(docs)).drop("text_sha256")
    expected_groups = [
        (1, 2, 3),
        (2, 2, 3),
        (3, 2, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 7, 2),
        (7, 7, 2),
    ]
    assert_same_rows(result_df, [(*row, row[0] == row[1]) for row in expected_groups])


@pytest.mark.parametrize(
    "docs",
    [[], [*EDGE_CASE_ROWS, (1, "long " * 400_000), (2, "long\n" * 400_000 + "er")]],
    ids=len,
)
def test_handles_edge_cases_and_empty_input(spark, corpus, docs):
    assert_same_rows(queries.exact_dedup(spark, corpus(docs)), brute_force(docs))


def test_matches_brute_force_with_spilling_and_skew(documents, as_on_a_cluster):
    rng = random.Random(1)
    docs = [
        (n, "".join(rng.choices("ab", k=rng.randrange(9))) if n % 3 else "hot")
        for n in range(900)
    ]
    assert_same_rows(
        find_exact_duplicates(documents(docs), trie_bytes=3000),
        brute_force(docs, normalise=str),
    )


def test_sample_corpus_matches_reference_sql(spark, sample_folder):
    assert_agrees_with_sql(spark, queries.exact_dedup, sample_folder("sf0.01"))
