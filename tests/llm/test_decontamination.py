"""Test containment search against a brute-force comparison of every benchmark item with every document."""

from __future__ import annotations

import random
import re

import pytest

from procurelens.llm import queries
from procurelens.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    mark_contaminated,
)
from procurelens.llm.documents import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Docs,
    random_words,
    read_sample_rows,
    word_ngrams,
)


def brute_force(docs: Docs, items: Docs) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())

    benchmark = [
        (item_id, min(len(tokenize(text)), 5), tokenize(text))
        for item_id, text in set(items)
        if len(tokenize(text)) >= 3
    ]
    benchmark = [
        (item_id, n, set(word_ngrams(item_words, n)))
        for item_id, n, item_words in benchmark
    ]
    matches = []
    for doc_id, text in docs:
        doc_ngrams = {n: set(word_ngrams(tokenize(text), n)) for n in (3, 4, 5)}
        scores = [
            (doc_id, item_id, len(ngrams & doc_ngrams[n]) / len(ngrams))
            for item_id, n, ngrams in benchmark
        ]
        matches += [match for match in scores if match[2] >= 0.5]
    return matches


@pytest.mark.parametrize("block_bytes", [1 << 20, 4000])
def test_matches_brute_force_on_exact_edited_and_split_items(
    spark, corpus, block_bytes
):
    rng = random.Random(11)
    item_words = [
        random_words(rng, size)
        for size in (1, 2, 3, 4, 5, 6, 8, 11, 12, 19, 20, 35, 67, 68, 300)
        for _ in range(2)
    ]
    docs = [
        *EDGE_CASE_ROWS,
        (1000, " ".join(random_words(rng, 100_000) + item_words[16])),
    ]
    for i in range(300):
        item = [
            word if rng.random() > 0.04 * (i % 4) else "edit"
            for word in rng.choice(item_words)
        ]
        split_at = rng.randint(0, len(item))
        text = " ".join(
            random_words(rng, i)
            + item[:split_at]
            + random_words(rng, 200 * (i % 3 == 0))
            + item[split_at:]
        )
        docs.append((i, text.upper().replace(" ", "!!\n") if i % 5 == 0 else text))
    items = [
        *enumerate(map(" ".join, item_words)),
        (50, None),
        (51, ""),
        (None, "without any id"),
        (8, docs[-1][1]),
    ]
    folder = corpus(docs, [*items, *items[-6:]])

    tables = [read_table(spark, folder, name) for name in ("documents", "benchmark")]
    rows = mark_contaminated(
        *tables, DecontaminationConfig(block_bytes=block_bytes)
    ).collect()
    expected = brute_force(docs, items)
    assert len(rows) == len(docs) and 150 < len(expected) < 280
    assert_same_rows(
        [(row.doc_id, *match) for row in rows for match in row.matches], expected
    )
    assert_same_rows(
        drop_contaminated(*tables), [row[:-1] for row in rows if not row.matches]
    )


@pytest.mark.parametrize(
    "docs, items",
    [([], [(1, "a b c d e f")]), (EDGE_CASE_ROWS, []), ([(1, None)], [(1, "a b c")])],
)
def test_empty_or_null_input_has_no_matches(spark, corpus, docs, items):
    expected = [(doc_id, False, 0, 0.0, "") for doc_id, _ in docs]
    assert_same_rows(queries.decontamination(spark, corpus(docs, items)), expected)


def test_sample_corpus_matches_brute_force_without_shuffle(
    spark, sample_folder, plan_of
):
    folder = sample_folder("sf0.01")
    docs = read_sample_rows(folder, "documents", "doc_id", "text")
    items = read_sample_rows(folder, "benchmark", "item_id", "text")
    result_df = queries.decontamination(spark, folder)
    matches = [
        (row.doc_id, int(item))
        for row in result_df.collect()
        if row.contaminated
        for item in row.items.split(",")
    ]
    assert matches and sorted(matches) == sorted(
        match[:2] for match in brute_force(docs, items)
    )
    assert "Exchange" not in plan_of(result_df)
