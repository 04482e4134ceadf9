"""Test license scanning against a brute-force phrase search, and on edited notices."""

from __future__ import annotations

import random
import re

import pytest

from procurelens.llm import queries
from procurelens.llm.license_templates import NOTICES, Template
from procurelens.llm.licenses import find_licenses
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Docs,
    ascii_lower,
    random_words,
    read_sample_rows,
    word_ngrams,
)

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def brute_force(docs: Docs) -> list[tuple]:
    rows = []
    for doc_id, text in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        spans = [
            (start, " ".join(ngram))
            for n in (2, 4)
            for start, ngram in enumerate(word_ngrams(words, n))
        ]
        starts = [start for start, span in spans if span in PHRASES]
        labels = ",".join(
            sorted({PHRASES[span] for _, span in spans if span in PHRASES})
        )
        rows.append(
            (
                doc_id,
                len(words),
                len(starts),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    return rows


def test_phrases_match_only_consecutive_words(spark, corpus):
    rng = random.Random(4)
    fragments = [
        "GNU General",
        "public",
        "Public_License",
        "license",
        "Apache",
        "MIT",
        "CC",
        "by",
        "mİt",
        "licenseé",
    ]
    docs = [
        (
            n,
            "".join(
                rng.choice(fragments) + rng.choice(" -\n\x00.") for _ in range(n % 40)
            ),
        )
        for n in range(300)
    ]
    docs += [
        *EDGE_CASE_ROWS,
        (7, "cc by cc by"),
        (7, "cc by cc by"),
        (None, "MIT License"),
        (8, "word " * 300_000 + "cc-by"),
    ]
    assert_same_rows(
        queries.license_scan(spark, corpus(docs)).drop("labels", "score"),
        brute_force(docs),
    )


def test_other_licenses_and_notices_add_labels(spark, corpus):
    docs = [
        (1, "Licensed under CC BY-NC 4.0."),
        (2, "All rights reserved."),
        (3, "A licence for my dog."),
        (4, None),
    ]
    docs += [
        (10 + n, f"/* Header.\n * {notice.wording.upper()} */")
        for n, notice in enumerate(NOTICES)
    ]
    rows = sorted(
        queries.license_scan(spark, corpus(docs))
        .select("doc_id", "labels", "score")
        .collect()
    )
    assert rows[:4] == [
        (1, "cc-by,cc-by-nc", 1.0),
        (2, "all-rights-reserved", 1.0),
        (3, "", 0.0),
        (4, "", 0.0),
    ]
    assert [row[1:] for row in rows[4:]] == [(notice.label, 1.0) for notice in NOTICES]


def test_merges_adjacent_diagonals_and_verifies_spans(documents, plan_of):
    template_words = [f"t{n}" for n in range(40)]
    filler = random_words(random.Random(5), 30)
    texts = [
        filler
        + template_words[:12]
        + ["added", "words"]
        + template_words[12:25]
        + template_words[26:]
        + filler,
        template_words + template_words,
        template_words[4:],
        filler + template_words[:20] + filler + template_words[20:],
        ["changed" if i % 5 == 4 else word for i, word in enumerate(template_words)],
        [
            "changed" if i % 5 == 4 or i == 0 else word
            for i, word in enumerate(template_words)
        ],
    ]
    result_df = find_licenses(
        documents(list(enumerate(map(" ".join, texts)))),
        [Template("own", " ".join(template_words))],
    )
    rows = sorted(result_df.collect())
    spans = [
        [(match.first_word, match.n_words, match.score) for match in row.matches]
        for row in rows
    ]
    assert spans == [
        [(30, 41, 0.925)],
        [(0, 40, 1.0), (40, 40, 1.0)],
        [(0, 36, 0.9)],
        [],
        [(0, 40, 0.8)],
        [],
    ]
    assert not any(
        plan_node in plan_of(result_df)
        for plan_node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_handles_empty_input_and_rejects_blank_templates(spark, corpus, documents):
    assert queries.license_scan(spark, corpus()).collect() == []
    with pytest.raises(ValueError, match="templates"):
        find_licenses(documents([]), [Template("blank", "...")])


def test_sample_corpus_matches_brute_force(spark, sample_folder):
    folder = sample_folder("sf0.01")
    expected = brute_force(read_sample_rows(folder, "documents", "doc_id", "text"))
    assert_same_rows(
        queries.license_scan(spark, folder).drop("labels", "score"), expected
    )
