"""Test suffix array construction and line deduplication against brute-force reference implementations."""

from __future__ import annotations

import hashlib
import random
from os.path import commonprefix

import pytest

from procurelens.llm import queries
from procurelens.llm.line_dedup import remove_repeated_lines
from procurelens.llm.suffix_arrays import build_suffix_array
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, Docs, read_sample_rows


def brute_force(docs: Docs, min_lines: int = 1, min_chars: int | None = None) -> Docs:
    trie, result = {}, []
    for doc_id, text in sorted(docs):
        lines, deleted = text.split("\n"), set()
        non_blank = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start, (first, _) in enumerate(non_blank):
            node, char_count, has_word = trie, 0, False
            for line_count, (last, line) in enumerate(non_blank[start:], 1):
                char_count += len(line)
                has_word = has_word or any(map(str.isalnum, line))
                meets_threshold = (
                    (has_word or char_count >= 50)
                    if min_chars is None
                    else char_count >= min_chars
                )
                if line in node and line_count >= min_lines and meets_threshold:
                    deleted.update(range(first, last + 1))
                node = node.setdefault(line, {})
        for (prev_line_no, _), (next_line_no, _) in zip(non_blank, non_blank[1:]):
            deleted.update(
                range(prev_line_no, next_line_no)
                if {prev_line_no, next_line_no} <= deleted
                else ()
            )
        result.append(
            (
                doc_id,
                "\n".join(
                    line for line_no, line in enumerate(lines) if line_no not in deleted
                ),
            )
        )
    return result


def test_suffix_array_is_sorted_with_correct_lcp(spark):
    rng = random.Random(2)
    sequences = [
        rng.choices([5, 7, 2**40], k=length)
        for length in (1, 2, 4, 4, 5, 15, 16, 17, 30, 64)
    ]
    sequences += [[7] * 40, sequences[-1][3:60], sequences[6], []]
    sequences_df = spark.createDataFrame(
        list(enumerate(sequences)), "sequence long, symbols array<long>"
    )
    rows = build_suffix_array(sequences_df).orderBy("rank").collect()
    suffixes = [sequences[row.sequence][row.position :] for row in rows]
    assert [row.rank for row in rows] == list(range(1, sum(map(len, sequences)) + 1))
    assert suffixes == sorted(
        sequence[start:] for sequence in sequences for start in range(len(sequence))
    )
    assert [row.lcp for row in rows] == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


@pytest.mark.parametrize("min_lines, min_chars", [(1, 12), (3, 0)])
def test_removes_duplicate_lines_after_first_occurrence(
    documents, min_lines, min_chars
):
    rng = random.Random(min_lines)
    lines = ["}", "ab", " ab\r", "cde", "a longer line", "another one", "", " "]
    docs = [
        (n, "\n".join(rng.choices([*lines, f"only in {n}"], k=rng.randrange(16))))
        for n in range(70)
    ]
    docs += [(100 + n, docs[4][1]) for n in range(35)] + [
        (200, "\n".join(["same line again"] * 9))
    ]
    result_df = remove_repeated_lines(documents(docs), min_lines, min_chars)
    assert_same_rows(
        result_df.select("doc_id", "text"), brute_force(docs, min_lines, min_chars)
    )


def test_removes_short_duplicate_lines_but_keeps_standalone_brace(documents):
    # All of this boilerplate is synthetic test data.
    boilerplate = "Sign up for our weekly letter."
    separator = "-" * 50
    docs = [(n, f"top {n}\n{boilerplate}\nmiddle {n}\n}}\nend {n}") for n in range(40)]
    expected = [
        docs[0],
        *((n, f"top {n}\nmiddle {n}\n}}\nend {n}") for n in range(1, 40)),
    ]
    for n, snippet in enumerate(["Ad.", "广告", "7", "done()\n}", separator]):
        docs += [
            (100 + n, f"first {n}\n{snippet}"),
            (200 + n, f"second {n}\n{snippet}"),
        ]
        expected += [docs[-2], (200 + n, f"second {n}")]
    assert_same_rows(
        remove_repeated_lines(documents(docs)).select("doc_id", "text"), expected
    )


def test_preserves_edge_case_rows_and_other_columns_without_python_udfs(
    documents, plan_of
):
    notice = "This made-up notice is long enough to count as a run by itself."
    long_text = "\n".join(f"line {n}\n{notice}" for n in range(20_000))
    duplicates = [
        (1, notice),
        (2, f"top\n{notice}"),
        (2, f"top\n{notice}"),
        (None, f"{notice}\nend"),
        (3, long_text),
    ]
    docs_df = documents([*EDGE_CASE_ROWS, *duplicates])
    result_df = remove_repeated_lines(docs_df)
    expected = [
        (1, notice),
        (2, "top"),
        (2, "top"),
        (None, "end"),
        (3, long_text.replace(f"\n{notice}", "")),
    ]
    rows = result_df.collect()
    assert_same_rows([row[:2] for row in rows], [*EDGE_CASE_ROWS, *expected])
    assert_same_rows([row[2:] for row in rows], [row[2:] for row in docs_df.collect()])
    assert result_df.dtypes == docs_df.dtypes
    assert not any(
        keyword in plan_of(result_df) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert queries.line_dedup(spark, corpus()).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_folder):
    folder = sample_folder("sf0.01")
    deduplicated = brute_force(read_sample_rows(folder, "documents", "doc_id", "text"))
    expected = [
        (doc_id, len(text), hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in deduplicated
    ]
    assert_same_rows(
        queries.line_dedup(spark, folder).select("doc_id", "kept_chars", "kept_sha256"),
        expected,
    )
