"""Test the pipeline on a corpus with cases injected for each stage, and the operators under executor loss."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from procurelens.llm import queries
from procurelens.llm.documents import read_table
from procurelens.sources.checkpoints import materialize_as_parquet
from tests.comparison import assert_same_rows
from tests.llm.corpora import generate_language_text


def test_each_stage_removes_targeted_rows_and_keeps_clean_documents(spark, corpus):
    rng = random.Random(16)
    clean_docs = [
        (n, generate_language_text(rng, lang, 900), lang)
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    benchmark_text = generate_language_text(rng, "aa", 150)
    unique_line = generate_language_text(rng, "aa", 300)
    injected_docs = [
        (100, None, "aa"),
        (101, "1234 5678", None),
        (102, "совсем другой алфавит " * 9, None),
        (200, clean_docs[0][1], "aa"),
        (201, f"{unique_line}\n{clean_docs[2][1]}", "aa"),
        (300, clean_docs[1][1] + "ber", "bb"),
        clean_docs[5],
        (400, generate_language_text(rng, "aa", 600) + benchmark_text, "aa"),
        (None, generate_language_text(rng, "bb", 500), None),
    ]
    folder = corpus([*clean_docs, *injected_docs], [(1, benchmark_text)])
    docs_df = read_table(spark, folder, "documents")
    expected_dtypes = docs_df.dtypes
    expected_ids = [doc_id for doc_id, *_ in [*clean_docs, *injected_docs]]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [[100, 101, 102], [200], [300, 5], [400]]
    ):
        docs_df = materialize_as_parquet(stage(spark, docs_df, folder))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert_same_rows(
            docs_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
        )
    assert docs_df.filter("doc_id = 201").select("text", "n_chars").collect() == [
        (unique_line, len(unique_line))
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, folder), corpus_pipeline.pack(spark, docs_df, folder)
    )


def test_language_filter_without_labels_drops_only_texts_without_letters(
    spark, documents
):
    docs_df = documents([(1, "some words", None), (2, "42", None), (3, None, None)])
    assert [
        row.doc_id
        for row in corpus_pipeline.filter_languages(spark, docs_df, "").collect()
    ] == [1]


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert corpus_pipeline.run(spark, corpus()).collect() == []


@pytest.mark.parametrize(
    "report",
    [
        queries.exact_dedup,
        queries.substring_dedup,
        queries.best_fit_packing,
        queries.token_output,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_folder, as_on_a_cluster, report
):
    result_df = report(spark, sample_folder("sf0.001"))
    baseline_rows = result_df.collect()
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    context.dagScheduler().workerRemoved("worker", host, "lost for a test")

    assert_same_rows(result_df, baseline_rows)
    context.listenerBus().waitUntilEmpty()
    stages = map(
        tracker.getStageInfo,
        tracker.getJobInfo(context.dagScheduler().numTotalJobs() - 1).stageIds,
    )
    assert (
        sum(bool(stage and stage.numCompletedTasks) for stage in stages) > 1
    ), "no stage was run again"
