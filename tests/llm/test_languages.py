"""Test language identification on synthetic languages, and its accuracy on held-out sample documents."""

from __future__ import annotations

import random
import zlib

import pytest

from procurelens.llm import queries
from procurelens.llm.languages import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    read_sample_rows,
    generate_language_text,
)


@pytest.fixture
def labelled() -> list[tuple]:
    rng = random.Random(9)
    return [
        (n, generate_language_text(rng, lang, 400), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]


def test_detects_languages_and_proportions_in_mixed_text(documents, labelled):
    rng = random.Random(10)
    texts = [
        generate_language_text(rng, "bb", 25).upper(),
        generate_language_text(rng, "aa", 1400)
        + generate_language_text(rng, "cc", 600),
        generate_language_text(rng, "aa", 500)
        + generate_language_text(rng, "bb", 1000)
        + generate_language_text(rng, "cc", 500),
        generate_language_text(rng, "cc", 1000)
        + "kaki "
        + generate_language_text(rng, "cc", 1000),
        generate_language_text(rng, "aa", 1000) * 1500
        + generate_language_text(rng, "bb", 1000) * 3500,
        "это написано другим алфавитом " * 9,
    ]
    expected = [{"bb": 1}, {"aa": 0.7, "cc": 0.3}, {"aa": 0.25, "bb": 0.5, "cc": 0.25}]
    expected += [{"cc": 1}, {"aa": 0.3, "bb": 0.7}, {}]
    model = train_language_model(documents(labelled))
    docs_df = documents(list(enumerate(texts)))
    predictions = [
        row.language
        for row in sorted(
            identify_languages(docs_df, model).select("doc_id", "language").collect()
        )
    ]
    assert [dict(pred.mixture) for pred in predictions] == [
        pytest.approx(mixture, abs=0.03) for mixture in expected
    ]
    assert [pred.lang for pred in predictions[:5]] == ["bb", "aa", "bb", "cc", "bb"]
    assert predictions[5].score == 0 and predictions[5].lang in SYLLABLES
    assert_same_rows(
        filter_by_language_score(docs_df, model).drop("text"),
        docs_df.filter("doc_id < 5").drop("text"),
    )


def test_uniform_mixtures_report_all_proportions_and_pass_filter(documents, labelled):
    # Two more synthetic languages: a fourth to train on, and one absent from the training data.
    rng = random.Random(11)
    fourth_lang = "wyx pyv fyp wyj vyx " * 100
    unknown_lang = "жыщ фюц " * 143
    trilingual = "".join(generate_language_text(rng, lang, 2000) for lang in SYLLABLES)
    model = train_language_model(documents([*labelled, (1000, fourth_lang, "dd")]))
    docs_df = documents(
        list(
            enumerate(
                [
                    trilingual + fourth_lang,
                    trilingual + unknown_lang,
                    trilingual + fourth_lang + unknown_lang,
                    trilingual + unknown_lang * 9,
                ]
            )
        )
    )
    expected = [
        dict.fromkeys([*SYLLABLES, "dd"], 1 / 4),
        dict.fromkeys(SYLLABLES, 1 / 4),
    ]
    expected += [
        dict.fromkeys([*SYLLABLES, "dd"], 1 / 5),
        dict.fromkeys(SYLLABLES, 1 / 12),
    ]
    predictions = [
        row.language
        for row in sorted(
            identify_languages(docs_df, model).select("doc_id", "language").collect()
        )
    ]
    assert [dict(pred.mixture) for pred in predictions] == [
        pytest.approx(mixture, abs=0.02) for mixture in expected
    ]
    assert_same_rows(
        filter_by_language_score(docs_df, model).select("doc_id"), [(0,), (1,), (2,)]
    )


def test_handles_edge_cases(spark, corpus, labelled):
    unlabelled = [
        (doc_id, text, None)
        for doc_id, text in [*EDGE_CASE_ROWS, (8000, "12 + 3 = 15 €")]
    ]
    rows = queries.language_id(spark, corpus([*labelled, *unlabelled])).collect()
    assert len(rows) == len(labelled) + len(unlabelled)
    assert all(
        0 <= row.score <= 1 and row.lang_pred in [*SYLLABLES, "und"] for row in rows
    )
    undetermined = [(row.doc_id, row.score) for row in rows if row.lang_pred == "und"]
    assert_same_rows(
        undetermined, [(doc_id, 0.0) for doc_id in (8000, 9001, 9002, 9003, None)]
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus, labelled):
    docs = [
        (n, text, "secret" if zlib.crc32(str(n).encode()) % 4 == 2 else lang)
        for n, text, lang in labelled
    ]
    rows = sorted(queries.language_id(spark, corpus(docs)).collect())
    assert [row.held_out for row in rows] == [lang == "secret" for _, _, lang in docs]
    assert [row.lang_pred for row in rows] == [lang for _, _, lang in labelled]


@pytest.mark.parametrize("docs", [[], [(1, "no label", None)]], ids=len)
def test_predicts_undetermined_without_training_data(spark, corpus, docs):
    assert [row[2:] for row in queries.language_id(spark, corpus(docs)).collect()] == [
        ("und", 0.0)
    ] * len(docs)


def test_accuracy_on_held_out_sample_documents(spark, sample_folder):
    folder = sample_folder("sf0.01")
    true_labels = dict(read_sample_rows(folder, "documents", "doc_id", "lang"))
    held_out = queries.language_id(spark, folder).filter("held_out").collect()
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in held_out)
        >= 0.97 * len(held_out)
        > 200
    )
