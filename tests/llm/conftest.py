"""Fixtures for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from procurelens.llm.documents import read_table
from tests.llm.corpora import Docs, write_table


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def corpus(tmp_path_factory) -> Callable[..., str]:
    """Return a writer for `documents`, `benchmark` and `pages` tables; documents are (id, text) or (id, text, lang)."""

    def write_corpus(
        docs: list[tuple] = (),
        benchmark: Docs = (),
        pages: list[tuple] = (),
        files: int = 3,
    ) -> str:
        folder = tmp_path_factory.mktemp("corpus")
        rows = [
            (doc_id, text, *(lang or ["en"]), "web", text and len(text) or None)
            for doc_id, text, *lang in docs
        ]
        write_table(
            folder,
            "documents",
            ("doc_id", "text", "lang", "source", "n_chars"),
            rows,
            files,
        )
        write_table(folder, "benchmark", ("item_id", "text"), list(benchmark))
        write_table(folder, "pages", ("page_id", "url", "html"), list(pages), files)
        return str(folder)

    return write_corpus


@pytest.fixture
def documents(spark, corpus) -> Callable[..., DataFrame]:
    """Return a function that writes a corpus and reads back its `documents` table."""
    return lambda docs, **options: read_table(
        spark, corpus(docs, **options), "documents"
    )
