"""Test that row numbers, stored tables and reported metrics are unaffected by stage retries."""

from __future__ import annotations

import pytest

from procurelens.books import Books
from procurelens.jobs.refresh import full_refresh
from procurelens.plans import spend
from procurelens.policy import YEAR_END
from procurelens.sources.feeds import FEEDS
from procurelens.sources.tables import CORE_TABLES
from tests.builders import read_exported_rows, write_csv_feeds
from tests.comparison import assert_same_rows
from tests.interruptions import losing_executors

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_full_refresh_tolerates_executor_loss(spark, awkward_folder, store, tmp_path):
    raw_dir = write_csv_feeds(
        tmp_path / "raw",
        {feed: read_exported_rows(awkward_folder, feed.name) for feed in FEEDS},
    )
    with losing_executors(spark):
        metrics = full_refresh(spark, raw_dir, store.folder, YEAR_END)
    books = Books(spark, awkward_folder)
    for table in CORE_TABLES:
        stored_rows = store.read(table).drop("line_no").collect()
        assert_same_rows(stored_rows, getattr(books, table.name).drop("line_no"))
        assert metrics[table.name]["rows"] == len(stored_rows)
