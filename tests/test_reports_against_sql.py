"""Compare every report that has a SQL equivalent with that query on sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from procurelens import plans
from procurelens.plans.sql import load_report_sql
from tests.builders import write_exports
from tests.comparison import assert_agrees_with_sql

REPORTS = {
    name: report
    for name, report in plans.catalogue().items()
    if load_report_sql(report)
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, sample_folder, awkward_folder, tmp_path_factory):
    """Run the selected comparisons for one dataset concurrently, since each alone leaves most cores idle."""
    folders = {"sample": sample_folder("sf0.01"), "awkward": awkward_folder}
    folder = folders.get(request.param) or write_exports(
        tmp_path_factory.mktemp("empty")
    )
    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    report_names = [
        case["name"] for case in selected_cases if case["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(assert_agrees_with_sql, spark, REPORTS[name], folder)
            for name in report_names
        }


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(comparisons, name):
    comparisons[name].result()
