"""Tests that every job handles empty input and returns the schema documented in the job catalogue."""

import re
from pathlib import Path

import pytest

from fundlake.cli import jobs
from fundlake.plans.panels import import_wide_tables
from tests.support import write_tables

CATALOGUE = Path(__file__).parents[1] / "docs" / "jobs.md"
DOCUMENTED_COLUMNS = dict(
    re.findall(
        r"(?ms)^### (\w+)$.*?^- Columns: `(.*?)`$",
        CATALOGUE.read_text(encoding="utf-8"),
    )
)


@pytest.fixture(scope="module")
def runs_by_job(start_jobs, tmp_path_factory):
    return start_jobs(write_tables(tmp_path_factory.mktemp("empty")))


def assert_empty_with_documented_columns(result, job) -> None:
    assert result.collect() == []
    assert result.dtypes == [
        tuple(column.split()) for column in DOCUMENTED_COLUMNS[job.__name__].split(",")
    ]


def test_catalogue_matches_registered_jobs():
    assert set(DOCUMENTED_COLUMNS) == set(jobs())


@pytest.mark.parametrize(
    "job",
    [job for job in jobs().values() if job is not import_wide_tables],
    ids=lambda job: job.__name__,
)
def test_job_returns_empty_result_for_empty_tables(runs_by_job, job):
    assert_empty_with_documented_columns(runs_by_job[job].result(), job)


def test_import_returns_empty_result_for_empty_directory(spark, tmp_path):
    assert_empty_with_documented_columns(
        import_wide_tables(spark, str(tmp_path)), import_wide_tables
    )
