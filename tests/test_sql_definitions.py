"""Tests that every job with reference SQL returns exactly the same result as that SQL in DuckDB."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from cartferry.jobs import JOBS, get_reference_sql
from tests.helpers import create_duckdb_connection
from tests.shops import make_edge_case_tables, write_shop

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module")
def shops(spark, spark_at_scale, data_dir, tmp_path_factory):
    """Map each shop dataset to its source directory and the Spark session that runs its jobs."""
    return {
        "sample": (str(data_dir / "sf0.001"), spark),
        "awkward": (
            write_shop(
                tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
            ),
            spark_at_scale,
        ),
        "empty": (write_shop(tmp_path_factory.mktemp("empty")), spark),
    }


@pytest.fixture(scope="module")
def results(request, shops):
    """Run the selected cases concurrently and yield their futures, since one small job leaves most cores idle."""

    def run_job(name, shop):
        source_dir, session = shops[shop]
        return JOBS[name](session, source_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {(case["name"], case["shop"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


def to_multiset(table):
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


@pytest.mark.parametrize("shop", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(name, shop, shops, results):
    source_dir, _ = shops[shop]
    expected = (
        create_duckdb_connection(source_dir)
        .sql(get_reference_sql(JOBS[name]))
        .to_arrow_table()
    )
    actual = results[name, shop].result()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
    assert (
        shop != "awkward" or len(actual) > 0
    ), "the awkward shop should give every job something to find"
