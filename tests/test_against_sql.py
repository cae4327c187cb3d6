"""Check that each query with a reference SQL statement returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gavelpost.catalog import all_queries
from tests.messy_tables import generate_messy_rows
from tests.support import assert_same_rows, run_sql, get_reference_sql, write_tables

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def results(request, spark, spread_spark, sample_data, tmp_path_factory):
    """Yield the input data directory and a mapping of query name to result future.

    Small queries leave most cores idle, so the queries for the selected tests run concurrently.
    """
    session, data_dir = spark, tmp_path_factory.mktemp(request.param)
    if request.param == "sample":
        data_dir = sample_data / "sf0.01"
    elif request.param == "messy":
        session = spread_spark
        write_tables(data_dir, **generate_messy_rows(seed=1))
    else:
        write_tables(data_dir)

    def run_query(name):
        return QUERIES[name](session, str(data_dir)).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    names = [
        params["name"] for params in selected if params["results"] == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield data_dir, {name: pool.submit(run_query, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    assert_same_rows(
        futures[name].result(), run_sql(get_reference_sql(QUERIES[name]), data_dir)
    )
