"""Check that every query with a SQL definition matches its result exactly on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from routemark.queries.listing import all_queries, sql_definition
from tests import awkward
from tests.helpers import assert_same_table, run_sql, write_tables

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_definition(query)]


@pytest.fixture(scope="module")
def setups(spark, data_root, tmp_path_factory):
    """Map each dataset to its Spark session and data directory.

    The edge-case session disables automatic broadcast joins to exercise shuffle joins,
    and uses a time zone with a half-hour offset.
    """
    edge_case_session = spark.newSession()
    edge_case_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edge_case_session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return {
        "sample": (spark, f"{data_root}/sf0.001"),
        "awkward": (
            edge_case_session,
            write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES),
        ),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"), {})),
    }


@pytest.fixture(scope="module")
def results(request, setups):
    """Yield futures for the selected test cases, run concurrently because one small query leaves most cores idle."""

    def run_case(name, data):
        session, data_dir = setups[data]
        return QUERIES[name](session, data_dir).toArrow(), run_sql(
            sql_definition(QUERIES[name]), data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_equals_its_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query_equals_its_sql(results, name, data):
    actual, expected = results[name, data].result()
    assert_same_table(actual, expected)
    assert actual.num_rows > 0 or data == "empty"


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_accepts_empty_tables(setups, name):
    assert QUERIES[name](*setups["empty"]).collect() == []
