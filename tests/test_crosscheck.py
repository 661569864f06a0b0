"""Verify that each query with a DuckDB reference query matches its columns, types and rows.

The same runs capture the physical plans of every query and of any intermediate tables it writes.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.compare import bag, run_duckdb_query, collect_tuples
from tests.conftest import CODEGEN_CONF, CLUSTER_LIKE_CONF, create_session_with_conf
from tillworks.catalog import discover_queries
from tillworks.crosscheck import load_crosscheck_sql
from tillworks.reports import queries as ordered_reports

STATEMENTS = load_crosscheck_sql()
QUERIES = discover_queries()
SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}
CONF_BY_DATASET = {"landed": CODEGEN_CONF, "odd": CLUSTER_LIKE_CONF, "empty": {}}

# These resolve chains of conflicting sign-ups in Python. All other queries stay in the JVM.
ITERATIVE_QUERIES = {"append_users", "replay_write_requests"}


@pytest.fixture(scope="module")
def shops(landed, odd_landing, make_landing):
    return {"landed": landed(0.01), "odd": odd_landing, "empty": make_landing()}


@pytest.fixture(scope="module")
def results(request, spark, shops):
    """Run the selected cases' queries in a thread pool, since each leaves most cores idle."""
    plans_by_case = {}

    def record_plan(df):
        case = df.sparkSession.conf.get("tests.case", None)
        plans_by_case.get(case, []).append(
            df._jdf.queryExecution().sparkPlan().toString()
        )

    def recording_writer(df, get_writer=DataFrame.write.fget):
        if df.sparkSession.conf.get("tests.case", "").startswith("odd"):
            record_plan(df)
        return get_writer(df)

    def run_query(shop, name):
        case_plans = plans_by_case[f"{shop} {name}"] = []
        session = create_session_with_conf(
            spark, CONF_BY_DATASET[shop] | {"tests.case": f"{shop} {name}"}
        )
        result_df = QUERIES[name](session, shops[shop])
        record_plan(result_df)
        return result_df.dtypes, collect_tuples(result_df), "".join(case_plans)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(recording_writer))
        unique_cases = dict.fromkeys((case["shop"], case["name"]) for case in cases)
        yield {case: pool.submit(run_query, *case) for case in unique_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", ["landed", "odd", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_duckdb_reference(results, shops, shop, name):
    columns, types, expected = run_duckdb_query(shops[shop], STATEMENTS[name])
    schema, rows, _ = results[shop, name].result()
    assert schema == [
        (column, SPARK_TYPES.get(dtype, dtype.lower()))
        for column, dtype in zip(columns, types)
    ]
    assert bag(rows) == bag(expected)
    assert expected or shop == "empty"
    if hasattr(ordered_reports, name):
        assert rows == expected


@pytest.mark.parametrize("shop", ["odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_plans_have_no_cross_joins_or_unexpected_python_udfs(results, shop, name):
    *_, plans = results[shop, name].result()
    operators = set(
        re.findall(
            r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plans
        )
    )
    assert plans and operators <= ({"InPandas"} if name in ITERATIVE_QUERIES else set())
