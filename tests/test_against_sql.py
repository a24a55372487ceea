"""Check that each query matches its reference SQL, if it has one, and that every query handles empty feeds."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetwright.catalog import QUERIES
from fleetwright.sinks.tables import Table
from fleetwright.sql import has_sql, load_sql
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    physical_plan,
    write_feeds,
)

CASES = [
    (fleet, name) for fleet in ("sample", "rough") for name in QUERIES if has_sql(name)
]
CASES += [("empty", name) for name in QUERIES]


def assert_scalable(df):
    plan = physical_plan(df)
    assert "Physical Plan" in plan and not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEval", plan
    )
    # The only Python UDF allowed in a plan is the fallback for pages that Spark's parser rejects.
    assert len(re.findall(r"\) ArrowEvalPython\n", plan)) == plan.count(
        "Arguments: [second_look("
    )


@pytest.fixture(scope="module")
def guarded_writes():
    """Apply the plan scalability checks to every table write in sessions with auto-broadcast disabled."""
    original_write = Table._write

    def check_plan_and_write(table, df, *args, **kwargs):
        if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1":
            assert_scalable(df)
        return original_write(table, df, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", check_plan_and_write)
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, rough_dir, tmp_path_factory, guarded_writes):
    """Yield a future per selected case. Cases run concurrently because one small query leaves most cores idle."""
    large_data_session = spark.newSession()
    for setting, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(setting, value)
    fleets = {
        "sample": (spark, str(data_root / "sf0.01")),
        "rough": (large_data_session, rough_dir),
        "empty": (spark, write_feeds(tmp_path_factory.mktemp("empty"))),
    }

    def run_case(fleet, name):
        session, data_dir = fleets[fleet]
        result_df = QUERIES[name](session, data_dir)
        if fleet == "empty":
            assert result_df.isEmpty()
        else:
            assert_scalable(result_df)
            assert_matches_sql(result_df, load_sql(name), data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["fleet"], case["name"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("fleet", "name"), CASES)
def test_query(comparisons, fleet, name):
    comparisons[fleet, name].result()
