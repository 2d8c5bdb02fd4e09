"""Check that queries match their reference SQL, where available, on data with nulls, duplicates and skewed keys."""

import pytest

from shiftdesk.catalog import discover_queries
from shiftdesk.plans.statements import STATEMENT_FILES, statement
from tests.support.frames import assert_matches_sql, database
from tests.support.rough import write_dirty_dataset
from tests.support.work import recorded_work

QUERIES = discover_queries()
# Physical plan nodes that indicate a cross join, a nested loop join or a row-at-a-time Python UDF.
SLOW_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def rough_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_dataset(data_dir, output_dir)
    return str(output_dir)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & STATEMENT_FILES.keys()))
def test_query_matches_reference_sql(spark, rough_dir, name):
    connection = database(rough_dir)
    assert connection.sql(statement(name)).limit(1).fetchall()
    with recorded_work() as metrics:
        assert_matches_sql(QUERIES[name](spark, rough_dir), connection, statement(name))
    assert (
        metrics.plans
        and [node for node in SLOW_NODES for plan in metrics.plans if node in plan]
        == []
    )
