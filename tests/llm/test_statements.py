"""Tests that each corpus query with a reference SQL statement matches it on data with injected nulls."""

import duckdb
import pytest

from shiftdesk.llm import queries
from shiftdesk.llm.statements import SQL_STATEMENTS
from tests.support.frames import assert_matches_sql


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, tmp_path, name):
    connection = duckdb.connect()
    for table, column in {"documents": "text", "embeddings": "embedding"}.items():
        relation = connection.read_parquet(f"{data_dir}/{table}.parquet")
        relation = relation.select(
            f"* REPLACE (if(hash({column}) % 25 = 0, NULL, {column}) AS {column})"
        )
        relation.create_view(table).write_parquet(f"{tmp_path}/{table}.parquet")
    assert_matches_sql(
        getattr(queries, name)(spark, str(tmp_path)), connection, SQL_STATEMENTS[name]
    )
