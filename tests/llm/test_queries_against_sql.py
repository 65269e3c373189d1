import duckdb
import pytest

from linesift.llm import queries, queries_sql
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.near_duplicates, queries_sql.NEAR_DUPLICATES, id="near_duplicates"
        ),
        pytest.param(
            queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS, id="embeddings"
        ),
        pytest.param(
            queries.repeated_lines, queries_sql.REPEATED_LINES, id="repeated_lines"
        ),
    ],
)
def test_query_matches_sql(spark, small_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(query(spark, small_dir).toArrow(), expected)
