"""Compare the exact corpus queries with DuckDB on the sample documents plus edge cases."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewash.llm import queries, queries_sql
from tests.helpers import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, read_rows

EXPECTED_SQL = {
    queries.repeated_passages: queries_sql.SUBSTRING_DEDUP,
    queries.near_duplicate_groups: queries_sql.JACCARD_COMPONENTS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, query):
    rows = [
        *read_rows(sample_dir, "documents", "doc_id", "text"),
        *enumerate(EDGE_CASE_TEXTS * 2, -20),
    ]
    path = str(tmp_path / "documents.parquet")
    pq.write_table(pa.table(list(zip(*rows)), names=["doc_id", "text"]), path)
    connection = duckdb.connect()
    connection.read_parquet(path).create_view("documents")
    expected = connection.sql(EXPECTED_SQL[query])
    result = query(spark, str(tmp_path))
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())
