import duckdb
import pytest

from fleetwright.llm import queries
from fleetwright.sql import load_sql
from tests.llm.corpus import sort_rows

QUERIES_WITH_SQL = [
    "deduplicated_lines",
    "deduplicated_passages",
    "jaccard_components",
    "nearest_embeddings",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
    expected = connection.sql(load_sql(name))
    actual = getattr(queries, name)(spark, str(data_dir))
    assert actual.columns == expected.columns
    assert sort_rows(actual.collect()) == sort_rows(expected.fetchall())
