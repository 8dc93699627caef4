import duckdb
import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA


@pytest.fixture
def documents(spark):
    """Yield a DataFrame factory that takes (doc_id, text), (doc_id, text, source), or texts to assign sequential ids."""

    def create_documents(rows, partitions=3):
        rows = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        records = [
            (
                row[0],
                row[1],
                "en",
                (*row, "web")[2],
                None if row[1] is None else len(row[1]),
            )
            for row in rows
        ]
        return (
            spark.createDataFrame(records, DOCUMENT_SCHEMA)
            .repartition(partitions)
            .cache()
        )

    yield create_documents
    spark.catalog.clearCache()


@pytest.fixture(scope="session")
def stated(sample_dir):
    """Yield a function that runs DuckDB SQL against the sample documents and embeddings."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{sample_dir}/{table}.parquet'"
            )
        yield lambda sql: connection.sql(sql).fetchall()
