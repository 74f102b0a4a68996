import pytest


@pytest.fixture(scope="module")
def docs(spark):
    """Build a documents table from (id, text) pairs."""
    def build(rows, schema="doc_id bigint, text string"):
        return spark.createDataFrame(rows, schema)
    return build
