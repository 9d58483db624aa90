import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Builds a DataFrame of documents from (doc_id, text) rows."""
    def build(rows, extra=""):
        return spark.createDataFrame(list(rows), "doc_id long, text string" + extra)

    return build
