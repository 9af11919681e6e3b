import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS

INTERNAL_COLUMN_NAMES = """
    kept score size copies row fingerprint host label node a bucket n_words count
    doc found variant digest fold block bits key
    content metadata draw weight odds
    task cell serial file
    term df postings entry toxic predicted
"""


@pytest.fixture
def odd_documents(spark):
    """Return edge-case documents with extra columns that collide with internal column names."""
    df = spark.createDataFrame(EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA).coalesce(2)
    return df.withColumns(
        {name: df["source"] for name in INTERNAL_COLUMN_NAMES.split()}
    )


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT_SCHEMA).coalesce(1)
