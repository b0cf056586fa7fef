import pytest

from zoneflow.sources.tables import read_table


@pytest.fixture(scope="session")
def table(spark):
    """Builds a table of doc_id and text with extra columns whose names the operators use themselves."""

    def build(texts):
        rows = [(key, text, "en", None if text is None else len(text), "x", 0.5) for key, text in texts]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, fingerprint string, score double")

    return build


@pytest.fixture(scope="session")
def odd_documents(spark, odd):
    return read_table(spark, odd, "documents")
