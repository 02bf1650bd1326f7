import pytest

from martwright.llm.tables import read_table


@pytest.fixture(scope="session")
def corpus(sample_data) -> str:
    """Return the directory of a 1,000-document sample corpus."""
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def documents(spark, corpus) -> list[dict]:
    return read_table(spark, corpus, "documents").toArrow().to_pylist()
