import pytest

from sparkdw.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8)


@pytest.fixture
def docs(spark):
    """Make a documents table of texts; odd rows and a clashing extra column included."""

    def make(texts, source="web"):
        rows = [(i, t, None if i % 5 == 4 else "en", source if i % 7 else None, i) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long")

    return make
