import pytest

from talentlake.llm.shipping import ship_package


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


@pytest.fixture
def documents(spark):
    """Build a documents table from texts, with ids from 1 and columns that operators might use themselves."""
    def build(*texts):
        return spark.createDataFrame(
            [(i, t, "x", i, None) for i, t in enumerate(texts, 1)],
            "doc_id long, text string, n_words string, component_id long, stats string")
    return build
