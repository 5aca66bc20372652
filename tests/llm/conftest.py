import pytest


@pytest.fixture
def documents(spark):
    """Builds documents from (doc_id, text) pairs, with a column whose name an operator might use itself."""
    def build(*rows, **more):
        return spark.createDataFrame([(i, t, "x", *more.values()) for i, t in rows],
                                     ", ".join(["doc_id long", "text string", "value string",
                                                *(f"{c} string" for c in more)]))
    return build
