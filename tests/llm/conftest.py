import pytest

from tests.llm.corpus import make_edge_case_documents, create_documents_df


@pytest.fixture(scope="session")
def awkward_rows() -> list[dict]:
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def awkward(spark, awkward_rows):
    """Edge-case documents, plus columns whose names collide with operator internals or outputs."""
    return create_documents_df(spark, awkward_rows)


@pytest.fixture(scope="session")
def no_documents(spark):
    return create_documents_df(spark, [])
