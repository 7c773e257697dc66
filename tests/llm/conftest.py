import pytest

from tests.llm.samples import create_df, make_edge_case_rows, add_conflicting_columns
from wordtide.llm.piece_lattice import PieceVocabulary
from wordtide.storage import checkpointed


@pytest.fixture(scope="session")
def vocabulary():
    return PieceVocabulary()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return documents with null, empty and very long texts, duplicate rows, null ids and conflicting column names."""
    return checkpointed(
        add_conflicting_columns(create_df(spark, make_edge_case_rows())).repartition(2)
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return checkpointed(odd_docs.limit(0))
