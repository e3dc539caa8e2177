import pytest

from tests.llm.support import create_df


@pytest.fixture
def docs(spark):
    """Return a factory that builds a documents DataFrame from texts (IDs start at 0) or (doc_id, text) pairs."""

    def make_docs(*rows):
        pairs = [
            row if isinstance(row, tuple) else (index, row)
            for index, row in enumerate(rows)
        ]
        return create_df(spark, pairs, "doc_id long, text string")

    return make_docs
