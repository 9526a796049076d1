"""Dataset fixtures shared by all corpus query tests."""

import pytest
from hypothesis import settings

from tests.llm.corpus import make_edge_case_rows, read_table_rows, write_corpus

# Disable Hypothesis deadlines because load from Spark makes per-example timings unreliable.
settings.register_profile("corpus", deadline=None, database=None, derandomize=True)
settings.load_profile("corpus")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def corpus(corpus_dir):
    """Return the ``(doc_id, text)`` rows of the documents in ``corpus_dir``."""
    return read_table_rows(corpus_dir, "documents", "doc_id", "text")
