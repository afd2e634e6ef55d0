"""Fixtures for the corpus operators. ``TOKENIZER_DIR`` names the folder of the public tokenizer files."""

import pytest

from tests.llm.corpora import write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_edge_case_corpus(tmp_path_factory.mktemp("empty_corpus"), empty=True)
