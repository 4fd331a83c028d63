"""Fixtures for the corpus operator tests."""

import os

import pytest

from farebox.llm.jobs import VOCABULARY_FILE
from farebox.llm.tokenizer import Tokenizer
from tests.llm.made_up import edge_case_rows, make_corpus, with_colliding_columns


@pytest.fixture
def awkward(spark):
    return with_colliding_columns(make_corpus(spark, edge_case_rows()))


@pytest.fixture
def nothing(spark):
    return make_corpus(spark, [])


@pytest.fixture(scope="session")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the vocabulary files")
    return Tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
