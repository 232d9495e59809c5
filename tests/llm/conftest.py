from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, edge_case_rows, with_conflicting_columns
from tradehouse.llm.sources import PIECE_VOCABULARY, WORD_VOCABULARY, vocabulary_path
from tradehouse.runtime import materialize


@pytest.fixture(scope="session")
def odd(spark) -> DataFrame:
    """Return edge-case documents with extra columns whose names collide with operator columns."""
    return with_conflicting_columns(
        materialize(make_documents_df(spark, edge_case_rows()), "odd")
    )


@pytest.fixture(scope="session")
def nothing(spark) -> DataFrame:
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return vocabulary_path(WORD_VOCABULARY)


@pytest.fixture(scope="session")
def piece_vocabulary() -> str:
    return vocabulary_path(PIECE_VOCABULARY)


@pytest.fixture(scope="session")
def library_ids(word_vocabulary):
    """Return a function that computes reference token ids with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(word_vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
