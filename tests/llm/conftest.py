"""Shared fixtures for the corpus tests."""

import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS_SCHEMA)
