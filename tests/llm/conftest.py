"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import pytest
from sentencepiece import SentencePieceProcessor

from payflow.llm.licences import LicenceModel
from payflow.llm.vocabulary import Vocabulary
from tests.llm.corpus import DOCUMENT_SCHEMA


@pytest.fixture
def documents(table):
    """Return a factory that writes texts to a multi-file table with document IDs starting at 0."""
    return lambda texts: table(DOCUMENT_SCHEMA, enumerate(texts), files=3)


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def library(vocabulary):
    return SentencePieceProcessor(model_proto=vocabulary.model)


@pytest.fixture(scope="session")
def licence_model(spark):
    return LicenceModel.fit(spark)
