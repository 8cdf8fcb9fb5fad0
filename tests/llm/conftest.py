"""Fixtures of the corpus operators' tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs."""
    def build(rows, extra=""):
        return spark.createDataFrame(rows, "doc_id long, text string" + extra)
    return build
