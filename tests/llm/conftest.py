"""Shared helpers: small document tables made up for the tests."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, lang) tuples."""

    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", "made-up", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def odd_docs(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
