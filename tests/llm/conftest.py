from __future__ import annotations

import pytest

from tests.llm.corpus import SCHEMA, make_documents


@pytest.fixture(scope="session")
def documents(spark):
    return make_documents(spark).persist()


@pytest.fixture(scope="session")
def texts(documents) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in documents.collect()}


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
