"""Fixtures for the corpus operators."""

import pytest

from arearisk.llm import joins
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns


@pytest.fixture(scope="session")
def odd(spark):
    """Edge cases: nulls, empty and very long texts, duplicate rows and IDs, conflicting columns."""
    return with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS).coalesce(2)
    )


@pytest.fixture(scope="session")
def empty(spark, odd, tmp_path_factory):
    """An empty Parquet-backed documents DataFrame."""
    path = str(tmp_path_factory.mktemp("empty") / "documents.parquet")
    odd.limit(0).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Disable the operators' broadcast joins to exercise the code path for large tables."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
