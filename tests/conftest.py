"""Shared fixtures: a local SparkSession and the sample table directories."""

import os
from functools import partial

import pytest
from pyspark.sql import SparkSession

from arearisk.models.risk_model import LEARNERS, TREE_LEARNERS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Deliberately use a time zone with DST: results must not depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Path to the dataset with about 1,000 units and 30,000 incidents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_tables():
    """Path to the dataset with about 100 units and 3,000 incidents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_tables():
    """Path to the dataset with about 10,000 units, so feature cardinality exceeds the tree bins."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def short_ensembles(monkeypatch):
    """Use fewer trees when testing training job variants, unless FULL_ENSEMBLES is set."""
    if not os.environ.get("FULL_ENSEMBLES"):
        overrides = {
            "random_forest": {"trees": 10},
            "gbt": {"trees": 12, "learning_rate": 0.4},
        }
        for learners in (LEARNERS, TREE_LEARNERS):
            for name, params in overrides.items():
                monkeypatch.setitem(learners, name, partial(learners[name], **params))
