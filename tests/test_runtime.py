"""Test checkpoint and scratch directories, and isolation of per-job SQL configuration."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest

from arearisk.runtime import (
    IterationCheckpoint,
    materialise,
    new_scratch_dir,
    get_shared_dir,
    with_sql_conf,
)


def make_session_without_shared_storage(master):
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_uses_configured_checkpoint_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialise(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert new_scratch_dir(spark, "job").startswith(shared_dir)
    assert new_scratch_dir(spark, "job") != new_scratch_dir(spark, "job")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session_without_shared_storage(master))


def test_local_session_falls_back_to_temp_dir():
    spark = make_session_without_shared_storage("local[2]")
    temp_dir = get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(temp_dir)


def test_iteration_checkpoint_retains_only_latest_step(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_step_dirs = set(shared_dir.glob("step-*"))
    with IterationCheckpoint(spark) as checkpoint:
        df = spark.range(3)
        for _ in range(3):
            df = checkpoint.replace(df.selectExpr("id + 1 AS id"))
            assert len(set(shared_dir.glob("step-*")) - existing_step_dirs) == 1
        assert sorted(row.id for row in df.collect()) == [3, 4, 5]
    assert set(shared_dir.glob("step-*")) == existing_step_dirs


def test_sql_conf_override_applies_only_to_its_own_job(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    def get_max_batch_size(df):
        return max(materialise(df.mapInArrow(get_batch_sizes, "n long")).collect()).n

    df = spark.range(0, 1000, 1, 1).selectExpr("repeat('x', 1000) AS text")
    small_batch_df = with_sql_conf(
        df, {"spark.sql.execution.arrow.maxBytesPerBatch": 10_000}
    )
    assert get_max_batch_size(small_batch_df) <= 11
    assert get_max_batch_size(df) == 1000
    timezone_key = "spark.sql.session.timeZone"
    assert small_batch_df.sparkSession.conf.get(timezone_key) == spark.conf.get(
        timezone_key
    )
    assert not spark.catalog.listTables("global_temp", "rows_*")
