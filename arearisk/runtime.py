"""Helpers for session setup, reliable checkpointing and parallelism."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, Self

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arearisk.sources.storage import resolve_path

# RocksDB allows streaming state to exceed executor memory.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}

# For tables with multi-megabyte rows: make Parquet check the row group size from the first row.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}


def build_session(app_name: str = "arearisk") -> SparkSession:
    """Build the SparkSession. Master, memory and shared directory are set via spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=_ROCKSDB_STATE_CONF)
        .getOrCreate()
    )


def _clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, Any]
) -> SparkSession:
    session = spark.newSession()
    for key, value in (spark.conf.getAll | conf_overrides).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def with_rocksdb_state_store(spark: SparkSession) -> SparkSession:
    """Return a copy of the session that uses the RocksDB state store for streaming queries."""
    return _clone_session(spark, _ROCKSDB_STATE_CONF)


def with_sql_conf(rows: DataFrame, conf_overrides: Mapping[str, Any]) -> DataFrame:
    """Bind the DataFrame to a cloned session so that SQL config overrides do not affect other jobs."""
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    database = spark.conf.get("spark.sql.globalTempDatabase")
    get_shared_dir(spark)
    rows.createGlobalTempView(view_name)
    try:
        return _clone_session(spark, conf_overrides).table(f"{database}.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="arearisk-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to reliable storage so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


class IterationCheckpoint:
    """Stores the state of an iterative algorithm as Parquet in the shared directory.

    A regular checkpoint inherits its plan's size estimate, and every join multiplies it; after a
    dozen iterations the optimizer would spend minutes computing that estimate. Reading back from
    Parquet resets it to the actual size.

    Each table is deleted once the next is written, and the last one when the ``with`` block exits.
    """

    def __init__(self, spark: SparkSession, cached: bool = False):
        self._spark = spark
        self._cached = cached
        self._folder = None
        self.rows: DataFrame | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which may derive from the current checkpoint, and return the stored table."""
        checkpoint_dir = new_scratch_dir(self._spark, "step")
        rows.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(checkpoint_dir)
        self._release()
        stored_df = self._spark.read.schema(rows.schema).parquet(checkpoint_dir)
        self._folder, self.rows = checkpoint_dir, (
            stored_df.cache() if self._cached else stored_df
        )
        return self.rows

    def _release(self) -> None:
        if self._folder:
            self.rows.unpersist()
            fs, hadoop_path = resolve_path(self._spark, self._folder)
            fs.delete(hadoop_path, True)
            self._folder = self.rows = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._release()


def materialise_with_metrics(
    rows: DataFrame,
    materialise_fn: Callable[[DataFrame], DataFrame] = materialise,
    /,
    **metrics: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise the DataFrame and compute the named SQL aggregates in the same pass."""
    observation = Observation()
    aggregates = [expr(f"{sql} AS {name}") for name, sql in metrics.items()]
    return materialise_fn(rows.observe(observation, *aggregates)), observation.get


def compute_num_tasks(
    spark: SparkSession, work: float, least: float, most: float
) -> int:
    """Return the number of tasks for a workload of size ``work``.

    All cores are used once there is ``least`` work per core, and no task gets more than ``most``.
    """
    active_cores = min(spark.sparkContext.defaultParallelism, math.ceil(work / least))
    return max(1, active_cores, math.ceil(work / most))


def round_up_to_full_waves(spark: SparkSession, num_tasks: int) -> int:
    """Round up a multi-wave count of equal-sized tasks so that no core idles in the last wave."""
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_tasks
        if num_tasks <= num_cores
        else num_cores * math.ceil(num_tasks / num_cores)
    )


def batch_by_size(
    items: Iterable, target_size: int, size_fn: Callable[[Any], int] = len
) -> Iterator[list]:
    """Yield the items in order, ending each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def ensure_min_partitions(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a scan with too few splits across all cores. Larger scans are left unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, partition_key)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as fitted values, embedded in the plan as a local relation."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
