"""Spark session setup and helpers for staging intermediate results in the checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import Folder

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when runtime statistics show one side's partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Many stages expand their input rows, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Jobs that load one day at a time reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # AQE regenerates the plan description after every stage, and the verbose format is slow to render.
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Staging directories allocated inside the current ``temporary_stages`` block.
_staging_paths: ContextVar[list[str]] = ContextVar("stages")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect only performance, not results."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can read.

    Only a session that runs on one machine may leave it unset; it gets a temporary folder.
    """
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique staging path, registered for cleanup by the enclosing ``temporary_stages`` block, if any."""
    path = new_checkpoint_path(spark, "stage")
    _staging_paths.get([]).append(path)
    return path


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a staging directory and return a DataFrame backed by those files.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for deciding whether to broadcast the result in later joins.
    Filters on the ``partition_by`` column benefit from partition pruning.
    """
    return _stored(rows, new_staging_path(rows.sparkSession), partition_by)


class IterationState:
    """Materializes the state of each loop iteration, then deletes the previous iteration's files."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state. This invalidates the DataFrame returned by the previous call."""
        previous_path, self._path = self._path, new_staging_path(self._spark)
        state_df = _stored(rows, self._path)
        if previous_path:
            _remove_staging_dir(self._spark, previous_path)
        return state_df


def _stored(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _remove_staging_dir(spark: SparkSession, path: str) -> None:
    parent, _, name = path.rpartition("/")
    Folder(spark, parent).remove(name)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the staging directories that ``materialize`` wrote inside the block.

    Consume all materialized results before exiting. Directories written outside such a block are not cleaned up.
    """
    paths: list[str] = []
    token = _staging_paths.set(paths)
    try:
        yield
    finally:
        _staging_paths.reset(token)
        for path in paths:
            _remove_staging_dir(spark, path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks in one do not delay the others."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
