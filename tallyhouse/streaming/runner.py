"""Run streaming jobs with exactly-once writes for each micro-batch.

State is kept in warehouse tables rather than Spark's state store. No watermark is needed to
bound it, so late rows are never dropped, and batch jobs can read the same tables.

Spark replays the last micro-batch on restart. To make writes idempotent, each table stores a commit
marker with the batch's rows, and a batch is applied only to tables that have not yet committed it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.amendments import exclude_erased_users
from tallyhouse.plans.model import ERASED_USERS
from tallyhouse.session import temporary_stages
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.schemas import RAW_TABLES, to_ddl
from tallyhouse.sources.tables import Table, TableSpec, Warehouse

BATCH_BYTES = 64 * 1024**3

_COMMIT_KEY_PREFIX = "stream "


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger. A replayed batch has the same ``stream_id`` and ``number``."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def receipt(self) -> dict[str, int]:
        """The commit marker to store in the table metadata with every write for this batch."""
        return {_COMMIT_KEY_PREFIX + self.stream_id: self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if this batch has not yet been committed to ``table``."""
        return table.notes.get(_COMMIT_KEY_PREFIX + self.stream_id, -1) < self.number

    def append_once(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` to ``table`` unless this batch is already committed to it."""
        if self.is_new_to(table):
            table.append(rows, self.receipt)


class SourceChangedError(ValueError):
    """A stream's checkpoint belongs to a different source, so resuming could skip or duplicate rows."""


def check_not_batch_only(table: Table) -> None:
    """Raise if only batch loads have written to ``table``, since a stream cannot tell which rows they ingested."""
    if table.exists and not any(
        key.startswith(_COMMIT_KEY_PREFIX) for key in table.notes
    ):
        raise ValueError(
            f"{table.spec.name} was filled by batch loads, and a stream would count their rows again"
        )


def read_stream(
    spark: SparkSession, path: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from ``path`` using a raw table's schema. Files are never split across batches."""
    reader = spark.readStream.schema(to_ddl(RAW_TABLES[table_name])).option(
        "recursiveFileLookup", True
    )
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[MicroBatch], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each batch, checkpointing in the warehouse under ``name``.

    With a ``trigger_interval``, such as "10 minutes", the query runs until it is stopped. Otherwise it
    processes all available data and terminates.
    """
    spark_context = warehouse.spark.sparkContext

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        # Table versions superseded by the previous batch have been unused for a full trigger, so clean them up.
        warehouse.tidy()
        if "user_id" in rows.columns:
            warehouse[ERASED_USERS].refresh()
            rows = exclude_erased_users(warehouse, rows)
        with temporary_stages(warehouse.spark):
            process_batch(
                MicroBatch(
                    rows,
                    spark_context.getLocalProperty("sql.streaming.queryId") or name,
                    batch_id,
                )
            )

    checkpoint_dir = f"{warehouse.root}/_progress/{name}"
    writer = stream_df.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def open_source_stream(
    warehouse: Warehouse,
    target: TableSpec,
    source_dir: str,
    table_name: str,
    inbox: str | None,
    batch_bytes: int,
) -> DataFrame:
    """Open the source stream for ``target``: the ``inbox`` directory if given, otherwise the raw table in place.

    Later runs pick up files added to a directory. Spark tracks files by name only, so this raises
    ``SourceChangedError`` if the source differs from the first run's or a single-file table has changed.
    """
    path = Folder(warehouse.spark, inbox or f"{source_dir}/{table_name}.parquet").path
    parent_path, _, basename = path.rpartition("/")
    parent_dir = Folder(warehouse.spark, parent_path)
    source_id = path
    if parent_dir.has_file(basename):
        source_id += f" ({parent_dir.size(basename)} bytes, written at {parent_dir.modified(basename)})"
        # Spark can stream a single file only if the path is a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"

    source_registry = Folder(warehouse.spark, f"{warehouse.root}/_progress/_sources")
    if not source_registry.has_file(target.name):
        source_registry.create_text(target.name, source_id)
    if (saved_source_id := source_registry.read_text(target.name)) != source_id:
        raise SourceChangedError(
            f"{target.name} is fed from {saved_source_id}, not from {source_id}"
        )
    return read_stream(warehouse.spark, path, table_name, batch_bytes)
