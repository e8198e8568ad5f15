"""Join small results back to stored rows without shuffling the rows or their text.

A row's address is its Parquet file and its row index in that file. Unlike a partition id, it is stable
when executors are lost and a scan is split differently, and unlike an id column it is never null or duplicated.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.workers import resolve_file_system, find_runs, ship_package
from tallyhouse.session import materialize, get_shuffle_partitions, new_staging_path
from tallyhouse.sources.folders import Folder

ADDRESS_COLUMNS = ("block", "position")

_ROWS_PER_BLOCK = 4096
_ROW_GROUP_BYTES = 4 << 20


def with_row_addresses(rows: DataFrame) -> DataFrame:
    """Wrap each row in a ``row`` struct and add its ``file``, contiguous ``position`` in that file, and ``block``.

    A block is a few thousand consecutive rows of one file. A Parquet table is read in place and must not
    change while in use. Any other DataFrame is first materialized to the shared directory.
    """
    stored = rows if _is_parquet_table(rows) else materialize(rows)
    metadata = stored.metadataColumn("_metadata")
    addressed = stored.select(
        struct("*").alias("row"),
        metadata["file_path"].alias("file"),
        metadata["file_size"].alias("file_bytes"),
        metadata["row_index"].alias("position"),
    )
    return addressed.withColumn("block", compute_block_id(_ROWS_PER_BLOCK))


def compute_block_id(rows_per_block: int) -> Column:
    """Compute an id shared by each group of ``rows_per_block`` consecutive rows in a file."""
    return xxhash64("file", expr(f"position DIV {rows_per_block}"))


def get_input_bytes(addressed: DataFrame) -> int:
    """Return the total size of the input files without reading any data columns."""
    return addressed.where("position = 0").agg(F.sum("file_bytes")).first()[0] or 0


def _is_parquet_table(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project" and plan.deterministic():
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().toString().lower() == "parquet"
    )


class BlockMessageStore:
    """Stores ``messages`` in the shared directory, bucketed by ``block``, so tasks can fetch those for their rows."""

    def __init__(self, messages: DataFrame):
        spark = messages.sparkSession
        self._path = Folder(spark, new_staging_path(spark)).path
        self._boxes = get_shuffle_partitions(spark)
        self._schema = messages.schema
        bucketed = messages.withColumn(
            "box", pmod("block", lit(self._boxes))
        ).repartition("box")
        writer = bucketed.sortWithinPartitions("box", "block").write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.parquet(self._path, partitionBy="box")

    def letters(self, spark: SparkSession) -> DataFrame:
        """Read all stored messages."""
        return spark.read.schema(self._schema).parquet(self._path).drop("box")

    def fetch(self, block: int) -> pa.Table:
        """Read the messages for one block. Runs inside tasks and does not need a SparkSession."""
        fs, root = resolve_file_system(self._path)
        if fs.get_file_info(root).type == FileType.NotFound:
            raise FileNotFoundError(
                f"{self._path} is gone, or spark.checkpoint.dir is not shared"
            )
        bucket_path = f"{root}/box={block % self._boxes}"
        if fs.get_file_info(bucket_path).type == FileType.NotFound:
            return to_arrow_schema(self._schema).empty_table()
        return pq.read_table(
            bucket_path,
            filesystem=fs,
            filters=[("block", "=", block)],
            partitioning=None,
            use_threads=False,
        )


def isin_by_block(
    spark: SparkSession, column: str, get_values: Callable[[int], np.ndarray]
) -> Column:
    """Check whether an integer column is among the values ``get_values`` returns for the row's ``block``."""
    ship_package(spark)

    @arrow_udf("boolean")
    def is_member(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        get_cached_values = lru_cache(maxsize=1)(get_values)
        for batch in batches:
            blocks, values = (array.to_numpy() for array in batch)
            masks = [
                np.isin(values[run], get_cached_values(int(blocks[run.start])))
                for run in find_runs(blocks)
            ]
            yield pa.array(np.concatenate(masks))

    return is_member("block", column)


def join_by_address(rows: DataFrame, messages: DataFrame) -> DataFrame:
    """Inner join wide stored ``rows`` with narrow ``messages`` on the row address. Only the messages are shuffled."""
    ship_package(rows.sparkSession)
    store = BlockMessageStore(messages)
    payload_schema = messages.drop(*ADDRESS_COLUMNS).schema

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetch = lru_cache(maxsize=1)(store.fetch)
        for block in (
            batch[run]
            for batch in batches
            for run in find_runs(batch["block"].to_numpy())
        ):
            block_messages = fetch(block["block"][0].as_py())
            indices = pc.index_in(
                block_messages["position"], block["position"]
            ).combine_chunks()
            joined = block.drop_columns(ADDRESS_COLUMNS).take(indices.drop_null())
            for name in payload_schema.names:
                joined = joined.append_column(
                    name,
                    block_messages[name].filter(indices.is_valid()).combine_chunks(),
                )
            yield joined

    return rows.mapInArrow(
        join_batches, StructType([*rows.drop(*ADDRESS_COLUMNS).schema, *payload_schema])
    )


def drop_rows_by_address(addressed: DataFrame, rows_to_drop: DataFrame) -> DataFrame:
    """Return the original rows whose address is not in ``rows_to_drop``. Only the addresses are shuffled."""
    store = BlockMessageStore(rows_to_drop.select(*ADDRESS_COLUMNS))
    should_drop = isin_by_block(
        addressed.sparkSession,
        "position",
        lambda block: store.fetch(block)["position"].to_numpy(),
    )
    return addressed.where(~should_drop).select("row.*")
