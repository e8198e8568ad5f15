"""Read and write bucketed Parquet directories, so joins on the bucket column avoid a shuffle.

Spark tracks bucketing only in its catalog, so reads and writes temporarily register the directory
as an external table. Dropping that table does not delete the data files.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.schemas import to_ddl

BUCKET_BYTES = 128 * 1024**2
_MIN_BUCKETS = 8
# The largest power of two that Spark accepts by default.
_MAX_BUCKETS = 65_536


def compute_bucket_count(size_in_bytes: int, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Return the bucket count for the given data size, or 0 if it is too small to benefit from bucketing.

    The count is a power of two, so a growing table is rebucketed only when its size doubles.
    """
    full_buckets = size_in_bytes // bucket_bytes
    return (
        min(1 << full_buckets.bit_length(), _MAX_BUCKETS)
        if full_buckets >= _MIN_BUCKETS
        else 0
    )


def write_bucketed(rows: DataFrame, path: str, column: str, num_buckets: int) -> None:
    """Write ``rows`` to a new bucketed directory.

    Each partition of ``rows`` should hold one bucket, because a task writes a file for every bucket it holds.
    """
    with _temporary_table_name(rows.sparkSession) as name:
        rows.write.bucketBy(num_buckets, column).sortBy(column).saveAsTable(
            name, format="parquet", path=path
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    column: str,
    num_buckets: int,
) -> DataFrame:
    """Read a directory written by ``write_bucketed``."""
    with _temporary_table_name(spark) as name:
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        bucket_clause = f"CLUSTERED BY (`{column}`) SORTED BY (`{column}`) INTO {num_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {name} ({to_ddl(schema)}) USING parquet {bucket_clause} LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"tallyhouse_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
