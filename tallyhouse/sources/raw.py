"""Readers for raw tables. Table ``name`` is the Parquet file or directory ``<source_dir>/<name>.parquet``."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.sources.schemas import RAW_TABLES, to_ddl


class SourceSchemaError(ValueError):
    """Raised when a raw table is missing or does not match its declared schema."""


def load_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table using its declared schema."""
    columns = RAW_TABLES[name]
    return (
        spark.read.schema(to_ddl(columns))
        .parquet(f"{source_dir}/{name}.parquet")
        .select(*columns)
    )


def load_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the web events with an ``event_date`` column.

    If the source is partitioned by ``event_date``, the partition column is used as is, so daily
    loads benefit from partition pruning.
    """
    events = spark.read.schema(to_ddl(RAW_TABLES["web_events"])).parquet(
        f"{source_dir}/web_events.parquet"
    )
    return with_event_date(events)


def with_event_date(events: DataFrame) -> DataFrame:
    """Derive ``event_date`` from ``event_time`` if it is missing, independent of the session time zone."""
    if "event_date" in events.columns:
        return events
    return events.withColumn("event_date", col("event_time").cast("date"))


def check_sources(
    spark: SparkSession, source_dir: str, table_names: Iterable[str]
) -> None:
    """Validate file schemas against the declared columns, reporting all mismatches in one ``SourceSchemaError``."""
    errors = []
    for name in table_names:
        try:
            actual_types = dict(
                spark.read.parquet(f"{source_dir}/{name}.parquet").dtypes
            )
        except AnalysisException as error:
            errors.append(f"{name} cannot be read ({error.getCondition()})")
            continue
        errors += [
            f"{name}.{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in RAW_TABLES[name].items()
            if actual_types.get(column) != expected_type
        ]
    if errors:
        raise SourceSchemaError("; ".join(errors))
