"""Utilities for Python workers: package distribution, shared storage access and size-bounded text batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tallyhouse.session import new_checkpoint_path
from tallyhouse.sources.folders import Folder

# Processing a slice of text uses roughly twenty times its size in memory.
SLICE_BYTES = 4 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on executors where it is not installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_checkpoint_path(spark, "code"))
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.create(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{zip_name}")
    _shipped_contexts.add(spark.sparkContext)


def resolve_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, _, rest = path.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


@contextmanager
def whole_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. Every attempt of a task must write the same bytes."""
    fs, target_path = resolve_file_system(path)
    parent_dir = target_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, target_path)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return coalesce(make_valid_utf8(column), lit(""))


def find_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    starts = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *starts, len(values)])
        if start < stop
    ]


def slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Group whole texts into slices of at most ``SLICE_BYTES``, not counting each slice's first text."""
    return find_runs(
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )


def apply_text_udf(
    spark: SparkSession,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Apply a vectorized function to the ``text`` column as an Arrow UDF.

    Each task calls ``func_factory`` once to get the function, which must return one result per text.
    Only ``text`` is serialized to Python. The UDF is marked non-deterministic solely to stop the
    optimizer from evaluating it a second time for a filter.
    """
    ship_package(spark)

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
            )

    return process_batches.asNondeterministic()(sanitize_text())
