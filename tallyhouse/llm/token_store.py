"""Token ids in raw binary shards, with a minimal perfect hash index for lookup by document id.

A store is a directory with the following layout. Binary files are little-endian.

``payload/<shard>.bin``  Raw token ids, 16-bit if the vocabulary fits and 32-bit otherwise. Documents are
                         sorted by ascending id across shards, and each is terminated by ``end_id``.
``index/<part>.mph``     An 8-byte key count, the perfect hash pilots, and one record per slot:
                         fingerprint, offset, shard and length.
``unindexed/``           Parquet files with the locations of rows that cannot be looked up by key: rows
                         with a null id, and all but the first row of a duplicate id.
``manifest.json``        The token id dtype, the number of index partitions, and each shard's start offset.
                         It is written last, so its presence marks the store as complete.

A lookup reads one pilot, one record and the token ids, regardless of store size. The fingerprint is a
bijective hash of the key, so an unknown key never produces a false positive.
"""

import json
import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32, spark_partition_id

from tallyhouse.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from tallyhouse.llm.token_ids import encoder_for
from tallyhouse.llm.words import lengths_to_offsets, mix64
from tallyhouse.llm.workers import (
    SLICE_BYTES,
    resolve_file_system,
    sanitize_text,
    find_runs,
    ship_package,
    slice_by_bytes,
    whole_file,
)
from tallyhouse.session import materialize, get_shuffle_partitions
from tallyhouse.sources.folders import Folder

_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
_LOCATION_SCHEMA = "doc_id bigint, offset bigint, shard int, n_tokens int"
_SIZE_BYTES = 8
_READ_AHEAD = 1 << 16


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    keys_per_part: int = 1 << 20,
) -> "TokenStore":
    """Tokenize documents with a ``tokenizers`` JSON file and write a new store to a path shared by all executors.

    The shard and index partition counts roughly match the shuffle partition count. Index partitions are
    added as needed to meet ``keys_per_part``, which bounds the memory used to build each one.

    Null or empty text is stored as just ``end_id``. Every row is stored: rows with the same id are sorted
    by text and only the first is indexed, while rows with a null id come last and are not indexed. Empty
    input produces an empty store. Texts are never truncated, and other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = Folder(spark, path)
    if folder.names("."):
        raise FileExistsError(f"{path} is not empty")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    id_type = (
        "<u2" if max(encoder_for(definition).largest_id, end_id) < 1 << 16 else "<u4"
    )

    sort_order = asc_nulls_last("doc_id")
    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    sharded = texts.repartitionByRange(sort_order).sortWithinPartitions(
        sort_order, "text"
    )
    tokenizer = spark.sparkContext.broadcast(definition)
    write_shard = partial(
        _write_shard,
        root=folder.path,
        tokenizer=tokenizer,
        end_id=end_id,
        id_type=id_type,
    )
    with_shard_id = sharded.withColumn("shard", spark_partition_id())
    locations = materialize(
        with_shard_id.mapInArrow(write_shard, f"{_LOCATION_SCHEMA}, indexed boolean")
    )

    shard_sizes = dict(locations.groupBy("shard").sum("n_tokens").collect())
    shards = range(max(shard_sizes, default=-1) + 1)
    manifest = {
        "id_type": id_type,
        "parts": max(
            get_shuffle_partitions(spark), math.ceil(locations.count() / keys_per_part)
        ),
        "shard_starts": lengths_to_offsets(
            [shard_sizes.get(shard, 0) for shard in shards]
        ).tolist(),
    }
    _write_index(
        locations.filter("indexed").drop("indexed"), folder.path, manifest["parts"]
    )
    locations.filter("NOT indexed").drop("indexed").write.parquet(
        _unindexed_folder(folder.path)
    )
    folder.create_text("manifest.json", json.dumps(manifest))
    return TokenStore(folder.path, **manifest)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a fully written store. ``get`` does not need Spark, so it can be used in a data loader."""

    path: str
    id_type: str
    parts: int
    shard_starts: list[int]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        """Open the store at ``path`` by reading its manifest."""
        folder = Folder(spark, path)
        return cls(folder.path, **json.loads(folder.read_text("manifest.json")))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids in constant time, or None if the key is not found."""
        batches = self._read(
            [
                self._locate_in(
                    _get_index_partition(doc_id, self.parts),
                    np.array([doc_id], np.int64),
                )
            ]
        )
        return next(
            (np.frombuffer(batch["ids"][0].as_py(), "<u4") for batch in batches), None
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Read one row for each distinct ``doc_id`` in ``keys`` that exists in the store.

        ``start`` is the document's global token offset, ``n_tokens`` is its token count including
        ``end_id``, and ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
        """
        ship_package(keys.sparkSession)
        distinct_keys = keys.select(col("doc_id").cast("bigint")).dropna().distinct()
        locations = (
            _with_index_partition(distinct_keys, self.parts)
            .groupBy("part")
            .applyInArrow(lambda group: self._locate(group), _LOCATION_SCHEMA)
        )
        return self._fetch_places(locations)

    def fetch_unindexed(self, spark: SparkSession) -> DataFrame:
        """Like ``fetch``, but read the unindexed rows: null ids and all but the first row of a duplicate id."""
        ship_package(spark)
        return self._fetch_places(
            spark.read.schema(_LOCATION_SCHEMA).parquet(_unindexed_folder(self.path))
        )

    def _fetch_places(self, locations: DataFrame) -> DataFrame:
        # An explicit partition count prevents coalescing into one task: location rows are tiny but expand to many tokens.
        by_shard = locations.repartition(
            len(self.shard_starts), "shard"
        ).sortWithinPartitions("shard", "offset")
        return by_shard.mapInArrow(
            self._read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def _locate(self, keys: pa.Table) -> pa.Table:
        return pa.table(
            self._locate_in(keys["part"][0].as_py(), keys["doc_id"].to_numpy())
        )

    def _locate_in(self, partition: int, doc_ids: np.ndarray) -> pa.RecordBatch:
        """Look up the locations of ``doc_ids`` in one index partition, omitting unknown keys."""
        fs, file_path = resolve_file_system(_index_file(self.path, partition))
        fingerprints = _fingerprints(doc_ids)
        with fs.open_input_file(file_path) as index:
            num_keys = int.from_bytes(index.read(_SIZE_BYTES), "little")
            if not num_keys:
                return _build_location_batch(doc_ids[:0], np.zeros(0, _RECORD_DTYPE))
            pilots = _read_items(
                index, _SIZE_BYTES, PILOT_DTYPE, compute_buckets(fingerprints, num_keys)
            )
            records_offset = _SIZE_BYTES + PILOT_DTYPE.itemsize * bucket_count(num_keys)
            records = _read_items(
                index,
                records_offset,
                _RECORD_DTYPE,
                compute_slots(fingerprints, pilots, num_keys),
            )
        is_match = records["fingerprint"] == fingerprints
        return _build_location_batch(doc_ids[is_match], records[is_match])

    def _read(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_per_token = np.dtype(self.id_type).itemsize
        for batch in batches:
            shards = batch["shard"].to_numpy()
            offsets = batch["offset"].to_numpy()
            lengths = batch["n_tokens"].to_numpy().astype(np.int64)
            # Both terms are non-decreasing, so the sum changes at every shard boundary and token slice boundary.
            for run in find_runs(shards + np.cumsum(lengths) // SLICE_BYTES):
                shard = shards[run.start]
                fs, file_path = resolve_file_system(_payload_file(self.path, shard))
                with fs.open_input_file(file_path) as payload:
                    buffers = _read_ranges(
                        payload,
                        offsets[run] * bytes_per_token,
                        lengths[run] * bytes_per_token,
                    )
                    ids = [
                        np.frombuffer(buffer, self.id_type).astype("<u4").tobytes()
                        for buffer in buffers
                    ]
                start = self.shard_starts[shard] + offsets[run]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][run],
                        "start": start,
                        "n_tokens": lengths[run],
                        "ids": ids,
                    }
                )


def _payload_file(root: str, shard: int) -> str:
    return f"{root}/payload/{shard:07d}.bin"


def _index_file(root: str, partition: int) -> str:
    return f"{root}/index/{partition:07d}.mph"


def _unindexed_folder(root: str) -> str:
    return f"{root}/unindexed"


def _fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    return mix64(doc_ids.view(np.uint64), 0)


def _with_index_partition(keys: DataFrame, num_partitions: int) -> DataFrame:
    return keys.withColumn("part", crc32(col("doc_id").cast("string")) % num_partitions)


def _get_index_partition(doc_id: int, num_partitions: int) -> int:
    """Compute one key's index partition without Spark. Must match ``_with_index_partition``."""
    return zlib.crc32(str(doc_id).encode()) % num_partitions


def _build_location_batch(doc_ids: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc_id": doc_ids} | {name: records[name] for name in _RECORD_DTYPE.names[1:]}
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    root: str,
    tokenizer: Broadcast,
    end_id: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    """Stream a sorted partition to its payload file, yielding each row's location and whether to index it."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encode = encoder_for(tokenizer.value)
    tokens_written = 0
    last_id = pa.nulls(1, pa.int64())
    with whole_file(_payload_file(root, first_batch["shard"][0].as_py())) as payload:
        for rows in (
            batch[row_slice]
            for batch in chain([first_batch], batches)
            for row_slice in slice_by_bytes(batch["text"])
        ):
            ids, offsets = encode(rows["text"])
            payload.write(np.insert(ids.astype(id_type), offsets[1:], end_id))
            lengths = (np.diff(offsets) + 1).astype(np.int32)
            *starts, tokens_written = tokens_written + lengths_to_offsets(lengths)
            doc_ids = rows["doc_id"]
            previous_ids, last_id = (
                pa.concat_arrays([last_id, doc_ids[:-1]]),
                doc_ids[-1:],
            )
            indexed = pc.coalesce(
                pc.not_equal(doc_ids, previous_ids), doc_ids.is_valid()
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "offset": starts,
                    "shard": rows["shard"],
                    "n_tokens": lengths,
                    "indexed": indexed,
                }
            )


def _write_index(locations: DataFrame, root: str, num_partitions: int) -> None:
    """Build each index partition in its own task. Empty ones are written too, so a missing file is an error."""

    def write_partition(partition: pa.Table, entries: pa.Table) -> pa.Table:
        entries = entries.sort_by([("shard", "ascending"), ("offset", "ascending")])
        fingerprints, first_indices = np.unique(
            _fingerprints(entries["doc_id"].to_numpy()), return_index=True
        )
        num_keys = len(fingerprints)
        pilots = find_pilots(fingerprints)
        slots = compute_slots(
            fingerprints, pilots[compute_buckets(fingerprints, num_keys)], num_keys
        )
        records = np.zeros(num_keys, _RECORD_DTYPE)
        records["fingerprint"][slots] = fingerprints
        for name in _RECORD_DTYPE.names[1:]:
            records[name][slots] = entries[name].to_numpy()[first_indices]
        with whole_file(_index_file(root, partition["part"][0].as_py())) as index:
            index.write(
                num_keys.to_bytes(_SIZE_BYTES, "little")
                + pilots.tobytes()
                + records.tobytes()
            )
        return partition

    all_partitions = (
        locations.sparkSession.range(num_partitions).toDF("part").groupBy("part")
    )
    written_partitions = all_partitions.cogroup(
        _with_index_partition(locations, num_partitions).groupBy("part")
    ).applyInArrow(write_partition, "part bigint")
    written_partitions.write.format("noop").mode("overwrite").save()


def _read_items(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Read the items at ``indices`` from an array that starts at byte ``base_offset``."""
    unique_indices, inverse = np.unique(indices, return_inverse=True)
    buffers = _read_ranges(
        file,
        base_offset + unique_indices * dtype.itemsize,
        np.full(len(unique_indices), dtype.itemsize),
    )
    return np.frombuffer(b"".join(buffers), dtype)[inverse]


def _read_ranges(
    file: pa.NativeFile, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[bytes]:
    """Yield the bytes of each range, coalescing nearby ranges into one read. ``starts`` must be ascending."""
    buffer_start, buffer = 0, b""
    for start, length in zip(starts.tolist(), lengths.tolist()):
        if start + length > buffer_start + len(buffer):
            buffer_start = start
            buffer = file.read_at(max(length, _READ_AHEAD), start)
            if len(buffer) < length:
                raise EOFError(
                    "a file of the token store is shorter than its index says"
                )
        yield buffer[start - buffer_start : start - buffer_start + length]
