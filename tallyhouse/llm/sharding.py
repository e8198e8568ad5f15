"""A uniform shuffle into shards of exact sizes, with one exchange and built-in functions only.

This follows Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment" (2003). In a
uniform permutation, the row counts from each sender to each receiver follow a multivariate hypergeometric
distribution, so this communication matrix is sampled first. Each sender permutes its rows and splits them
into runs of the sampled lengths, the runs are exchanged, and each receiver permutes its incoming rows.

A sender is a contiguous range of stored rows, and a receiver is a contiguous range of one shard's slots, so
a shard of any size is spread over many tasks. All randomness is derived from the seed and row addresses,
so a retried task sends the same rows to the same partitions.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    explode,
    expr,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.llm.addresses import with_row_addresses
from tallyhouse.session import get_shuffle_partitions

# The matrix is broadcast, so senders are merged until it has at most this many cells or a single row.
_MAX_CELLS = 1 << 16
_SWAP_ROUNDS = 64


def shuffle_into_shards(rows: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Randomly assign each row a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Shard sizes differ by at most one row, with the larger shards first. The result is deterministic for the
    same files and settings. Column values are ignored: null, empty, long and duplicate rows each take one
    slot. Empty input gives empty output. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = rows.sparkSession
    addressed_df = with_row_addresses(rows)
    num_rows = addressed_df.count()

    receivers_per_shard = math.ceil(get_shuffle_partitions(spark) / num_shards)
    capacities = np.array(
        [
            _split_evenly(size, receivers_per_shard)
            for size in _split_evenly(num_rows, num_shards)
        ]
    )
    num_senders = max(
        min(get_shuffle_partitions(spark), _MAX_CELLS // capacities.size), 1
    )
    rows_per_sender = max(math.ceil(num_rows / num_senders), 1)
    sender_sizes = np.diff([*range(0, num_rows, rows_per_sender), num_rows])
    matrix = communication_matrix(sender_sizes, capacities.ravel(), seed)

    start = col("number") - col("number") % rows_per_sender
    indexed_df = _with_row_index(addressed_df).withColumns(
        {"start": start, "load": least(lit(rows_per_sender), num_rows - start)}
    )
    local_rank = _permute_index(
        col("number") - col("start"), col("load"), xxhash64(lit(seed), "start")
    )
    ranked_df = indexed_df.select("row", (col("start") + local_rank).alias("rank"))

    width = max(num_rows // max(matrix.size, 1), 1)
    join_condition = expr(
        f"rank DIV {width} = bucket AND rank BETWEEN first_rank AND last_rank"
    )
    routed_df = ranked_df.join(
        broadcast(_build_routing_table(spark, matrix, capacities, width)),
        join_condition,
    )
    repartitioned_df = routed_df.repartitionById(capacities.size, "receiver")

    receiver_window = Window.partitionBy("receiver").orderBy(
        xxhash64("rank", lit(seed)), "rank"
    )
    assigned_df = repartitioned_df.withColumn(
        "slot", col("first_slot") + row_number().over(receiver_window) - 1
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return assigned_df.select(row.alias("row")).select("row.*")


def communication_matrix(
    sender_sizes: np.ndarray, capacities: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the sender-to-receiver row counts of a uniform permutation, with exact row and column sums."""
    # NumPy's newer Generator API rejects populations of a billion or more.
    rng = np.random.RandomState(seed % 2**32)
    matrix = np.zeros((len(sender_sizes), len(capacities)), np.int64)
    remaining_capacities = capacities.astype(np.int64)
    for sender, num_rows in enumerate(sender_sizes):
        matrix[sender] = _multivariate_hypergeometric(
            rng, remaining_capacities, num_rows
        )
        remaining_capacities -= matrix[sender]
    return matrix


def _multivariate_hypergeometric(
    rng: np.random.RandomState, capacities: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` free slots by repeatedly bisecting the receivers, and return the count per receiver."""
    depth = (len(capacities) - 1).bit_length()
    padded = np.pad(capacities, (0, 2**depth - len(capacities)))
    counts = np.array([sample_size])
    for _ in range(depth):
        left_capacity, right_capacity = padded.reshape(len(counts), 2, -1).sum(axis=2).T
        left_counts = np.zeros_like(counts)
        nonzero = counts > 0
        left_counts[nonzero] = rng.hypergeometric(
            left_capacity[nonzero], right_capacity[nonzero], counts[nonzero]
        )
        counts = np.column_stack([left_counts, counts - left_counts]).ravel()
    return counts[: len(capacities)]


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [
        total // num_parts + (part < total % num_parts) for part in range(num_parts)
    ]


def _with_row_index(addressed_df: DataFrame) -> DataFrame:
    """Add a global row index in file order. The broadcast has one row per file, like Spark's own file listing."""
    file_offset = F.sum("count").over(Window.orderBy("file")) - col("count")
    offsets_df = (
        addressed_df.groupBy("file").count().select("file", file_offset.alias("before"))
    )
    return addressed_df.join(broadcast(offsets_df), "file").selectExpr(
        "row", "before + position AS number"
    )


def _permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` to its position in a random permutation of 0 to ``size - 1``.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (2012). Unlike a sort, it gives a row
    the same rank regardless of how the sender's files are split into tasks.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - position, size)
        return when(
            xxhash64(key, round_number, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(sequence(lit(1), lit(_SWAP_ROUNDS)), index, swap_or_not)


def _build_routing_table(
    spark: SparkSession, matrix: np.ndarray, capacities: np.ndarray, width: int
) -> DataFrame:
    """Map rank ranges to receivers, with one row for each ``bucket`` of ``width`` ranks that a range overlaps."""
    first_slots = (np.cumsum(capacities, axis=1) - capacities).ravel()
    run_lengths = matrix[matrix > 0]
    receivers = np.nonzero(matrix)[1]
    run_ends = np.cumsum(run_lengths)
    routes = np.column_stack(
        [run_ends - run_lengths, run_ends - 1, receivers, first_slots[receivers]]
    )
    routes_col = from_json(lit(json.dumps(routes.tolist())), "array<array<bigint>>")
    return (
        spark.range(1, numPartitions=1)
        .select(explode(routes_col).alias("cell"))
        .selectExpr(
            "cell[0]",
            "cell[1]",
            "int(cell[2])",
            f"int(cell[2] DIV {capacities.shape[1]})",
            "cell[3]",
        )
        .toDF("first_rank", "last_rank", "receiver", "shard", "first_slot")
        .withColumn(
            "bucket",
            expr(f"explode(sequence(first_rank DIV {width}, last_rank DIV {width}))"),
        )
    )
