"""Exact duplicate detection using an exchange of Golomb-coded fingerprints.

This follows Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data
Problems" (2013):

1. Each partition sorts the short fingerprints of its texts and sends each range, Golomb-coded, to the
   reducer that owns it. A fingerprint is sent at most twice, regardless of the number of duplicates.
2. The owner responds to each message with a bitmap of the fingerprints it received more than once.
3. Only the flagged rows, the duplicate candidates, are shuffled, and their texts are compared byte by byte.

A unique text therefore costs a few bytes of network traffic and is not shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, struct, xxhash64

from tallyhouse.llm import golomb
from tallyhouse.llm.addresses import (
    BlockMessageStore,
    compute_block_id,
    isin_by_block,
    with_row_addresses,
)
from tallyhouse.llm.words import lengths_to_offsets
from tallyhouse.llm.workers import find_runs, ship_package
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize, get_shuffle_partitions

_ROWS_PER_SENDER = 1 << 20


def mark_exact_duplicates(
    documents: DataFrame,
    false_suspects: float = 1 / 1024,
    rows_per_owner: int = 1 << 21,
) -> DataFrame:
    """Add ``keep_id`` (the largest id with the same text), ``group_size`` and ``kept`` to each document.

    ``false_suspects`` is the false positive rate: the fraction of unique texts shuffled unnecessarily. Halving it
    adds one bit to each fingerprint. ``rows_per_owner`` bounds each owner's memory use. Neither affects the result.

    Every row is returned, and empty input gives an empty result. Null text is treated as empty text. Null ids
    sort lowest. Duplicate rows each count towards the group size, and rows tied for the largest id all have
    ``keep_id`` equal to their own id, but exactly one row per group is ``kept``. Texts of any length are
    compared in full. Other columns are passed through, unless an output column has the same name.
    """
    spark = documents.sparkSession
    ship_package(spark)
    addressed = with_row_addresses(documents)
    num_rows = max(addressed.count(), 1)
    num_owners = max(
        get_shuffle_partitions(spark), math.ceil(num_rows / rows_per_owner)
    )
    span = math.ceil(num_rows / false_suspects / num_owners)
    rows = addressed.select(
        "row",
        "position",
        compute_block_id(_ROWS_PER_SENDER).alias("block"),
        pmod(xxhash64(_text_bytes()), lit(span * num_owners)).alias("fingerprint"),
    )

    messages = rows.select("block", "fingerprint").mapInArrow(
        partial(_send_fingerprints, span=span),
        "block bigint, owner bigint, code binary",
    )
    sent = BlockMessageStore(messages.withColumn("message", xxhash64("owner", "code")))
    answers = BlockMessageStore(
        sent.letters(spark)
        .groupBy("owner")
        .applyInArrow(
            _flag_duplicate_fingerprints, "block bigint, message bigint, bitmap binary"
        )
    )
    is_unique = isin_by_block(
        spark,
        "fingerprint",
        partial(_get_unique_fingerprints, sent=sent, answers=answers, span=span),
    )

    unique_docs = _with_dedup_columns(
        rows.filter(is_unique), col("row.doc_id"), lit(1), lit(True)
    )
    return unique_docs.unionByName(_verified(materialize(rows.filter(~is_unique))))


def _text_bytes() -> Column:
    return coalesce("row.text", lit("")).cast("binary")


def _send_fingerprints(
    batches: Iterator[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    """For each block in the partition, yield one message per owner of any of its fingerprints."""
    chunks = (
        (batch["block"][run.start].as_py(), batch["fingerprint"][run].to_numpy())
        for batch in batches
        for run in find_runs(batch["block"].to_numpy())
    )
    for block, block_chunks in groupby(chunks, key=itemgetter(0)):
        fingerprints, counts = np.unique(
            np.concatenate([chunk for _, chunk in block_chunks]), return_counts=True
        )
        owners, offsets = np.divmod(
            np.repeat(fingerprints, np.minimum(counts, 2)), span
        )
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "block": block,
                    "owner": owners[run.start],
                    "code": golomb.encode(offsets[run]),
                }
                for run in find_runs(owners)
            ]
        )


def _flag_duplicate_fingerprints(messages: pa.Table) -> pa.Table:
    """For each message to one owner, return a bitmap of the fingerprints that the owner received more than once."""
    decoded = [golomb.decode(encoded) for encoded in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1,
        lengths_to_offsets([len(values) for values in decoded])[1:-1],
    )
    bitmaps = pa.array([np.packbits(mask).tobytes() for mask in duplicate_masks])
    return pa.table(
        {"block": messages["block"], "message": messages["message"], "bitmap": bitmaps}
    )


def _get_unique_fingerprints(
    block: int, sent: BlockMessageStore, answers: BlockMessageStore, span: int
) -> np.ndarray:
    """Return the block's fingerprints that occur exactly once in the corpus."""
    bitmaps = {
        answer["message"]: answer["bitmap"]
        for answer in answers.fetch(block).to_pylist()
    }
    unique_fingerprints = []
    for message in sent.fetch(block).to_pylist():
        offsets = golomb.decode(message["code"])
        is_duplicate = np.unpackbits(
            np.frombuffer(bitmaps[message["message"]], np.uint8), count=len(offsets)
        )
        unique_fingerprints.append(message["owner"] * span + offsets[is_duplicate == 0])
    return np.concatenate(unique_fingerprints)


def _verified(suspects: DataFrame) -> DataFrame:
    """Group candidates by exact text bytes. Duplicates are combined map-side, and the join splits skewed groups."""
    sort_key = struct("row.doc_id", "block", "position")
    groups = suspects.groupBy(
        col("fingerprint").alias("shared"), _text_bytes().alias("content")
    ).agg(F.max(sort_key).alias("keeper"), count("*").alias("copies"))
    join_condition = (col("fingerprint") == col("shared")) & (
        _text_bytes() == col("content")
    )
    matched = lookup_join(suspects, groups, join_condition)
    return _with_dedup_columns(
        matched, col("keeper.doc_id"), col("copies"), sort_key == col("keeper")
    )


def _with_dedup_columns(
    rows: DataFrame, keep_id: Column, group_size: Column, kept: Column
) -> DataFrame:
    row = (
        col("row")
        .withField("keep_id", keep_id)
        .withField("group_size", group_size.cast("bigint"))
    )
    return rows.select(row.withField("kept", kept).alias("row")).select("row.*")
