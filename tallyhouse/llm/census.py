"""Count each hash across the corpus and send its frequency back to every block of rows that contains it.

Hashes are reduced to shorter keys, and each key range is assigned to a reducer, its *owner*. A block reports its
keys and their counts, sorted and Golomb-coded, and the owners respond with the frequency *level* of each key
counted more than once: ``ceil(log2(total))``.

A larger corpus needs more owners, and reporting directly to all of them would shrink each report to a single key.
Each sender therefore writes to at most ``MAX_FAN_OUT`` ranges. A range with several owners has one *relay* per
owner, which pre-aggregates a share of the range's reports, forwards the partial sums to narrower ranges, and routes
the responses back. Reports thus still hold hundreds of keys, and an owner's fan-in stays bounded even for a hot key
that appears in every block.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import golomb
from tallyhouse.llm.words import lengths_to_offsets
from tallyhouse.llm.workers import find_runs
from tallyhouse.session import materialize

MAX_FAN_OUT = 1024
REPORT = pa.schema(
    {
        "block": pa.int64(),
        "start": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)

_ANSWER = pa.schema(
    {
        "block": pa.int64(),
        "start": pa.int64(),
        "keys": pa.binary(),
        "levels": pa.binary(),
    }
)
_KEYS_PER_OWNER = 1 << 28


@dataclass(frozen=True)
class Census:
    """A tree aggregation of key counts over ``owners`` reducers. ``spans`` is owners per range by hop, down to 1."""

    owners: int
    spans: tuple[int, ...]

    @classmethod
    def among(cls, num_owners: int) -> "Census":
        """Build the aggregation tree with the fewest hops, using the same fan-out at each hop."""
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= num_owners)
        fan_out = math.ceil(num_owners ** (1 / hops))
        return cls(num_owners, tuple(fan_out**hop for hop in reversed(range(hops))))

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Map unsigned 64-bit hashes to their aggregation keys."""
        return (hashes % np.uint64(self.owners * _KEYS_PER_OWNER)).view(np.int64)

    def report(self, block: int, hashes: np.ndarray) -> pa.RecordBatch:
        """Build count reports for a batch of a block's hashes. A block may report in any number of batches."""
        return _build_reports(
            block, *np.unique(self.keys(hashes), return_counts=True), self.spans[0]
        )

    def answer(self, reports: DataFrame) -> DataFrame:
        """Return one response per report, keyed by the sending ``block``. Decode them with ``FrequencyLevels``."""
        span, *child_spans = self.spans
        if not child_spans:
            return reports.groupBy("start").applyInArrow(
                _aggregate_reports, from_arrow_schema(_ANSWER)
            )
        relay_id = col("start") + pmod(xxhash64("block", "keys"), lit(span))
        by_relay = materialize(reports).withColumn("relay", relay_id).groupBy("relay")
        sums = by_relay.applyInArrow(
            lambda group: _relay_reports(group, child_spans[0]),
            from_arrow_schema(REPORT),
        )
        answers = Census(self.owners, tuple(child_spans)).answer(sums)
        return by_relay.cogroup(answers.groupBy("block")).applyInArrow(
            _relay_responses, from_arrow_schema(_ANSWER)
        )


class FrequencyLevels:
    """Key-to-frequency-level lookup built from the responses to one block. A key counted only once has level 0."""

    def __init__(self, answers: pa.Table):
        # Append a maximum-value sentinel so that searchsorted always returns an in-bounds index.
        keys = np.concatenate([*_decode_keys(answers), [np.iinfo(np.int64).max]])
        levels = np.frombuffer(
            b"".join([*answers["levels"].to_pylist(), bytes(1)]), np.uint8
        )
        self._keys, first_indices = np.unique(keys, return_index=True)
        self._levels = levels[first_indices]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        return self._levels[indices] * (self._keys[indices] == keys)


def _build_reports(
    block: int, keys: np.ndarray, counts: np.ndarray, span: int
) -> pa.RecordBatch:
    """Build one report per range of ``span`` owners that contains any of ``keys``, which must be sorted ascending."""
    offsets = keys % (span * _KEYS_PER_OWNER)
    starts = keys - offsets
    reports = [
        {
            "block": block,
            "start": starts[run.start],
            "keys": golomb.encode(offsets[run]),
            "counts": golomb.encode(np.cumsum(counts[run] - 1)),
        }
        for run in find_runs(starts)
    ]
    return pa.RecordBatch.from_pylist(reports, REPORT)


def _aggregate_reports(reports: pa.Table) -> pa.Table:
    keys = _decode_keys(reports)
    _, totals, inverse = _sum_counts_by_key(reports, keys)
    return _build_responses(
        reports, keys, np.ceil(np.log2(totals)).astype(np.uint8)[inverse]
    )


def _relay_reports(reports: pa.Table, span: int) -> pa.Table:
    """Pre-aggregate a relay's incoming reports and emit the sums, using the relay id as the block id."""
    unique_keys, totals, _ = _sum_counts_by_key(reports, _decode_keys(reports))
    return pa.table(
        _build_reports(reports["relay"][0].as_py(), unique_keys, totals, span)
    )


def _relay_responses(reports: pa.Table, answers: pa.Table) -> pa.Table:
    keys = _decode_keys(reports)
    return _build_responses(
        reports, keys, FrequencyLevels(answers)(np.concatenate(keys))
    )


def _decode_keys(messages: pa.Table) -> list[np.ndarray]:
    starts = messages["start"].to_pylist()
    encoded_keys = messages["keys"].to_pylist()
    return [
        start + golomb.decode(encoded) for start, encoded in zip(starts, encoded_keys)
    ]


def _sum_counts_by_key(
    reports: pa.Table, keys: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique keys, their total counts, and each reported key's index into the unique keys."""
    counts = [
        np.diff(golomb.decode(encoded), prepend=0) + 1
        for encoded in reports["counts"].to_pylist()
    ]
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return (
        unique_keys,
        np.bincount(inverse, np.concatenate(counts)).astype(np.int64),
        inverse,
    )


def _build_responses(
    reports: pa.Table, keys: list[np.ndarray], levels: np.ndarray
) -> pa.Table:
    """Build each report's response from its ``keys`` with a nonzero level. ``levels`` has an entry per reported key."""
    report_levels = np.split(
        levels, lengths_to_offsets([len(chunk) for chunk in keys])[1:-1]
    )
    starts = reports["start"].to_pylist()
    encoded_keys = [
        golomb.encode(chunk[level > 0] - start)
        for start, chunk, level in zip(starts, keys, report_levels)
    ]
    encoded_levels = [level[level > 0].tobytes() for level in report_levels]
    return pa.table(
        [reports["block"], starts, encoded_keys, encoded_levels], schema=_ANSWER
    )
