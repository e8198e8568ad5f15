"""Count tokens for a SentencePiece byte-pair encoding (BPE) model without producing token ids.

A text's symbols are stored in a linked list, and adjacent pairs that form a vocabulary piece are kept in
a heap ordered by rank. The best pair is merged until none remain. Each merge removes one token, so the
token count is the initial number of symbols minus the number of merges.
"""

import heapq
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.words import WordCache, lengths_to_offsets, sums_by_list
from tallyhouse.llm.workers import apply_text_udf

# Two private-use characters. Models with byte fallback encode them as bytes; others emit a single unknown token.
_UNKNOWN = "\U0010fffc\U0010fffd"


def count_tokens(documents_df: DataFrame, model_path: str) -> DataFrame:
    """Add an ``n_tokens`` column that exactly matches the ``sentencepiece`` count, excluding BOS and EOS tokens.

    Only BPE models with byte fallback are accepted. Rows are counted independently without a shuffle,
    including duplicates and rows without an id. Null and empty texts have 0 tokens, strings like ``<s>``
    are treated as ordinary text, and nothing is truncated. Empty input gives empty output. An existing
    ``n_tokens`` column is replaced; all other columns are preserved.
    """
    spark = documents_df.sparkSession
    serialized = Path(model_path).read_bytes()
    MergeCounter(serialized).check_model()
    broadcast_model = spark.sparkContext.broadcast(serialized)
    return documents_df.withColumn(
        "n_tokens",
        apply_text_udf(
            spark, lambda: _get_merge_counter(broadcast_model.value), "bigint"
        ),
    )


def count_merges(text: str, ranks: dict[str, float]) -> int:
    """Count the BPE merges in ``text``, applying the lowest rank first and breaking ties from left to right.

    Each symbol is identified by its start offset, and ``ends`` links it to the next. A heap entry is stale
    if it no longer spans exactly two symbols.
    """
    length, get_rank = len(text), ranks.get
    heap = [
        (rank, i, i + 2)
        for i in range(length - 1)
        if (rank := get_rank(text[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    ends = list(range(1, length + 2))
    prev_starts = list(range(-1, length))
    num_merges = 0
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if middle >= end or ends[middle] != end:
            continue
        num_merges += 1
        ends[start], ends[middle], prev_starts[end] = end, length, start
        prev_start = prev_starts[start]
        next_end = ends[end]
        if start and (rank := get_rank(text[prev_start:end])) is not None:
            heapq.heappush(heap, (rank, prev_start, end))
        if end < length and (rank := get_rank(text[start:next_end])) is not None:
            heapq.heappush(heap, (rank, start, next_end))
    return num_merges


class MergeCounter:
    """Counts tokens for batches of texts.

    Two bytes can only be merged if they are adjacent in some vocabulary piece. Texts are split at all other
    byte boundaries into roughly word-sized chunks, and each distinct chunk is merged only once.
    """

    def __init__(self, serialized: bytes):
        self._model = model = SentencePieceProcessor(model_proto=serialized)
        self._ranks = {
            model.id_to_piece(piece_id): -model.get_score(piece_id)
            for piece_id in range(len(model))
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        # Split points, indexed by byte pair. Never split before a UTF-8 continuation byte.
        self._cuts = np.ones((256, 256), bool)
        self._cuts[:, 0x80:0xC0] = False
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._ranks), np.uint8
        )
        self._cuts[vocab_bytes[:-1], vocab_bytes[1:]] = False
        self._memo = WordCache(self._count_chunks)

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalized = [
            self._model.normalize(text).encode() for text in texts.to_pylist()
        ]
        buffer = b"".join(normalized)
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        byte_values = np.frombuffer(buffer, np.uint8)
        is_chunk_start = np.zeros(len(byte_values) + 1, bool)
        is_chunk_start[1:-1] = self._cuts[byte_values[:-1], byte_values[1:]]
        is_chunk_start[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_chunk_start)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(buffer)
        )
        return pa.array(
            sums_by_list(
                self._memo(chunks).to_numpy(),
                np.searchsorted(chunk_offsets, text_offsets),
            )
        )

    def check_model(self) -> None:
        """Raise ``ValueError`` if the count differs from SentencePiece's on a text built from the whole vocabulary."""
        probe_text = "".join(self._ranks) + _UNKNOWN
        if self(pa.array([probe_text]))[0].as_py() != len(
            self._model.encode(probe_text)
        ):
            raise ValueError(
                "only plain byte-pair models with byte fallback can be counted"
            )

    def _count_chunks(self, chunks: pa.Array) -> pa.Array:
        ranks = self._ranks
        counts = [
            self._symbols(chunk) - count_merges(chunk, ranks)
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        return pa.array(counts, pa.int32())

    def _symbols(self, chunk: str) -> int:
        """Count the symbols before merging. Out-of-vocabulary characters count as one symbol per byte."""
        return sum(
            1 if character in self._ranks else len(character.encode())
            for character in chunk
        )


@lru_cache(maxsize=1)
def _get_merge_counter(serialized: bytes) -> MergeCounter:
    return MergeCounter(serialized)
