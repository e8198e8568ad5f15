"""A text quality classifier trained without negative examples.

Trusted documents are the positive examples. The full corpus, an unknown mixture of good and bad text,
is the unlabelled data. The score depends only on the text, through language-independent statistics:
character distribution, word and line lengths, and repetition.
"""

import logging
import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm.addresses import with_row_addresses
from tallyhouse.llm.descent import sigmoid
from tallyhouse.llm.positive_unlabelled import (
    StatisticFn,
    AggregateFn,
    estimate_prior,
    minimise_non_negative_risk,
)
from tallyhouse.llm.sampling import select_ids, sample_documents
from tallyhouse.llm.words import distinct_windows, hash_words, split_words, sums_by_list
from tallyhouse.llm.workers import apply_text_udf
from tallyhouse.session import materialize

log = logging.getLogger(__name__)

# Uppercase letters, digits, prose punctuation, emphasis marks, brackets and quotes, other symbols, and newlines.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "()[]\"'",
    "#$%&*+-/<=>@\\^_`{|}~",
    "\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    float,
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 6
# Lower bound on the spread, for statistics that are nearly constant across trusted documents.
_MIN_SPREAD = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the class prior, the center and spread of trusted-document statistics, and the weights."""

    prior: float
    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        statistics = text_statistics(texts)
        scores = sigmoid(
            _build_features(statistics, self.center, self.spread) @ self.weights
        )
        return pa.array(np.where(statistics[:, 0] > 0, scores, 0.0))


def fit_quality(
    documents_df: DataFrame,
    trusted_df: DataFrame,
    max_examples: int = 20_000,
    seed: int = 0,
) -> QualityModel:
    """Fit a model using documents whose ``doc_id`` is in ``trusted_df`` as positives and all documents as unlabelled.

    Each set is downsampled to ``max_examples`` rows, and only their statistics are collected to the driver.
    The prior and the unlabelled risk term cover all documents, using Spark if the corpus exceeds the sample.
    Texts without words are excluded from training. Null and duplicate ids in ``trusted_df`` have no effect.
    If either set has fewer than two examples, training is skipped and the model accepts every text with words.
    """
    addressed_df = with_row_addresses(documents_df)
    sample_df = sample_documents(
        addressed_df,
        [select_ids(addressed_df, trusted_df), select_ids(addressed_df)],
        max_examples,
        seed,
    )
    statistics, strata = _collect_statistics(sample_df)
    positive, unlabelled = (
        statistics[(strata == stratum) & (statistics[:, 0] > 0)] for stratum in (0, 1)
    )
    if min(len(positive), len(unlabelled)) < 2:
        log.warning(
            "quality: too few examples to learn from, so every text with words is accepted"
        )
        bias_only_weights = np.append(np.zeros(2 * _NUM_STATISTICS), math.inf)
        return QualityModel(
            1.0, np.zeros(_NUM_STATISTICS), np.ones(_NUM_STATISTICS), bias_only_weights
        )

    low, center, high = np.percentile(positive, [16, 50, 84], axis=0)
    spread = np.maximum((high - low) / 2, _MIN_SPREAD)
    positive = _build_features(positive, center, spread)
    unlabelled = _build_features(unlabelled, center, spread)
    aggregate_fn = (
        _build_corpus_aggregator(addressed_df, center, spread)
        if addressed_df.count() > np.sum(strata == 1)
        else None
    )
    prior = estimate_prior(positive, unlabelled, aggregate_fn)
    log.info("quality: about %.1f%% of the corpus is good", 100 * prior)
    # Overestimating the prior forces the model to accept bad text, while a slight underestimate is harmless.
    conservative_prior = max(
        prior - 1 / math.sqrt(min(len(positive), len(unlabelled))), 0.75 * prior
    )
    return QualityModel(
        prior,
        center,
        spread,
        minimise_non_negative_risk(
            positive, unlabelled, conservative_prior, aggregate_fn
        ),
    )


def score_quality(documents_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1, where higher means better quality.

    Rows are scored independently without a shuffle, including duplicates and rows without an id. Null texts
    and texts without words score 0, and long texts are not truncated. Empty input gives empty output. An
    existing ``score`` column is replaced; all other columns are preserved.
    """
    return documents_df.withColumn(
        "score", apply_text_udf(documents_df.sparkSession, lambda: model, "double")
    )


def filter_by_quality_score(
    documents_df: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with their columns unchanged."""
    return documents_df.filter(
        apply_text_udf(documents_df.sparkSession, lambda: model, "double") >= threshold
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of statistics per text. The first column is 0 only for texts without words."""
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(encoded, np.uint8), minlength=256)
            for encoded in encoded_texts
        ]
    )
    num_bytes = np.maximum(byte_counts.sum(axis=1), 1)
    byte_freqs = byte_counts / num_bytes[:, None]

    words, offsets = split_words(texts)
    hashes = hash_words(words)
    num_words = np.diff(offsets)
    repeats_previous = np.zeros(len(hashes) + 1, bool)
    repeats_previous[1:-1] = hashes[1:] == hashes[:-1]
    repeats_previous[offsets] = False

    def distinct_ngram_ratio(width: int) -> np.ndarray:
        distinct_counts = [
            len(ngrams) for ngrams in distinct_windows(hashes, offsets, width)
        ]
        return distinct_counts / np.maximum(num_words - width + 1, 1)

    return np.column_stack(
        [
            np.log1p(num_words),
            np.log(num_bytes / np.maximum(num_words, 1)),
            -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))).sum(axis=1),
            sums_by_list(repeats_previous[:-1], offsets) / np.maximum(num_words, 1),
            distinct_ngram_ratio(1),
            distinct_ngram_ratio(3),
            byte_freqs @ _BYTE_CLASS_MATRIX,
        ]
    )


def _build_features(
    statistics: np.ndarray, center: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    """Return each statistic's log-scaled distance above and below its typical range, plus a bias column."""
    deviations = (statistics - center) / spread
    excess = np.log1p(np.maximum(np.hstack([deviations, -deviations]) - 2, 0))
    return np.column_stack([excess, np.ones(len(statistics))])


def _build_corpus_aggregator(
    addressed_df: DataFrame, center: np.ndarray, spread: np.ndarray
) -> AggregateFn:
    """Build a function that sums a statistic over the features of all texts with words.

    The text statistics are materialized, so each text is read only once.
    """
    texts_df = addressed_df.select("row.text")
    statistics_df = materialize(
        texts_df.select(_statistics_column(texts_df)).filter("statistics[0] > 0")
    )

    def aggregate(statistic_fn: StatisticFn) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_sums = (
                statistic_fn(
                    _build_features(_to_matrix(batch["statistics"]), center, spread)
                )
                for batch in batches
            )
            partition_sum = sum(batch_sums, np.zeros(1))
            yield pa.record_batch(
                {"at": np.arange(len(partition_sum)), "part": partition_sum}
            )

        # Sum as decimals so that the result does not depend on the order of addition.
        exact_sum = (
            F.sum(col("part").cast("decimal(38, 18)")).cast("double").alias("sum")
        )
        sums_df = (
            statistics_df.mapInArrow(sum_partition, "at bigint, part double")
            .groupBy("at")
            .agg(exact_sum)
        )
        return sums_df.toArrow().sort_by("at")["sum"].to_numpy()

    return aggregate


def _collect_statistics(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = (
        sample_df.select("stratum", "draw", _statistics_column(sample_df))
        .toArrow()
        .sort_by("draw")
    )
    return _to_matrix(table["statistics"].combine_chunks()), table["stratum"].to_numpy()


def _statistics_column(rows: DataFrame) -> Column:
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(texts)))

    return apply_text_udf(
        rows.sparkSession, lambda: compute_statistics, "array<double>"
    ).alias("statistics")


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, _NUM_STATISTICS)
