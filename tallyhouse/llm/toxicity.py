"""Toxicity classification using a support vector machine (SVM) with a subsequence string kernel.

The SVM classifies *spans*: lowercased words with non-letters removed and consecutive single letters
joined back into one word. The kernel tolerates any remaining obfuscation, such as inserted or missing
letters. A text is scored by its two most toxic spans, so a long text cannot dilute an insult.

The model is trained on labelled sentences. Every span of a clean sentence is a negative example, and a
toxic sentence is represented by its *witness*, the span most specific to toxic text (Andrews et al.,
"Support Vector Machines for Multiple-Instance Learning", 2002). Document-level labels are first refined
to sentence level. This preprocessing runs in Spark; only distinct spans are collected to the driver.
"""

import logging
import math
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    exp,
    explode,
    least,
    lit,
    posexplode,
    split,
    struct,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.addresses import with_row_addresses
from tallyhouse.llm.descent import minimise_with_adam, sigmoid
from tallyhouse.llm.kernel_svm import KernelSVM, fit_kernel_svm
from tallyhouse.llm.sampling import select_ids, sample_documents
from tallyhouse.llm.string_kernel import MAX_LETTERS
from tallyhouse.llm.words import WordCache, lengths_to_offsets, split_words
from tallyhouse.llm.workers import apply_text_udf
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize

log = logging.getLogger(__name__)

_SENTENCE_END = r"\n|(?<=\S\S[.!?]) "
# Assumed rate at which an insult occurs in clean text, relative to a neutral span.
_CLEAN_USAGE_RATE = 0.1
# Prior for the calibration weights: only the highest margin affects the score.
_PRIOR_CALIBRATION = np.array([5.0, 0.0, 0.0])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM and the logistic weights for a text's two highest margins and the intercept."""

    machine: KernelSVM
    calibration: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    max_insults: int = 4_000,
    max_clean_spans: int = 200_000,
    max_landmarks: int = 512,
    cost: float = 100.0,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the sentences or documents labelled 1 or 0 in ``labels`` (``doc_id, toxic``).

    Each class is downsampled to ``max_examples`` texts. The SVM is fitted to the most frequent
    ``max_insults`` witnesses and ``max_clean_spans`` clean spans, using at most ``max_landmarks`` landmarks.
    Scores are calibrated to the class distribution of all labelled texts rather than that of the sample.

    Null labels and ids are ignored, and an id with both labels is treated as toxic. A witness must occur in
    multiple toxic texts and follow multiple distinct spans, so duplicates of one text provide no signal on
    their own. If there are no witnesses or no clean texts, the model classifies nothing as toxic.
    """
    addressed = with_row_addresses(documents)
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    ids_by_class = [
        select_ids(addressed, doc_labels.filter(col("toxic") == label))
        for label in (0, 1)
    ]
    examples = materialize(
        sample_documents(addressed, ids_by_class, max_examples, seed)
    )
    clean_examples = examples.filter("stratum = 0")
    toxic_examples = examples.filter("stratum = 1")
    clean_spans = clean_examples.select(
        explode(array_distinct(_spans_column(clean_examples))).alias("span")
    )
    clean_counts = materialize(
        clean_spans.groupBy("span").agg(count("*").alias("clean"))
    )
    witnesses = materialize(
        _find_toxic_sentences(toxic_examples, clean_counts).groupBy("span").count()
    )

    positives = _collect_most_frequent(witnesses, "count", max_insults)
    negatives = _collect_most_frequent(
        clean_counts.join(witnesses, "span", "left_anti"), "clean", max_clean_spans
    )
    log.info(
        "toxicity: fitting %d witnesses against %d clean spans",
        len(positives),
        len(negatives),
    )
    machine = fit_kernel_svm(positives, negatives, max_landmarks, cost)
    if not len(positives) or not len(negatives):
        return ToxicityModel(machine, _PRIOR_CALIBRATION)
    return ToxicityModel(
        machine,
        _fit_calibration(examples, machine, [ids.count() for ids in ids_by_class]),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1, where 0.5 or more means the text is likely toxic.

    Rows are scored independently without a shuffle, including duplicates and rows with a null id. Null
    texts and texts without letters score 0, and long texts are not truncated. Empty input produces empty
    output. An existing ``score`` column is replaced; all other columns are preserved.
    """
    terms = zip_with(
        _top_margins_column(documents, model.machine),
        lit(model.calibration.tolist()),
        lambda x, w: x * w,
    )
    log_odds = aggregate(terms, lit(0.0), lambda total, term: total + term)
    return documents.withColumn("score", coalesce(1 / (1 + exp(-log_odds)), lit(0.0)))


def split_spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all spans in order and the per-text offsets. Spans too long for the kernel become overlapping chunks."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    letters = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"\PL+", ""
    ).cast(pa.string())
    lengths = pc.utf8_length(letters).to_numpy()[encoded.indices.to_numpy()]
    letters = letters.take(encoded.indices.filter(lengths > 0))
    offsets = lengths_to_offsets(lengths > 0)[offsets]

    is_single_letter = lengths[lengths > 0] == 1
    is_start = np.ones(len(is_single_letter) + 1, bool)
    is_start[1:-1] = ~(is_single_letter[1:] & is_single_letter[:-1])
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return _split_long_spans(
        pc.binary_join(pa.ListArray.from_arrays(starts, letters), ""),
        np.searchsorted(starts, offsets),
    )


def _split_long_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    is_long = pc.utf8_length(spans).to_numpy() > MAX_LETTERS
    stride = MAX_LETTERS // 2
    chunks = [
        [
            span[start : start + MAX_LETTERS]
            for start in range(0, len(span) - stride, stride)
        ]
        for span in spans.filter(is_long).to_pylist()
    ]
    chunks = pa.array(chunks, pa.list_(pa.string()))
    counts = np.ones(len(spans), np.int64)
    counts[is_long] = chunks.value_lengths()
    source_indices = np.repeat(np.arange(len(spans)), counts)
    source_indices[is_long[source_indices]] = len(spans) + np.arange(len(chunks.values))
    return (
        pa.concat_arrays([spans, chunks.values]).take(source_indices),
        lengths_to_offsets(counts)[offsets],
    )


def _spans_column(rows: DataFrame) -> Column:
    def extract_span_lists(texts: pa.Array) -> pa.Array:
        spans, offsets = split_spans(texts)
        return pa.ListArray.from_arrays(offsets, spans)

    return apply_text_udf(
        rows.sparkSession, lambda: extract_span_lists, "array<string>"
    )


def _find_toxic_sentences(
    toxic_examples: DataFrame, clean_counts: DataFrame
) -> DataFrame:
    """Find the toxic sentences in texts labelled toxic, returning each with its witness as ``span``.

    A span's evidence is the log-likelihood ratio of insult versus neutral. A sentence is toxic if its highest
    evidence reaches the significance threshold, or exceeds half the threshold and is the highest in its text.
    The threshold is the evidence that any span in the vocabulary could reach by chance.
    """
    sentences = toxic_examples.select(
        "draw", posexplode(split("text", _SENTENCE_END)).alias("sentence", "text")
    )
    sentences = sentences.select(
        "draw", "sentence", _spans_column(sentences).alias("spans")
    )
    context_expr = "transform(spans, (span, at) -> struct(span AS span, coalesce(get(spans, at - 1), '') AS before))"
    occurrences = materialize(sentences).selectExpr(
        "draw", "sentence", f"inline({context_expr})"
    )

    independent_count = least(count_distinct("draw"), count_distinct("before")).alias(
        "toxic"
    )
    toxic_counts = materialize(occurrences.groupBy("span").agg(independent_count))
    vocab_size, toxic_total = toxic_counts.agg(count("*"), F.sum("toxic")).first()
    clean_total = clean_counts.agg(F.sum("clean")).first()[0]
    p_toxic_given_neutral = (toxic_total or 1) / (
        (toxic_total or 1) + (clean_total or 1)
    )
    p_toxic_given_insult = 1 - _CLEAN_USAGE_RATE * (1 - p_toxic_given_neutral)
    evidence = col("toxic") * math.log(
        p_toxic_given_insult / p_toxic_given_neutral
    ) + col("clean") * math.log(_CLEAN_USAGE_RATE)
    candidates = (
        toxic_counts.filter("toxic > 1").join(clean_counts, "span", "left").fillna(0)
    )
    threshold = math.log(vocab_size + 1)
    candidates = materialize(
        candidates.select("span", evidence.alias("evidence")).filter(
            f"evidence > {threshold / 2}"
        )
    )

    top_candidate = F.max(struct("evidence", "span", "sentence")).alias("best")
    witnesses = (
        lookup_join(occurrences, candidates, "span")
        .groupBy("draw", "sentence")
        .agg(top_candidate)
        .select("draw", "best.*")
    )
    top_per_text = witnesses.groupBy("draw").agg(top_candidate).select("draw", "best.*")
    is_significant = col("evidence") >= threshold
    return witnesses.filter(is_significant).union(top_per_text.filter(~is_significant))


def _collect_most_frequent(spans: DataFrame, count_col: str, limit: int) -> np.ndarray:
    top_spans = spans.orderBy(desc(count_col), xxhash64("span")).limit(limit)
    return np.array(top_spans.toArrow()["span"].to_pylist(), str)


def _fit_calibration(
    examples: DataFrame, machine: KernelSVM, class_counts: list[int]
) -> np.ndarray:
    """Fit Platt scaling: a logistic regression of the labels on the top margins, regularized toward the prior.

    Each example is weighted by the inverse sampling rate of its class, where ``class_counts`` holds the
    number of labelled texts per class before sampling.
    """
    table = examples.select(
        "draw", "stratum", _top_margins_column(examples, machine).alias("margins")
    ).toArrow()
    sample_counts = np.bincount(table["stratum"].to_numpy())
    table = table.drop_null().sort_by("draw")
    features = np.array(table["margins"].to_pylist())
    labels = table["stratum"].to_numpy()
    sample_weights = (class_counts / sample_counts)[labels]
    sample_weights /= sample_weights.mean()

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = sample_weights * (sigmoid(features @ weights) - labels)
        return (errors @ features + weights - _PRIOR_CALIBRATION) / len(labels)

    return minimise_with_adam(gradient, _PRIOR_CALIBRATION)


def _top_margins_column(rows: DataFrame, machine: KernelSVM) -> Column:
    """Return a column of each text's two highest margins and a constant 1, or null if the text has no spans."""
    broadcast_svm = rows.sparkSession.sparkContext.broadcast(machine)
    return apply_text_udf(
        rows.sparkSession,
        lambda: partial(_top_two_margins, _get_margin_cache(broadcast_svm)),
        "array<double>",
    )


@lru_cache(maxsize=1)
def _get_margin_cache(machine: Broadcast) -> WordCache:
    return WordCache(
        lambda spans: pa.array(
            machine.value.margins(spans.to_numpy(zero_copy_only=False))
        )
    )


def _top_two_margins(margins: WordCache, texts: pa.Array) -> pa.Array:
    spans, offsets = split_spans(texts)
    # Pad with a negative (clean) margin so that a single-span text still has two values.
    top_margins = [
        (
            [
                *np.partition(
                    np.append(text_margins, min(text_margins.min(), -1.0)).astype(
                        float
                    ),
                    -2,
                )[:-3:-1],
                1.0,
            ]
            if len(text_margins)
            else None
        )
        for text_margins in np.split(margins(spans).to_numpy(), offsets[1:-1])
    ]
    return pa.array(top_margins, pa.list_(pa.float64()))
