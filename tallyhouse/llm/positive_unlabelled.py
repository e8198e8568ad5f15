"""Positive-unlabelled (PU) learning for a linear classifier.

The class prior comes from best-bin estimation (Garg et al., "Mixture Proportion Estimation and PU Learning",
2021), and the classifier minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning
with Non-Negative Risk Estimator" (2017). Examples are rows of a feature matrix with a bias column.

If the unlabelled data does not fit in memory, pass a sample and an ``AggregateFn`` that sums a vector
statistic over all batches. The prior and the risk are then computed for the full dataset, not the sample.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import count

import numpy as np

from tallyhouse.llm.descent import minimise_with_adam, sigmoid

StatisticFn = Callable[[np.ndarray], np.ndarray]
AggregateFn = Callable[[StatisticFn], np.ndarray]

_CONFIDENCE = 0.1
_STEPS_PER_PASS = 20


def estimate_prior(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    aggregate_fn: AggregateFn | None = None,
) -> float:
    """Estimate the fraction of positives among the unlabelled examples.

    A positive-vs-unlabelled classifier is trained on each of two folds and applied to the other. Above a
    high enough score only positives remain, so the ratio of the two samples' tail fractions equals the
    prior. The threshold that minimises the upper confidence bound of that ratio is used.

    With ``aggregate_fn``, both classifiers are trained against the full unlabelled dataset, which is too
    large to overfit with so few weights. The positives are still held out by fold.
    """
    fold_histograms = []
    for train_fold, weights in enumerate(
        _fit_fold_classifiers(positive, unlabelled, 2, aggregate_fn)
    ):
        test_fold = 1 - train_fold
        # Rank against the training positives so that scores are comparable across folds.
        reference_scores = np.sort(positive[train_fold::2] @ weights)
        histogram = partial(_rank_counts, weights=weights, scale=reference_scores)
        # Examples outside the sample belong to neither fold, so split their counts equally between the two.
        unsampled_counts = (
            (aggregate_fn(histogram) - histogram(unlabelled)) / 2 if aggregate_fn else 0
        )
        ranks = np.arange(len(reference_scores) + 1) / len(reference_scores)
        fold_histograms.append(
            [
                ranks,
                histogram(positive[test_fold::2]),
                histogram(unlabelled[test_fold::2]) + unsampled_counts,
            ]
        )

    bins = np.hstack(fold_histograms)
    scores, *counts = bins[:, np.argsort(bins[0])]
    thresholds = np.searchsorted(scores, np.unique(scores[counts[0] > 0]))
    positive_tail, unlabelled_tail = (
        hist[::-1].cumsum()[::-1][thresholds] / hist.sum() for hist in counts
    )
    error_bound = sum(
        math.sqrt(math.log(4 / _CONFIDENCE) / (2 * hist.sum())) for hist in counts
    )
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return min(float(unlabelled_tail[best_bin] / positive_tail[best_bin]), 1.0)


def minimise_non_negative_risk(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    aggregate_fn: AggregateFn | None = None,
) -> np.ndarray:
    """Return the weights that minimise prior * R+(P) + max(0, R-(U) - prior * R-(P)) under the sigmoid loss.

    R+ and R- are the mean losses of labelling a sample positive and negative. The second term estimates
    the loss on the unobserved negatives. When it falls below zero the model is overfitting, so the step
    performs gradient ascent on that term instead.

    With ``aggregate_fn``, R-(U) and its gradient cover the full dataset; see ``_variance_reduced_mean``.
    """

    def sample_mean(weights: np.ndarray) -> np.ndarray:
        return _mean_score_and_gradient(_score_sums(unlabelled, weights))

    def full_mean(weights: np.ndarray) -> np.ndarray:
        return _mean_score_and_gradient(
            aggregate_fn(partial(_score_sums, weights=weights))
        )

    unlabelled_mean = (
        _variance_reduced_mean(sample_mean, full_mean) if aggregate_fn else sample_mean
    )

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_stats = _mean_score_and_gradient(_score_sums(positive, weights))
        negative_stats = unlabelled_mean(weights) - prior * positive_stats
        if negative_stats[0] < 0:
            return -negative_stats[1:]
        return negative_stats[1:] - prior * positive_stats[1:]

    return minimise_with_adam(gradient, _fit_fold_classifiers(positive, unlabelled)[0])


def _variance_reduced_mean(
    sample_mean: StatisticFn, full_mean: StatisticFn
) -> StatisticFn:
    """Build an estimator of the full-dataset mean that corrects the sample mean with periodic full passes.

    The sample only tracks the change since the last pass, so its error decreases as the steps shrink (SVRG;
    Johnson and Zhang, "Accelerating Stochastic Gradient Descent using Predictive Variance Reduction", 2013).
    """
    step_counter, correction = count(), 0.0

    def estimate_mean(weights: np.ndarray) -> np.ndarray:
        nonlocal correction
        sample_estimate = sample_mean(weights)
        if next(step_counter) % _STEPS_PER_PASS == 0:
            correction = full_mean(weights) - sample_estimate
        return sample_estimate + correction

    return estimate_mean


def _rank_counts(
    examples: np.ndarray, weights: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return np.bincount(
        np.searchsorted(scale, examples @ weights), minlength=len(scale) + 1
    )


def _score_sums(examples: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the example count, the sum of scores and the gradient of that sum as one vector."""
    scores = sigmoid(examples @ weights)
    return np.append([len(examples), scores.sum()], (scores * (1 - scores)) @ examples)


def _mean_score_and_gradient(sums: np.ndarray) -> np.ndarray:
    """Return the mean score (R-) followed by its gradient."""
    return sums[1:] / sums[0]


def _fit_fold_classifiers(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    num_folds: int = 1,
    aggregate_fn: AggregateFn | None = None,
) -> np.ndarray:
    """Fit a class-balanced logistic regression per fold, with stronger L2 regularisation for fewer positives."""
    positive_folds, unlabelled_folds = (
        [examples[fold::num_folds] for fold in range(num_folds)]
        for examples in (positive, unlabelled)
    )

    def fold_gradients(folds: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
        return np.array(
            [
                sigmoid(fold @ fold_weights) @ fold / len(fold)
                for fold, fold_weights in zip(folds, weights)
            ]
        )

    def full_gradient(weights: np.ndarray) -> np.ndarray:
        sums = aggregate_fn(
            lambda examples: np.append(
                len(examples), sigmoid(weights @ examples.T) @ examples
            )
        )
        return _mean_score_and_gradient(sums).reshape(weights.shape)

    sample_gradient = partial(fold_gradients, unlabelled_folds)
    unlabelled_gradient = (
        _variance_reduced_mean(sample_gradient, full_gradient)
        if aggregate_fn
        else sample_gradient
    )

    def gradient(weights: np.ndarray) -> np.ndarray:
        return (
            unlabelled_gradient(weights)
            - fold_gradients(positive_folds, -weights)
            + 5 * weights / [[len(fold)] for fold in positive_folds]
        )

    return minimise_with_adam(gradient, np.zeros((num_folds, positive.shape[1])))
