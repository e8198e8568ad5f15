"""Aggregates that assign a group to a tier based on the exact mean of a measure."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error, signum, when

from tallyhouse.functions.parsing import finite_or_null

# Quality tiers, best first, each with the threshold the mean rating must exceed. The last is the fallback.
QUALITY_TIERS = {"star": 8, "good": 7, "average": 6, "bad": None}

_DECIMAL_TYPE = "decimal(28,18)"
_DECIMAL_SUM_TYPE = "decimal(38,18)"
_MAX_DECIMAL_VALUE = 9_999_999_999.0


def exact_mean(measure: Column) -> Column:
    """Return the mean of the finite values. Values with up to ten integer digits are summed without rounding."""
    value = finite_or_null(measure)
    return (_exact_sum(value).cast("double") + F.sum(value - _clamp(value))) / F.count(
        value
    )


def classify_mean(
    measure: Column, tiers: Mapping[str, float | None] = QUALITY_TIERS
) -> Column:
    """Return the first tier whose threshold the mean of the finite values exceeds, or null if there are no values.

    Values are summed using their decimal representation, so 7.1 and 6.9 average exactly 7. With doubles,
    a mean exactly on a threshold could fall on either side of it depending on row order.

    Values with more than ten integer digits are clamped to the largest ten-digit magnitude. If clamping could
    change the tier, as with two such values of opposite sign, the job raises an error.
    """
    value = finite_or_null(measure)
    total, count = _exact_sum(value), F.count(value)
    clamped_high = F.max(value) > _MAX_DECIMAL_VALUE
    clamped_low = F.min(value) < -_MAX_DECIMAL_VALUE
    tier = when(count == 0, None)
    for name, threshold in tiers.items():
        if threshold is None:
            return tier.otherwise(name)
        # Use the same decimal type on both sides; otherwise Spark would reduce the scale to compare them.
        is_above = total > (lit(threshold).cast("decimal(16,6)") * count).cast(
            _DECIMAL_SUM_TYPE
        )
        is_ambiguous = when(is_above, clamped_low).otherwise(clamped_high)
        tier = tier.when(
            is_ambiguous, raise_error("values are too large to be graded exactly")
        ).when(is_above, name)
    return tier


def _clamp(value: Column) -> Column:
    return when(
        F.abs(value) > _MAX_DECIMAL_VALUE, signum(value) * _MAX_DECIMAL_VALUE
    ).otherwise(value)


def _exact_sum(value: Column) -> Column:
    return F.sum(_clamp(value).cast(_DECIMAL_TYPE))
