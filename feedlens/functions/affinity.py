"""Time decay, Wilson lower bound and score comparison."""

import sys

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.times import DAY_MS

# Fraction of an event's weight retained per day.
DAILY_DECAY = 0.99
# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.959963984540054
# Compare sums and scores to nine decimal places so that summation order cannot affect results.
_PRECISION = 1e9
_ROUNDING_OFFSET = 0.5 / _PRECISION
# Doubles at or above this are already integers and may overflow the bigint from Spark's ceil.
_MAX_EXACT_INTEGER = 2.0**53


def age_in_days(event_ms: Column, as_of_ms: int) -> Column:
    """Return the event's age at ``as_of_ms`` in days, rounded up (at most 0 for future events)."""
    return F.ceil((F.lit(as_of_ms) - event_ms) / DAY_MS)


def decayed_weight(event_ms: Column, as_of_ms: int) -> Column:
    """Return the event's exponentially decayed weight at ``as_of_ms``."""
    return F.pow(F.lit(DAILY_DECAY), age_in_days(event_ms, as_of_ms))


def _to_event_count(weight: Column) -> Column:
    """Round a decayed sum up to a finite event count of at least 1."""
    rounded = F.greatest(F.ceil(weight - _ROUNDING_OFFSET).cast("double"), F.lit(1.0))
    clamped = F.least(weight, F.lit(sys.float_info.max))
    return F.when(weight >= _MAX_EXACT_INTEGER, clamped).otherwise(rounded)


def wilson_lower_bound(trials: Column, successes: Column) -> Column:
    """Return the lower bound of the 95% Wilson score interval for ``successes`` in ``trials``.

    The estimate is conservative: one click in one exposure gives 0.21, and ten in ten give 0.72.
    Both arguments may be decayed sums and are rounded up to whole event counts. Clicks can
    outnumber logged exposures, so ``trials`` is clamped to at least ``successes``. The result is
    exactly 0 if there are no successes and null if either argument is null.
    """
    n_successes = _to_event_count(successes)
    n_trials = _to_event_count(F.greatest(trials, successes))
    margin = Z_95 * F.sqrt(n_successes * (1 - n_successes / n_trials) + Z_95**2 / 4)
    bound = (n_successes + Z_95**2 / 2 - margin) / (n_trials + Z_95**2)
    return F.when(
        trials.isNotNull(), F.when(successes > 0, bound).when(successes <= 0, 0.0)
    )


def score_sort_key(score: Column) -> Column:
    """Return a sort key that treats scores equal to nine decimal places as ties."""
    return F.rint(score * _PRECISION)


def register_sql_functions(spark: SparkSession) -> None:
    """Register :func:`wilson_lower_bound` in the SQL session as ``wilson(trials, successes)``."""
    n_successes, n_trials = (
        f"if({weight} >= {_MAX_EXACT_INTEGER}D, least({weight}, {sys.float_info.max}D), "
        f"greatest(double(ceil({weight} - {_ROUNDING_OFFSET}D)), 1D))"
        for weight in ("successes", "greatest(trials, successes)")
    )
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION wilson(trials DOUBLE, successes DOUBLE)
        RETURNS DOUBLE RETURN CASE
            WHEN trials IS NULL OR successes IS NULL THEN NULL
            WHEN successes <= 0 THEN 0D
            ELSE ({n_successes} + {Z_95**2 / 2}D
                  - {Z_95}D * sqrt({n_successes} * (1 - {n_successes} / {n_trials}) + {Z_95**2 / 4}D))
                 / ({n_trials} + {Z_95**2}D)
        END
    """)
