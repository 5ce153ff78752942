"""Calibrate cutoffs that bound the false rejection rate, using Learn then Test (Angelopoulos et al., 2021).

For each stratum and candidate cutoff, the null hypothesis is that the false rejection rate exceeds the
limit. It is tested with an exact binomial test on the stratum's labelled good rows. Candidates are tested
from lenient to strict until one is not significant; fixed-sequence testing needs no multiplicity correction.
A Bonferroni correction is applied across strata. The bound therefore holds for all certified cutoffs
simultaneously, so the same labels can be reused to choose among them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count_if,
    desc,
    exp,
    explode,
    factorial,
    greatest,
    lit,
    log,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
)


def binomial_tail(successes: Column, trials: Column, p: float) -> Column:
    """Return the binomial CDF at `successes`, or 1 if `successes` exceeds the mean and so cannot be significant.

    Terms are summed in descending order. Those beyond 10 * sqrt(successes) + 10 steps are less than
    e**-50 times the first, so the sum is accurate to double precision for any number of trials.
    """
    log_max_term = (
        _log_factorial(trials)
        - _log_factorial(successes)
        - _log_factorial(trials - successes)
        + successes * math.log(p)
        + (trials - successes) * math.log1p(-p)
    )

    def add_next_term(acc: Column, count: Column) -> Column:
        term = acc["term"] * count * (1 - p) / ((trials - count + 1) * p)
        return struct(term.alias("term"), (acc["total"] + term).alias("total"))

    counts = sequence(
        successes,
        greatest(successes - ceil(10 * sqrt(successes)) - 10, lit(0)),
        lit(-1),
    )
    scaled_sum = aggregate(
        counts, struct(lit(1.0).alias("term"), lit(1.0).alias("total")), add_next_term
    )
    return when(successes > trials * p, 1.0).otherwise(
        exp(log_max_term) * scaled_sum["total"]
    )


def calibrate_cutoffs(
    holdout_df: DataFrame,
    candidates: Sequence[float],
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    """Select a `cutoff` for each stratum. Rows that score above it are rejected.

    `holdout_df` has `stratum`, `score` and the boolean `is_good`. With probability `confidence`, no selected
    cutoff rejects more than `max_false_rejection` of its stratum's good rows. The certified candidate that
    misclassifies the fewest labelled rows is selected, with ties going to the most lenient. Strata with too
    few good rows to certify any candidate are omitted. The test results are returned in `n_good`,
    `good_rejected`, `bad_kept` and `p_value`.
    """
    if not (0 < max_false_rejection < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1."
        )
    is_good = col("is_good")
    is_rejected = col("score") > col("cutoff")
    candidate_stats = (
        holdout_df.select(
            "stratum",
            "score",
            "is_good",
            explode(lit(list(candidates))).alias("cutoff"),
        )
        .groupBy("stratum", "cutoff")
        .agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("good_rejected"),
            count_if(~is_good & ~is_rejected).alias("bad_kept"),
        )
        .withColumn(
            "p_value",
            binomial_tail(col("good_rejected"), col("n_good"), max_false_rejection),
        )
    )
    significance_level = (1 - confidence) / max(
        holdout_df.select("stratum").distinct().count(), 1
    )
    stratum_window = Window.partitionBy("stratum")
    running_max_p = F.max("p_value").over(stratum_window.orderBy(desc("cutoff")))
    rank = row_number().over(
        stratum_window.orderBy(col("good_rejected") + col("bad_kept"), desc("cutoff"))
    )
    certified_df = candidate_stats.withColumn("worst", running_max_p).filter(
        col("worst") <= significance_level
    )
    return (
        certified_df.withColumn("place", rank)
        .filter("place = 1")
        .drop("worst", "place")
    )


def _log_factorial(count: Column) -> Column:
    """Return log(count!). Factorials above 20! overflow 64 bits, so use Stirling's series (double precision there)."""
    n = count.cast("double")
    series = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5) - 1 / (1680 * n**7)
    stirling = n * log(n) - n + log(2 * math.pi * n) / 2 + series
    return when(count <= 20, log(factorial(count.cast("int")))).otherwise(stirling)
