"""Reproducible stratified samples of an exact size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.operators.grouping import count_by
from tallystar.operators.joins import null_safe_join
from tallystar.operators.ordered import Ordered
from tallystar.operators.series import replicate_rows
from tallystar.sources.scratch import materialize

# A stratum has too few candidates with probability below exp(-_OVERSAMPLING_MARGIN), by the bound
# in Meng, "Scalable Simple Random Sampling and Stratified Sampling" (2013).
_OVERSAMPLING_MARGIN = 60.0


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    size_fn: Callable[[Column], Column],
    seed: int = 0,
) -> DataFrame:
    """Sample ``size_fn(n_population)`` rows per stratum, uniformly and without replacement.

    Each row is hashed on its values and its index among duplicates, and the lowest hashes are
    selected. Duplicates are therefore sampled independently, and neither row order nor task
    retries affect the result. Only a candidate set slightly larger than the sample is sorted.
    Adds the columns ``n_population``, ``n_sampled`` and ``weight``.
    """
    row_counts = materialize(count_by(df, *df.columns, name="_copies"))
    stratum_sizes = (
        row_counts.groupBy(*strata)
        .agg(F.sum("_copies").alias("n_population"))
        .withColumn(
            "n_sampled", F.least("n_population", size_fn(F.col("n_population")))
        )
    )
    n_population = F.col("n_population")
    n_sampled = F.col("n_sampled")
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(F.lit(seed), "_copy", *df.columns, *map(F.isnull, df.columns))
    n_candidates = (
        n_sampled
        + _OVERSAMPLING_MARGIN
        + F.sqrt(_OVERSAMPLING_MARGIN**2 + 2 * _OVERSAMPLING_MARGIN * n_sampled)
    )
    candidates = (
        null_safe_join(
            replicate_rows(row_counts, "_copies", "_copy"), stratum_sizes, strata
        )
        .withColumns({"_lot": row_hash, "_drawn": F.lit(1)})
        .where(F.col("_lot") / 2.0**64 + 0.5 <= n_candidates / n_population)
    )
    ranked = Ordered.by(candidates, strata, "_lot").with_sums("_drawn").rows()
    return ranked.where(F.col("_drawn_before") < n_sampled).select(
        *df.columns, n_population, n_sampled, (n_population / n_sampled).alias("weight")
    )
