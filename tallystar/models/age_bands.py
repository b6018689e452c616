"""Age band prediction using naive Bayes over each customer's purchased products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.ages import AGE_BANDS
from tallystar.operators.grouping import sum_columns
from tallystar.operators.joins import lookup_join, null_safe_join
from tallystar.sources.scratch import materialize
from tallystar.warehouse.star import Star

_N_FOLDS = 10
# Pseudo-count of buyers used to smooth a band distribution toward that of its parent level.
_PRIOR_BUYERS = 30.0
_BANDS = range(len(AGE_BANDS))
_COUNT_COLUMNS = [f"n_{band}" for band in _BANDS]


def predict_age_bands(star: Star, customers: DataFrame) -> DataFrame:
    """Return each buyer's ``known_band`` (null without a birth date) and ``predicted_band``.

    Buyers are hashed into folds and scored with out-of-fold counts. This prevents a buyer's own
    age from leaking into their prediction, so the known bands can be used to measure accuracy.
    """
    with_birth_date = customers.where(F.isnotnull("birth_date")).select("customer_id")
    known_bands = star.with_buyer(with_birth_date, "age_band").withColumnRenamed(
        "age_band", "known_band"
    )
    purchases = star.sales.select("customer_id", "product_id").distinct()
    fold = F.pmod(F.xxhash64("customer_id"), _N_FOLDS)
    purchases = materialize(
        lookup_join(purchases, known_bands, "customer_id", "left").withColumn(
            "fold", fold
        )
    )

    log_ratios = [
        F.log(F.col(f"product_{band}") / F.col(f"overall_{band}")) for band in _BANDS
    ]
    scores = [
        F.log(F.max(f"overall_{band}")) + F.sum(log_ratios[band]) for band in _BANDS
    ]
    candidates = [
        F.struct(score.alias("score"), F.lit(label).alias("band"))
        for score, label in zip(scores, AGE_BANDS, strict=True)
    ]
    return (
        lookup_join(
            purchases, _compute_band_shares(star, purchases), ["product_id", "fold"]
        )
        .groupBy("customer_id", "known_band")
        .agg(F.greatest(*candidates)["band"].alias("predicted_band"))
    )


def _compute_band_shares(star: Star, purchases: DataFrame) -> DataFrame:
    """Compute the smoothed product, category and overall band shares per product and fold."""
    counts = purchases.groupBy("product_id", "fold").agg(
        *(
            F.count_if(F.col("known_band") == label).alias(count_col)
            for label, count_col in zip(AGE_BANDS, _COUNT_COLUMNS, strict=True)
        )
    )
    counts = materialize(star.with_product(counts, "category"))
    shares = _out_of_fold_counts(counts, []).withColumns(
        {f"even_{band}": F.lit(1 / len(AGE_BANDS)) for band in _BANDS}
    )
    shares = _smooth_shares(shares, "overall", toward="even")
    shares = null_safe_join(_out_of_fold_counts(counts, ["category"]), shares, "fold")
    shares = _smooth_shares(shares, "category", toward="overall")
    shares = null_safe_join(
        _out_of_fold_counts(counts, ["category", "product_id"]),
        shares,
        ["category", "fold"],
    )
    return _smooth_shares(shares, "product", toward="category")


def _out_of_fold_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum each key's counts over all other folds. Each window partition has one row per fold."""
    all_folds = Window.partitionBy(*keys)
    return (
        counts.groupBy(*keys, "fold")
        .agg(*sum_columns(*_COUNT_COLUMNS))
        .withColumns(
            {name: F.sum(name).over(all_folds) - F.col(name) for name in _COUNT_COLUMNS}
        )
    )


def _smooth_shares(counts: DataFrame, level: str, toward: str) -> DataFrame:
    smoothed_total = sum(map(F.col, _COUNT_COLUMNS)) + _PRIOR_BUYERS
    shares = {
        f"{level}_{band}": (
            F.col(count_col) + _PRIOR_BUYERS * F.col(f"{toward}_{band}")
        )
        / smoothed_total
        for band, count_col in enumerate(_COUNT_COLUMNS)
    }
    return counts.withColumns(shares).drop(*_COUNT_COLUMNS)
