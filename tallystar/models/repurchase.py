"""Repurchase prediction using logistic regression on each customer's invoice history."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.sources.scratch import materialize

_LOOKBACK_DAYS = (90, 180, 365)


def _feature_columns() -> dict[str, Column]:
    """Return feature expressions that are comparable regardless of how much history is available."""
    purchase_rate = F.col("n_invoices") / (F.col("tenure") - F.col("recency") + 90)
    return {
        "silence": F.sqrt("recency"),
        "pace": F.log(purchase_rate),
        "invoices_missed": F.log1p(purchase_rate * F.col("recency")),
        "one_off": (F.col("n_invoices") == 1).cast("double"),
        **{
            f"last_{lookback}_days": F.log1p(f"n_{lookback}")
            for lookback in _LOOKBACK_DAYS
        },
    }


def build_customer_histories(
    customers: DataFrame, invoices: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Aggregate each customer's history before ``cutoff`` and add the ``bought_again`` label.

    The label covers ``horizon_days`` days starting at the cutoff. Only known customers with an
    invoice dated before the cutoff are included.
    """
    days_before = F.datediff(F.lit(cutoff), "invoice_date")
    invoice_age = F.when(days_before > 0, days_before)
    return (
        invoices.groupBy("customer_id")
        .agg(
            F.min(invoice_age).alias("recency"),
            F.max(invoice_age).alias("tenure"),
            F.count(invoice_age).alias("n_invoices"),
            *(
                F.count_if(invoice_age <= lookback).alias(f"n_{lookback}")
                for lookback in _LOOKBACK_DAYS
            ),
            (F.count_if(days_before.between(1 - horizon_days, 0)) > 0).alias(
                "bought_again"
            ),
        )
        .where(F.col("n_invoices") > 0)
        .join(customers, "customer_id", "left_semi")
    )


def fit_repurchase(
    customers: DataFrame, invoices: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Fit a model only on invoices before ``cutoff`` and return the ``weight`` of each ``feature``.

    Labels come from the last ``horizon_days`` before the cutoff, and features from earlier dates.
    """
    training_df = materialize(
        build_customer_histories(
            customers, invoices, cutoff - timedelta(horizon_days), horizon_days
        ).select(
            F.array(*_feature_columns().values()).alias("features"),
            F.col("bought_again").cast("double").alias("label"),
        )
    )
    weights = {"intercept": 0.0}
    if not training_df.isEmpty():
        regression = LogisticRegression(family="binomial", regParam=0.001, tol=1e-4)
        model = regression.fit(
            training_df.withColumn("features", array_to_vector("features"))
        )
        weights = dict(
            zip(_feature_columns(), model.coefficients.toArray().tolist(), strict=True)
        )
        weights["intercept"] = model.intercept
    weight_map = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))
    return invoices.sparkSession.tvf.explode(weight_map).toDF("feature", "weight")


def score_repurchase(customer_histories: DataFrame, model: DataFrame) -> DataFrame:
    """Add the repurchase ``probability`` for each customer history using a saved model."""
    terms = {"intercept": F.lit(1.0), **_feature_columns()}
    log_odds = sum(terms[row.feature] * row.weight for row in model.collect())
    return customer_histories.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
