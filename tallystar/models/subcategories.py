"""Imputation of missing subcategories, trained on the name tokens of labelled products."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.text import normalize_text
from tallystar.operators.grouping import count_by
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize

# Pseudo-count added to the denominator of a rule's confidence to penalise low-support rules.
_SMOOTHING = 1.0


def _extract_features(products: DataFrame) -> DataFrame:
    """Extract features (``clue``): name tokens, token-category pairs, category and a constant."""
    tokens = F.array_remove(F.split(F.coalesce("words", F.lit("")), r"\s+"), "")
    category = F.concat(F.lit(" "), F.coalesce("group", F.lit("")))
    token_category_pairs = F.transform(tokens, lambda token: F.concat(token, category))
    features = F.array_distinct(
        F.concat(tokens, token_category_pairs, F.array(category, F.lit("")))
    )
    normalized = products.withColumns(
        {"words": normalize_text("name"), "group": normalize_text("category")}
    )
    return normalized.select("id", "subcategory", F.explode(features).alias("clue"))


def predict_subcategories(products: DataFrame) -> DataFrame:
    """Add ``predicted_subcategory`` using each product's highest-confidence feature-label rule.

    Counts are leave-one-out, so predictions for labelled products can be used to measure accuracy.
    Excluding a product's own label can only promote the second most frequent label, so only the
    top two labels per feature are needed.
    """
    features = materialize(_extract_features(products))
    labelled = features.where(F.isnotnull("subcategory"))
    label_counts = count_by(
        labelled, "clue", F.col("subcategory").alias("label"), name="n"
    )
    rank_window = Window.partitionBy("clue").orderBy(F.desc("n"), "label")
    top_labels = label_counts.withColumn(
        "place", F.row_number().over(rank_window)
    ).where("place <= 2")
    rules = top_labels.join(
        label_counts.groupBy("clue").agg(F.sum("n").alias("n_all")), "clue"
    )

    def leave_one_out(count_col: str, includes_self: Column) -> Column:
        return F.col(count_col) - includes_self.cast("int")

    support = leave_one_out("n", F.equal_null("subcategory", "label"))
    confidence = support / (
        leave_one_out("n_all", F.isnotnull("subcategory")) + _SMOOTHING
    )
    predictions = (
        lookup_join(features, rules, "clue")
        .where(support > 0)
        .groupBy("id")
        .agg(
            F.min_by("label", F.struct(-confidence, "label")).alias(
                "predicted_subcategory"
            )
        )
    )
    return products.join(predictions, "id", "left")


def fill_subcategories(predictions: DataFrame) -> DataFrame:
    """Fill null subcategories with predictions and flag them ``imputed``, keeping known values."""
    return predictions.withColumns(
        {
            "subcategory": F.coalesce("subcategory", "predicted_subcategory"),
            "imputed": F.isnull("subcategory") & F.isnotnull("predicted_subcategory"),
        }
    )
