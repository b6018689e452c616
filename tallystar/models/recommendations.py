"""Item-to-item product recommendations based on invoice co-occurrence."""

from math import inf, log, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.money import zero_if_null
from tallystar.mining.affinity import pair_affinity
from tallystar.mining.baskets import Baskets
from tallystar.operators.grouping import count_by, union_all, sum_columns
from tallystar.operators.joins import lookup_join
from tallystar.operators.ordered import Ordered
from tallystar.operators.series import replicate_rows, get_shuffle_partitions
from tallystar.session import run_concurrently
from tallystar.sources.scratch import materialize

# Pseudo-count added to a product's invoice count to shrink its affinities toward zero.
_SMOOTHING_INVOICES = 10
# A pair's excess count excludes its first invoice, so a pair seen once can have no affinity.
_MIN_SHARED_INVOICES = 2
# A product's affinities sum to less than its mean basket size, so the number that reach this score
# does not grow with the catalogue. The number of weaker affinities of a best seller does.
WEAK_AFFINITY_THRESHOLD = 1e-4
LONG_HISTORY_THRESHOLD = 2_000
_PURCHASES_PER_TASK = 200_000
_AFFINITY_COLUMNS = ("toward", "pull", "share")


def recommend(
    lines: DataFrame,
    k: int = 10,
    faint_below: float = WEAK_AFFINITY_THRESHOLD,
    long_from: int = LONG_HISTORY_THRESHOLD,
) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products among those sold, with scores.

    A product's score is its share of all purchases plus the mean affinity (``pull``) from the
    customer's purchases to it. Without an affinity only popularity counts, so scoring the related
    products and the ``k`` most popular unpurchased ones gives the exact top ``k`` of the whole
    catalogue. Purchase histories and invoices are never truncated.

    Joining every weak affinity of a best seller to each of its customers would be quadratic, so
    these are looked up only for candidates that can still reach the top ``k``. Customers with a
    long history, or whose candidates cannot be safely pruned, are scored against all affinities.
    ``faint_below`` and ``long_from`` therefore affect performance only, never the result.
    """
    purchases = materialize(
        lines.select("invoice_id", "customer_id", "product_id").distinct()
    )
    purchase_counts, popularity, pairs = run_concurrently(
        purchases.sparkSession,
        lambda: materialize(count_by(purchases, "customer_id", "product_id", name="n")),
        lambda: materialize(_compute_popularity(purchases)),
        lambda: pair_affinity(Baskets.of(purchases), min_baskets=_MIN_SHARED_INVOICES),
    )
    affinities = materialize(
        _pulls(pairs, popularity).unionByName(_self_exclusion_affinities(popularity))
    )
    strong_affinities, weak_affinities = _split_weak_affinities(
        affinities, faint_below, k
    )
    customer_stats = materialize(_buyers(purchase_counts, weak_affinities, k))
    candidates = materialize(
        _select_top_k_candidates(
            _first_sums(
                purchase_counts,
                customer_stats,
                strong_affinities,
                popularity,
                long_from,
            ),
            customer_stats,
            k,
        )
    )
    fallback_customers = materialize(
        customer_stats.join(
            candidates.select("customer_id").distinct(), "customer_id", "left_anti"
        )
    )
    reranked = _top_k_recommendations(
        _with_faint_pulls(candidates, purchase_counts, weak_affinities), k
    )
    return reranked.unionByName(
        _top_k_recommendations(
            _all_terms(fallback_customers, purchase_counts, affinities, popularity), k
        )
    )


def _score() -> Column:
    return F.col("share") + F.col("pull") / F.col("n_purchases")


def _rank() -> Column:
    return F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "toward")
    )


def _top_k_recommendations(score_terms: DataFrame, k: int) -> DataFrame:
    """Sum affinities per customer and target product, and keep the top ``k`` unpurchased products."""
    return (
        score_terms.groupBy("customer_id", "toward")
        .agg(
            *sum_columns("pull"),
            *(F.max(name).alias(name) for name in ("share", "n_purchases")),
        )
        .where(F.col("pull") >= 0)
        .withColumn("score", _score())
        .select(
            "customer_id",
            _rank().alias("rank"),
            F.col("toward").alias("product_id"),
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _self_exclusion_affinities(popularity: DataFrame) -> DataFrame:
    """Give each product a self-affinity of ``-inf`` to exclude products already purchased."""
    return popularity.select(
        "product_id",
        F.col("product_id").alias("toward"),
        F.lit(-inf).alias("pull"),
        "share",
    )


def _split_weak_affinities(
    affinities: DataFrame, faint_below: float, k: int
) -> tuple[DataFrame, DataFrame]:
    """Split affinities into (strong, weak), deferring weak ones only if a product has over ``k``."""
    is_weak = (F.col("pull") > 0) & (F.col("pull") + F.col("share") < faint_below)
    weak = affinities.where(is_weak)
    high_fanout_products = materialize(
        count_by(weak, "product_id").where(F.col("n_rows") > k)
    )
    strong = affinities.where(~is_weak).unionByName(
        lookup_join(weak, high_fanout_products, "product_id", "left_anti")
    )
    return strong, materialize(
        lookup_join(weak, high_fanout_products, "product_id", "left_semi")
    )


def _buyers(
    purchase_counts: DataFrame, weak_affinities: DataFrame, k: int
) -> DataFrame:
    """Compute per-customer counts and two upper bounds, which are null if no weak affinity applies.

    ``slack`` bounds how much weak affinities can add to any score. ``outsider`` bounds the score of
    a product reachable only through weak affinities.
    """
    product_maxima = weak_affinities.groupBy("product_id").agg(
        *(F.max(name).alias(name) for name in ("pull", "share"))
    )
    slack = F.sum(F.col("pull") * F.col("n")) / F.sum("n")
    return (
        lookup_join(purchase_counts, product_maxima, "product_id", "left")
        .groupBy("customer_id")
        .agg(
            F.sum("n").alias("n_purchases"),
            (F.count("*") + k).alias("depth"),
            slack.alias("slack"),
            (F.max("share") + slack).alias("outsider"),
        )
    )


def _first_sums(
    purchase_counts: DataFrame,
    customer_stats: DataFrame,
    strong_affinities: DataFrame,
    popularity: DataFrame,
    long_from: int,
) -> DataFrame:
    """Sum strong affinities to each related or popular product for customers with short histories.

    Each product's affinities are joined as arrays and exploded only after the last shuffle.
    """
    has_short_history = F.col("depth") < long_from
    affinity_arrays = strong_affinities.groupBy("product_id").agg(
        F.collect_list(F.struct(*_AFFINITY_COLUMNS)).alias("links")
    )
    affinity_arrays = affinity_arrays.select(
        "product_id", *(F.col("links")[name].alias(name) for name in _AFFINITY_COLUMNS)
    )
    short_histories = lookup_join(
        purchase_counts,
        materialize(customer_stats.where(~has_short_history)),
        "customer_id",
        "left_anti",
    )
    zero_affinity = F.struct(
        F.col("product_id").alias("toward"), F.lit(0.0).alias("pull"), "share"
    )
    best_sellers = popularity.where(F.col("place") < long_from).agg(
        F.sort_array(F.collect_list(F.struct("place", zero_affinity.alias("link"))))[
            "link"
        ]
    )
    popular_candidates = F.slice(best_sellers.scalar(), 1, F.col("depth").cast("int"))
    search_depths = customer_stats.where(has_short_history).select(
        "customer_id", "depth"
    )
    n_partitions = max(
        get_shuffle_partitions(purchase_counts),
        purchase_counts.count() // _PURCHASES_PER_TASK,
    )
    return (
        union_all(
            [lookup_join(short_histories, affinity_arrays, "product_id"), search_depths]
        )
        .repartition(n_partitions, "customer_id")
        .withColumn(
            "links", F.coalesce(F.arrays_zip(*_AFFINITY_COLUMNS), popular_candidates)
        )
        .select("customer_id", "n", F.inline_outer("links"))
        .groupBy("customer_id", "toward")
        .agg(
            F.sum(F.col("pull") * zero_if_null("n")).alias("pull"),
            F.max("share").alias("share"),
        )
        .where(F.col("pull") >= 0)
    )


def _select_top_k_candidates(
    partial_sums: DataFrame, customer_stats: DataFrame, k: int
) -> DataFrame:
    """Return all possible top-``k`` products for customers whose shortlist is provably complete."""
    max_candidates = 3 * k
    by_customer = Window.partitionBy("customer_id")
    score = F.col("score")
    slack = F.col("slack")
    threshold = F.col("bar")

    def score_at(rank: int) -> Column:
        return zero_if_null(
            F.max(F.when(F.col("rank") == rank, score)).over(by_customer)
        )

    is_complete = F.greatest(F.col("last") + slack, "outsider") < threshold
    is_candidate = is_complete & (score + slack >= threshold)
    return (
        partial_sums.join(customer_stats.hint("shuffle_hash"), "customer_id")
        .withColumn("score", _score())
        .withColumn("rank", _rank())
        .where(F.col("rank") <= max_candidates)
        # Lower the threshold slightly so that rounding errors cannot prune a valid candidate.
        .withColumns(
            {"bar": score_at(k) * (1 - 1e-9), "last": score_at(max_candidates)}
        )
        .where(F.when(slack.isNull(), F.col("rank") <= k).otherwise(is_candidate))
        .select("customer_id", "n_purchases", *_AFFINITY_COLUMNS)
    )


def _weight_affinities(customer_affinities: DataFrame) -> DataFrame:
    weighted = customer_affinities.withColumn("pull", F.col("pull") * F.col("n"))
    return weighted.select("customer_id", "n_purchases", *_AFFINITY_COLUMNS)


def _with_faint_pulls(
    candidates: DataFrame, purchase_counts: DataFrame, weak_affinities: DataFrame
) -> DataFrame:
    """Append a row for each weak affinity from a customer's purchases to one of their candidates."""
    sources = lookup_join(
        purchase_counts, weak_affinities.select("product_id").distinct(), "product_id"
    )
    targets = lookup_join(
        candidates.drop("pull", "share"),
        weak_affinities.select("toward").distinct(),
        "toward",
    )
    matched = lookup_join(
        targets.join(sources, "customer_id"), weak_affinities, ["product_id", "toward"]
    )
    return candidates.unionByName(_weight_affinities(matched)).repartition(
        "customer_id"
    )


def _all_terms(
    customer_stats: DataFrame,
    purchase_counts: DataFrame,
    affinities: DataFrame,
    popularity: DataFrame,
) -> DataFrame:
    """Return these customers' unpruned score terms: one row per affinity and popular candidate."""
    histories = lookup_join(
        purchase_counts,
        customer_stats.select("customer_id", "n_purchases"),
        "customer_id",
    )
    popular_candidates = lookup_join(
        replicate_rows(customer_stats, "depth", "place"), popularity, "place"
    ).select(
        "customer_id",
        "n_purchases",
        F.col("product_id").alias("toward"),
        F.lit(0.0).alias("pull"),
        "share",
    )
    return _weight_affinities(
        lookup_join(histories, affinities, "product_id")
    ).unionByName(popular_candidates)


def _compute_popularity(purchases: DataFrame) -> DataFrame:
    """Compute each product's purchase count, ``share`` of all purchases and rank (``place``)."""
    products = count_by(purchases, "product_id", name="n_sold").withColumns(
        {
            "order": F.struct((-F.col("n_sold")).alias("rarity"), "product_id"),
            "one": F.lit(1),
        }
    )
    ranked = Ordered.by(products, [], "order").with_sums("one", "n_sold").rows()
    return ranked.select(
        "product_id",
        "n_sold",
        (F.col("n_sold") / F.col("n_sold_total")).alias("share"),
        (F.col("one_before") + 1).alias("place"),
    )


def _pulls(pairs: DataFrame, popularity: DataFrame) -> DataFrame:
    """Compute the affinity of each product to a target (``toward``) from excess co-occurrence.

    Among n independent products, the largest chance deviation is about sqrt(2 ln n) standard
    deviations above the expected count. Only the excess over that counts as affinity. The number
    of affinities per product is not capped.
    """
    expected = F.col("n_both") / F.col("lift")
    noise_margin = sqrt(2 * log(max(2, popularity.count()))) * F.sqrt(expected)
    excess_count = F.col("n_both") - 1 - expected - noise_margin
    directed_pairs = [
        F.struct(
            F.col(f"product_{source}").alias("product_id"),
            F.col(f"product_{target}").alias("toward"),
            (excess_count / (F.col(f"n_{source}") + _SMOOTHING_INVOICES)).alias("pull"),
        )
        for source, target in ("ab", "ba")
    ]
    affinities = pairs.where(excess_count > 0).select(
        F.inline(F.array(*directed_pairs))
    )
    return lookup_join(
        affinities,
        popularity.select(F.col("product_id").alias("toward"), "share"),
        "toward",
    )
