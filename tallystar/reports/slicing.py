"""Search all slices of three hierarchies for the largest deviations from a trend.

A slice's deviation is bounded by its ``mass``, the sum of its absolute amounts, which cannot exceed
the mass of any member it filters on. Members below a mass threshold can therefore be pruned. If the
best candidate scores too low to rule out the pruned slices, the threshold is lowered and the search
is repeated, so the result matches an exhaustive search.
"""

from functools import reduce
from itertools import product
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallystar.functions.money import zero_if_null
from tallystar.operators.grouping import sum_columns
from tallystar.operators.joins import lookup_join, null_safe_join
from tallystar.quality.hierarchies import CUSTOMER, LOCATION, PRODUCT, Hierarchy
from tallystar.sources.scratch import materialize, release, replace_materialized
from tallystar.warehouse.star import Dimensions

# A slice maps hierarchy levels to the values it filters on.
Slice = dict[str, object]

# The first pass prunes members with less than this fraction of the total mass.
_INITIAL_PRUNING_THRESHOLD = 1 / 2000


def _level_prefixes(hierarchy: Hierarchy) -> list[tuple[str, ...]]:
    """Return every top-down prefix of the levels above the ID, starting with the empty prefix."""
    top_down_levels = hierarchy.levels[:0:-1]
    return [top_down_levels[:depth] for depth in range(len(top_down_levels) + 1)]


_PRODUCT_LEVELS = _level_prefixes(PRODUCT)[-1]
_BUYER_LEVELS = _level_prefixes(CUSTOMER)[-1] + _level_prefixes(LOCATION)[-1]
# A single product's path uses its ID in place of its name, since names are not unique.
_PRODUCT_ID_PATH = (*_PRODUCT_LEVELS[:-1], "product_id")
LEVELS = (*_PRODUCT_ID_PATH, _PRODUCT_LEVELS[-1], *_BUYER_LEVELS, "customer_id")

_DEMOGRAPHIC_GROUPINGS = [*_level_prefixes(CUSTOMER), ("age_band",)]
_BUYER_GROUPINGS = [
    *(
        demographic + location
        for demographic, location in product(
            _DEMOGRAPHIC_GROUPINGS, _level_prefixes(LOCATION)
        )
    ),
    ("customer_id",),
]
_LEVEL_BITS = {level: 1 << position for position, level in enumerate(reversed(LEVELS))}
# One bitmask per grouping set (the ``shape`` column), with a bit set for each level it groups by.
_GROUPING_MASKS = [
    sum(_LEVEL_BITS[level] for level in product_levels + buyer_levels)
    for product_levels, buyer_levels in product(
        [*_level_prefixes(PRODUCT), _PRODUCT_ID_PATH], _BUYER_GROUPINGS
    )
    if product_levels + buyer_levels
]
# High-cardinality levels, keyed by the ID column they belong to.
_FINE_LEVELS = {"product_id": ("name",), "customer_id": ("city", "postal_code")}


def holds(one_slice: Slice) -> Column:
    """Build a null-safe predicate on the ``LEVELS`` columns that matches rows in the slice."""
    conditions = (F.col(level).eqNullSafe(value) for level, value in one_slice.items())
    return reduce(and_, conditions, F.lit(True))


def describe(one_slice: Slice) -> str:
    """Format the slice as a human-readable label."""
    labels = {
        level: "(unknown)" if value is None else value
        for level, value in one_slice.items()
    }
    return (
        ", ".join(f"{level}={value}" for level, value in labels.items())
        or "everything else"
    )


def _convert_to_cents(df: DataFrame) -> DataFrame:
    cents = {column: (F.col(column) * 100).cast("long") for column in ("old", "new")}
    return df.withColumns(cents).withColumn("mass", F.abs("old") + F.abs("new"))


def with_levels(pair_totals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Join ``LEVELS`` onto materialized ``old`` and ``new`` amounts per product-customer pair.

    Each high-cardinality level also gets a ``<level>_mass`` column with the member's total mass.
    """
    lookups = {
        "product_id": lambda df: dimensions.with_product(df, *_PRODUCT_LEVELS),
        "customer_id": lambda df: dimensions.with_buyer(df, *_BUYER_LEVELS),
    }
    cells = pair_totals
    for key, levels in _FINE_LEVELS.items():
        mass_by_id = (
            _convert_to_cents(pair_totals)
            .groupBy(key)
            .agg(F.sum("mass").alias(f"{key}_mass"))
        )
        members = enriched = materialize(lookups[key](mass_by_id))
        for level in levels:
            mass_by_level = members.groupBy(level).agg(
                F.sum(f"{key}_mass").alias(f"{level}_mass")
            )
            enriched = null_safe_join(enriched, mass_by_level, level)
        cells = lookup_join(cells, enriched, key)
    return cells


def _slice_totals(cents: DataFrame, min_mass: float) -> DataFrame:
    """Aggregate every slice, pruning those with a high-cardinality member below ``min_mass``."""
    fine_levels = [
        level for key, levels in _FINE_LEVELS.items() for level in (key, *levels)
    ]
    meets_threshold = {
        level: F.col(f"{level}_mass") >= min_mass for level in fine_levels
    }
    pruned_mask = sum(
        F.when(meets_threshold[level], 0).otherwise(_LEVEL_BITS[level])
        for level in fine_levels
    )
    totals = sum_columns("old", "new", "mass")
    preaggregated = (
        cents.withColumns(
            {
                level: F.when(meets_threshold[level], F.col(level))
                for level in fine_levels
            }
        )
        .groupBy(*LEVELS, pruned_mask.alias("light_bits"))
        .agg(*totals)
    )
    grouping_mask = F.col("shape")
    masked_keys = [
        F.when(grouping_mask.bitwiseAND(_LEVEL_BITS[name]) > 0, F.col(name)).alias(name)
        for name in LEVELS
    ]
    return (
        preaggregated.withColumn("shape", F.explode(F.lit(_GROUPING_MASKS)))
        .where(grouping_mask.bitwiseAND(F.col("light_bits")) == 0)
        .groupBy(grouping_mask, *masked_keys)
        .agg(*totals)
    )


def _find_top_slice(slices: DataFrame, trend: float, tolerance: float) -> Row | None:
    excess_deviation = (
        F.abs(F.col("new") - F.col("old") * trend) - F.abs("old") * tolerance
    )
    tie_breakers = (F.bit_count("shape"), F.desc("shape"), *LEVELS)
    candidates = slices.withColumn("surprise", excess_deviation).where(
        excess_deviation > 0
    )
    return candidates.orderBy(F.desc("surprise"), *tie_breakers).first()


def select_slices(
    cells: DataFrame,
    max_slices: int,
    tolerance: float,
    first_floor: float = _INITIAL_PRUNING_THRESHOLD,
) -> list[Slice]:
    """Greedily select the slices that deviate most from trend, excluding rows of earlier slices.

    ``cells`` is the materialized output of ``with_levels``. ``first_floor`` is the initial pruning
    threshold as a fraction of total mass; it affects the work per pass, never the result.
    """
    cents = _convert_to_cents(cells)
    totals = (zero_if_null(F.sum(name)) for name in ("old", "new", "mass"))
    old_remaining, new_remaining, total_mass = cents.agg(*totals).first()

    def build_candidates(min_mass: float) -> DataFrame:
        return _slice_totals(cents, min_mass).where(F.col("mass") >= min_mass)

    min_mass, selected = total_mass * first_floor, []
    candidates = materialize(build_candidates(min_mass))
    while len(selected) < max_slices:
        explained = cents.where(reduce(or_, map(holds, selected), F.lit(False)))
        negated_amounts = {"old": -F.col("old"), "new": -F.col("new"), "mass": F.lit(0)}
        combined = candidates.unionByName(
            _slice_totals(explained.withColumns(negated_amounts), min_mass)
        )
        remaining = combined.groupBy("shape", *LEVELS).agg(
            *sum_columns("old", "new", "mass")
        )
        trend = new_remaining / old_remaining if old_remaining else 1.0
        top_slice = _find_top_slice(
            remaining.where(F.col("mass") >= min_mass), trend, tolerance
        )
        safe_threshold = top_slice.surprise / max(1, abs(trend)) if top_slice else 0
        if safe_threshold < min_mass:
            min_mass = safe_threshold / 2
            candidates = replace_materialized(candidates, build_candidates(min_mass))
        elif top_slice:
            selected.append(
                {
                    level: top_slice[level]
                    for level in LEVELS
                    if top_slice.shape & _LEVEL_BITS[level]
                }
            )
            old_remaining = old_remaining - top_slice.old
            new_remaining = new_remaining - top_slice.new
        else:
            break
    release(candidates)
    return selected
