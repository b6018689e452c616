"""Dimension hierarchy definitions and validation checks.

In a strict hierarchy, every value of a level has one parent in the next level. Real data violates
this rule, so these checks return findings instead of raising errors.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.money import zero_if_null
from tallystar.operators.grouping import count_by
from tallystar.operators.joins import lookup_join
from tallystar.quality.profiles import column_profile


@dataclass(frozen=True)
class Hierarchy:
    """A dimension's level columns, ordered child to parent, and its validation run tag."""

    dimension: str
    levels: tuple[str, ...]
    run_tag: str


# The four warehouse hierarchies, with the run tags used to record their exceptions.
PRODUCT = Hierarchy(
    "dim_product", ("id", "name", "subcategory", "category"), "test dim prod"
)
CUSTOMER = Hierarchy("dim_customer", ("id", "age_band", "sex"), "test dim client")
LOCATION = Hierarchy(
    "dim_location", ("id", "postal_code", "city", "country"), "test dim lieu"
)
CALENDAR = Hierarchy(
    "dim_date",
    ("id", "day_name", "day_of_year", "week", "month", "quarter", "year"),
    "test dim temps",
)
HIERARCHIES = (PRODUCT, CUSTOMER, LOCATION, CALENDAR)

_LEVEL_PAIR_COLUMNS = ("child_level", "parent_level")


def _level_pair_literals(child: str, parent: str) -> list[Column]:
    return [F.lit(child).alias("child_level"), F.lit(parent).alias("parent_level")]


def compute_parent_stats(
    dimension: DataFrame, pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Compute parent statistics per non-null child value for each (child, parent) column pair.

    ``n_parents`` counts distinct parents, ``n_rows`` all rows, ``n_placed`` rows with a parent and
    ``n_usual`` rows with the most frequent parent. All pairs share one scan of the dimension.
    """
    edge_structs = [
        F.struct(
            *_level_pair_literals(child, parent),
            F.col(child).cast("string").alias("child_value"),
            F.col(parent).cast("string").alias("parent_value"),
        )
        for child, parent in pairs
    ]
    edges = dimension.select(F.inline(F.array(*edge_structs))).where(
        F.isnotnull("child_value")
    )
    n_with_parent = F.when(F.isnotnull("parent_value"), F.col("n_rows"))
    return (
        count_by(edges, *_LEVEL_PAIR_COLUMNS, "child_value", "parent_value")
        .groupBy(*_LEVEL_PAIR_COLUMNS, "child_value")
        .agg(
            F.count("parent_value").alias("n_parents"),
            F.sum("n_rows").alias("n_rows"),
            F.sum(n_with_parent).alias("n_placed"),
            F.max(n_with_parent).alias("n_usual"),
        )
    )


def find_ambiguous_members(dimension: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Return members with more than one parent, with their row counts."""
    members = compute_parent_stats(dimension, pairwise(levels)).where(
        F.col("n_parents") > 1
    )
    return members.select(*_LEVEL_PAIR_COLUMNS, "child_value", "n_parents", "n_rows")


def _unpivot_levels(dimension: DataFrame, levels: Sequence[str]) -> DataFrame:
    level_structs = [
        F.struct(
            F.lit(level).alias("level"), F.col(level).cast("string").alias("value")
        )
        for level in levels
    ]
    return dimension.select(
        F.col("id").cast("string"), F.inline(F.array(*level_structs))
    )


def find_null_levels(dimension: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Return the row ``id`` (as a string) and ``level`` of every null hierarchy value."""
    return (
        _unpivot_levels(dimension, levels)
        .where(F.isnull("value"))
        .select("id", "level")
    )


def find_hierarchy_violations(dimension: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Return violations by row and level, with ``reason`` ``null_level`` or ``many_parents``."""
    ambiguous = find_ambiguous_members(dimension, levels).select(
        F.col("child_level").alias("level"),
        F.col("child_value").alias("value"),
        "n_parents",
    )
    reason = F.when(F.isnull("value"), "null_level").when(
        F.isnotnull("n_parents"), "many_parents"
    )
    return (
        lookup_join(
            _unpivot_levels(dimension, levels), ambiguous, ["level", "value"], "left"
        )
        .select("id", "level", reason.alias("reason"))
        .where(F.isnotnull("reason"))
    )


def profile_levels(dimension: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Return each level's position, parent level, distinct member count and null count."""
    position = F.array_position(F.lit(list(levels)), F.col("column_name")).cast("int")
    return column_profile(dimension.select(*levels)).select(
        F.col("column_name").alias("level"),
        position.alias("position"),
        F.get(F.lit(list(levels)), position).alias("parent_level"),
        F.col("n_distinct").alias("n_members"),
        "n_nulls",
    )


def discover_functional_dependencies(dimension: DataFrame) -> DataFrame:
    """Test every ordered attribute pair for a functional dependency where both are non-null.

    ``n_rows_to_fix`` is the minimum number of rows whose parent must change for it to hold.
    """
    pairs = list(permutations([name for name in dimension.columns if name != "id"], 2))
    measures = {
        "n_rows": F.sum("n_placed"),
        "n_children": F.count("n_placed"),
        "n_violating": F.count_if(F.col("n_parents") > 1),
        "n_rows_to_fix": F.sum(F.col("n_placed") - F.col("n_usual")),
    }
    pair_stats = (
        compute_parent_stats(dimension, pairs)
        .groupBy(*_LEVEL_PAIR_COLUMNS)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    all_pairs = dimension.sparkSession.tvf.inline(
        F.array(*(F.struct(*_level_pair_literals(*pair)) for pair in pairs))
    )
    return (
        all_pairs.join(pair_stats, list(_LEVEL_PAIR_COLUMNS), "left")
        .withColumns({name: zero_if_null(name) for name in measures})
        .withColumn("holds", F.col("n_violating") == 0)
    )
