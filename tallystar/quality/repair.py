"""Enforce a strict hierarchy by assigning each member its most frequent parent."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.grouping import mode_per_key
from tallystar.operators.joins import lookup_join


def enforce_strict_hierarchy(dimension: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Assign every non-null value its most frequent parent, processing ``levels`` bottom-up.

    Modes are computed on the original rows, so repairing one level does not affect the mode of
    the next. The result contains ``id``, the level columns and a ``changed`` flag.
    """
    df = dimension.select("id", *levels, F.struct(*levels).alias("_original"))
    for child, parent in pairwise(levels):
        modes = mode_per_key(dimension, [child], parent).withColumnRenamed(
            parent, "_usual"
        )
        new_parent = F.when(F.isnull(child), F.col(parent)).otherwise(F.col("_usual"))
        df = (
            lookup_join(df, modes, child, "left")
            .withColumn(parent, new_parent)
            .drop("_usual")
        )
    changed = ~F.struct(*levels).eqNullSafe(F.col("_original"))
    return df.select("id", *levels, changed.alias("changed"))
