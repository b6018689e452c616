"""Helpers for grouped aggregations, rollups, cubes and unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallystar.functions import ColumnOrName


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def grouping_id() -> Column:
    """Return a bitmask of the keys a subtotal omits, with the first key most significant."""
    return F.grouping_id().cast("int").alias("grouping_id")


def rollup(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` by every prefix of ``keys``.

    ``grouping_id`` distinguishes subtotals from null keys. Spark replicates each input row once per
    grouping set, so the input is pre-aggregated by all keys.
    """
    pre_aggregated = df.groupBy(*keys).agg(*sum_columns(*measures))
    return pre_aggregated.rollup(*keys).agg(grouping_id(), *sum_columns(*measures))


def cube(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` by every subset of ``keys``, pre-aggregating as in ``rollup``."""
    pre_aggregated = df.groupBy(*keys).agg(*sum_columns(*measures))
    return pre_aggregated.cube(*keys).agg(grouping_id(), *sum_columns(*measures))


def partial_cube(
    df: DataFrame, fixed_keys: Sequence[str], optional_keys: Mapping[str, int]
) -> GroupedData:
    """Group by ``fixed_keys`` combined with every subset of ``optional_keys``.

    ``optional_keys`` maps each key to a bit that is set in ``left_out`` when a group omits the key.
    Unlike grouping sets, this avoids a shuffle if the input is already partitioned by ``fixed_keys``.
    """
    bitmasks = [
        sum(bits) for bits in product(*((0, bit) for bit in optional_keys.values()))
    ]
    masked_keys = {
        key: F.when(F.col("left_out").bitwiseAND(bit) == 0, F.col(key))
        for key, bit in optional_keys.items()
    }
    expanded = df.withColumn("left_out", F.explode(F.lit(bitmasks))).withColumns(
        masked_keys
    )
    return expanded.groupBy(*fixed_keys, *optional_keys, "left_out")


def count_by(df: DataFrame, *keys: ColumnOrName, name: str = "n_rows") -> DataFrame:
    """Count rows grouped by ``keys``."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def mode_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent non-null ``value_col`` per key, breaking ties by smallest value."""
    counts = count_by(df.where(F.isnotnull(value_col)), *keys, value_col)
    mode = F.min_by(value_col, F.struct(-F.col("n_rows"), value_col))
    return counts.groupBy(*keys).agg(mode.alias(value_col))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply ``union_all`` with a leading ``label_col`` identifying each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
