"""Equi-joins compatible with adaptive query execution (AQE) skew handling, and an as-of join."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import starmap
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallystar.operators.series import get_shuffle_partitions
from tallystar.sources.scratch import materialize

JoinKeys = str | Sequence[str]

# Broadcasting this many ids takes tens of megabytes.
MAX_BROADCAST_IDS = 2_000_000
# A key is hot once it reaches this fraction of the rows, or one task's share if that is smaller.
_HOT_SHARE = 0.005
# Minimum support that freqItems accepts, which caps the result at 10,000 hot keys.
_MIN_HOT_KEY_SHARE = 1e-4
# A narrow table with up to this many rows may be small enough to broadcast.
SMALL_TABLE_ROWS = 250_000


def _normalise_keys(keys: JoinKeys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: JoinKeys,
    how: str,
    same: Callable[[str, str], Column],
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in _normalise_keys(keys)}
    joined = left.join(
        right.withColumnsRenamed(right_keys),
        list(starmap(same, right_keys.items())),
        how,
    )
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def _equal_complements(key: str, twin: str) -> Column:
    return F.bitwise_not(key) == F.bitwise_not(twin)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join on shared key columns with null-safe equality. Each key appears once in the result."""
    return _join(left, right, keys, how, F.equal_null)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table. Null keys never match.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Spark broadcasts the lookup
    table if it is small enough. Otherwise AQE splits skewed partitions, but only if the join does
    not share its shuffle with an upstream or downstream aggregation. The join keys are therefore
    compared in a form that hashes differently from the raw columns: a single long key by its
    bitwise complement, which keeps Spark's fast hash table for longs, and other keys null-safely.
    """
    keys = _normalise_keys(keys)
    if [lookup_df.schema[key].dataType for key in keys] == [LongType()]:
        return _join(df, lookup_df, keys, how, _equal_complements)
    return null_safe_join(
        df, lookup_df.where(reduce(and_, map(F.isnotnull, keys))), keys, how
    )


def filter_known_ids(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose id exists in ``lookup_df``. ``df`` should be cheap to scan twice.

    Joining to a large lookup table would shuffle every row. Instead, only the distinct ids are
    checked, and the unmatched ones are materialized so Spark can broadcast them if they are few.
    """
    if lookup_df.count() <= SMALL_TABLE_ROWS:
        return lookup_join(df, lookup_df, key, "left_semi")
    df = df.where(F.isnotnull(key))
    unmatched_ids = materialize(
        df.select(key).distinct().join(lookup_df, key, "left_anti")
    )
    return lookup_join(df, unmatched_ids, key, "left_anti")


def repartition_for_lookup(df: DataFrame, key: str, n_tasks: int) -> DataFrame:
    """Repartition unskewed rows into ``n_tasks`` partitions for a ``lookup_join`` on ``key``."""
    return df.repartition(n_tasks, F.bitwise_not(key))


def find_hot_keys(df: DataFrame, key: str, n_tasks: int = 1) -> list[int]:
    """Return every id that accounts for a large share of ``df``, possibly with false positives.

    A share also counts as large if it would fill one of the join's ``n_tasks`` partitions.
    """
    support = max(_MIN_HOT_KEY_SHARE, min(_HOT_SHARE, 1 / n_tasks))
    return df.select(key).dropna().freqItems([key], support).first()[0]


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Sequence[int],
    salt_cols: Sequence[str],
    min_tasks: int = 1,
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Inner-join to a lookup table on an id, salting ``hot_keys`` with a hash of ``salt_cols``.

    AQE only splits a skewed partition once it reaches 256 MB compressed, which can take gigabytes
    in a task that sorts and groups it. Instead, each hot key's lookup row is replicated to every
    task. A large lookup table is joined in ``min_tasks`` tasks if the session has fewer shuffle
    partitions. If ``lookup_df`` is expensive to compute, pass the ``source_df`` it is derived from
    to estimate its size.
    """
    if not hot_keys and min_tasks <= get_shuffle_partitions(df):
        return lookup_join(df, lookup_df, key)
    n_tasks = max(min_tasks, get_shuffle_partitions(df))
    n_salts = F.when(F.col(key).isin(*hot_keys), 4 * n_tasks).otherwise(1)
    salted = df.withColumn("_lane", F.pmod(F.xxhash64(*salt_cols), n_salts).cast("int"))
    if (lookup_df if source_df is None else source_df).count() > SMALL_TABLE_ROWS:
        # An explicit partition count stops AQE from coalescing partitions by compressed size.
        salted = salted.repartition(n_tasks, F.bitwise_not(key), F.bitwise_not("_lane"))
    replicated = lookup_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return _join(salted, replicated, [key, "_lane"], "inner", _equal_complements).drop(
        "_lane"
    )


def join_star(
    fact: DataFrame, dimensions: Iterable[tuple[DataFrame, JoinKeys]]
) -> DataFrame:
    """Inner-join a fact table to each dimension in turn, dropping unmatched rows."""
    for dimension, keys in dimensions:
        fact = lookup_join(fact, dimension, keys)
    return fact


def is_broadcastable_batch(batch: DataFrame, n_table_rows: int) -> bool:
    """Return whether a batch's ids fit in a broadcast and it has at most 10% of a table's rows."""
    n_rows = batch.count()
    return n_rows <= MAX_BROADCAST_IDS and n_rows * 10 <= n_table_rows


def broadcast_semi_join(df: DataFrame, small_batch: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to a batch's keys without a shuffle. The caller must check the batch size."""
    return df.join(F.broadcast(small_batch.select(key)), key, "left_semi")


def latest_per_key(df: DataFrame, keys: JoinKeys, order: JoinKeys) -> DataFrame:
    """Return the latest row for each key according to ``order``.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    keys, order = _normalise_keys(keys), _normalise_keys(order)
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def as_of_join(
    probes: DataFrame, versions: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Left-join each probe row to the latest version of its key on or before its date.

    Both sides must have at most one row per key and day. They are unioned into one timeline per
    key, so window size is bounded by the date range rather than the number of sales or updates.
    """
    value_cols = [name for name in versions.columns if name not in (key, date_col)]
    timeline = probes.unionByName(
        versions.select(key, date_col, F.struct(*value_cols).alias("_version")),
        allowMissingColumns=True,
    ).withColumn("_is_probe", F.isnull("_version"))
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_col, "_is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_version", F.last("_version", ignorenulls=True).over(running_window)
        )
        .where("_is_probe")
        .select(*probes.columns, "_version.*")
    )
