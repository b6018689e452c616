"""Window computations over groups that are too large for one task.

A window function sends a whole group to one task. Here the rows are first range-partitioned by
the sort order into slices of roughly equal size. A window runs within each slice, and values that
cross slice boundaries are computed from one summary row per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallystar.functions.money import zero_if_null
from tallystar.operators.grouping import sum_columns
from tallystar.operators.joins import null_safe_join
from tallystar.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Ordered:
    """Rows sorted by ``order`` (ascending, nulls first) within each group of ``keys``.

    ``order`` must be unique within a group, so that a slice boundary can fall anywhere.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: str

    @classmethod
    def by(cls, df: DataFrame, keys: Sequence[str], order: str) -> "Ordered":
        """Range-partition ``df`` and materialize it so later steps see the same boundaries."""
        sliced = df.repartitionByRange(*keys, order).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
        return cls(materialize(sliced), tuple(keys), order)

    def rows(self) -> DataFrame:
        """Return the rows with all added columns, without the internal slice id."""
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> "Ordered":
        """Filter the rows and materialize the result to avoid recomputing earlier steps."""
        return replace(self, sliced=materialize(self.sliced.where(condition)))

    def with_sums(self, *measures: str, slices: Column | None = None) -> "Ordered":
        """Add the exclusive running sum ``<measure>_before`` and the group's ``<measure>_total``.

        ``slices`` is a predicate on those sums and the measures, evaluated on each slice's summary
        row. Slices that fail it are pruned before sorting.
        """
        preceding_frame = (Window.unboundedPreceding, -1)
        full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        slice_exprs, row_exprs = {}, {}
        for measure in measures:
            before_col = f"{measure}_before"
            slice_exprs[before_col] = zero_if_null(
                F.sum(measure).over(self._across().rowsBetween(*preceding_frame))
            )
            slice_exprs[f"{measure}_total"] = F.sum(measure).over(
                self._across().rowsBetween(*full_frame)
            )
            local_sum = F.sum(measure).over(
                self._within().rowsBetween(*preceding_frame)
            )
            row_exprs[before_col] = F.col(before_col) + zero_if_null(local_sum)
        return self._with(sum_columns(*measures), slice_exprs, row_exprs, slices)

    def with_previous(self, column: str, name: str) -> "Ordered":
        """Add the previous row's ``column`` as ``name``; null in a group's first row."""
        last = F.max_by(column, F.struct(self.order)).alias(name)
        value = F.call_function("lag", F.col(column), F.lit(1), F.col(name)).over(
            self._within()
        )
        return self._with(
            [last], {name: F.lag(name).over(self._across())}, {name: value}
        )

    def with_next(self, column: str, name: str) -> "Ordered":
        """Add the next row's ``column`` as ``name``; null in a group's last row."""
        first = F.min_by(column, F.struct(self.order)).alias(name)
        value = F.call_function("lead", F.col(column), F.lit(1), F.col(name)).over(
            self._within()
        )
        return self._with(
            [first], {name: F.lead(name).over(self._across())}, {name: value}
        )

    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(self.order)

    def _across(self) -> WindowSpec:
        """Return a window over a group's slice summaries, at most one per shuffle partition."""
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)

    def _with(
        self,
        agg_exprs: list[Column],
        slice_exprs: dict[str, Column],
        row_exprs: dict[str, Column],
        slices: Column | None = None,
    ) -> "Ordered":
        slice_keys = [*self.keys, _SLICE_COLUMN]
        summaries = (
            self.sliced.groupBy(*slice_keys)
            .agg(*agg_exprs)
            .withColumns(slice_exprs)
            .where(F.lit(True) if slices is None else slices)
            .select(*slice_keys, *slice_exprs)
        )
        return replace(
            self,
            sliced=null_safe_join(self.sliced, summaries, slice_keys).withColumns(
                row_exprs
            ),
        )
