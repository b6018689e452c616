"""Tests for the generic operators against plain Python results, with rows spread over many partitions."""

import math
import random
from collections import Counter
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallystar.operators import grouping, joins, ranking, series
from tallystar.operators.components import find_connected_components
from tallystar.operators.ordered import Ordered
from tallystar.operators.sampling import stratified_sample
from tests.comparing import assert_rows_equal, collect_rows
from tests.invented import make_df

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def scores() -> list[tuple]:
    """Return (group, score) rows skewed toward one group and one score."""
    choice = random.Random(3).choice
    groups = ["hot"] * 6 + ["cold", None]
    values = [*range(-20, 40), *[7] * 30, None]
    return [(choice(groups), choice(values)) for _ in range(400)]


def compute_expected_rank(score, group_scores) -> int:
    def sort_key(value):
        return math.inf if value is None else value

    return 1 + sum(sort_key(other) > sort_key(score) for other in group_scores)


@pytest.mark.parametrize(
    ("kind", "key", "other"), [("long", 0, -1), ("string", "", "b")]
)
def test_null_keys_match_in_null_safe_join_but_not_lookup_join(spark, kind, key, other):
    df = make_df(spark, f"k {kind}", [(key,), (other,), (None,)])
    lookup_df = make_df(spark, f"k {kind}, v int", [(key, 1), (None, 2)])
    assert_rows_equal(joins.null_safe_join(df, lookup_df, "k"), [(key, 1), (None, 2)])
    assert_rows_equal(joins.lookup_join(df, lookup_df, "k"), [(key, 1)])
    assert_rows_equal(
        joins.lookup_join(df, lookup_df, "k", "left"),
        [(key, 1), (other, None), (None, None)],
    )
    assert_rows_equal(
        joins.lookup_join(df, lookup_df, "k", "left_anti"), [(other,), (None,)]
    )


def test_as_of_join_uses_latest_version_even_if_value_is_null(spark):
    days = [date(2010, 1, day) for day in range(1, 6)]
    left_df = make_df(
        spark, "k int, day date", [*((1, day) for day in days), (2, days[4])]
    )
    versions_df = make_df(
        spark, "k int, day date, v string", [(1, days[1], "a"), (1, days[3], None)]
    )
    expected = [
        *zip([1] * 5, days, [None, "a", "a", None, None], strict=True),
        (2, days[4], None),
    ]
    assert_rows_equal(joins.as_of_join(left_df, versions_df, "k", "day"), expected)


def test_ordered_windows_span_slice_boundaries(spark):
    values = [None if position % 3 == 0 else position for position in range(60)]
    df = make_df(spark, "place int, v int", list(enumerate(values)))
    ordered = Ordered.by(df, [], "place")
    assert ordered.sliced.select("_slice").distinct().count() > 4
    result_df = (
        ordered.with_previous("v", "before")
        .with_next("v", "after")
        .with_sums("place")
        .rows()
    )
    padded = [None, *values, None]
    expected = [
        (
            position,
            v,
            padded[position],
            padded[position + 2],
            sum(range(position)),
            sum(range(60)),
        )
        for position, v in enumerate(values)
    ]
    assert_rows_equal(result_df, expected)


def test_ties_share_rank_and_nulls_rank_first(spark, scores):
    df = make_df(spark, "g string, score int", scores)
    expected_ranks = [
        (g, s, compute_expected_rank(s, [t for h, t in scores if h == g]))
        for g, s in scores
    ]
    assert_rows_equal(ranking.with_rank(df, ["g"], "score"), expected_ranks)
    assert_rows_equal(
        ranking.top_per_group(df, ["g"], "score", 9),
        [r for r in expected_ranks if r[2] <= 9],
    )
    expected_top = [
        (g, s)
        for g, s in scores
        if compute_expected_rank(s, [t for _, t in scores]) <= 12
    ]
    assert_rows_equal(ranking.top_with_ties(df, "score", 12), expected_top)


def test_exact_percentiles_use_nearest_rank(spark, scores):
    expected = []
    for group in {g for g, _ in scores}:
        values = sorted(s for g, s in scores if g == group and s is not None)
        ranks = (math.ceil(len(values) * percent / 100) for percent in (1, 50, 100))
        expected.append((group, len(values), *(values[rank - 1] for rank in ranks)))
    df = make_df(spark, "g string, score int", scores)
    assert_rows_equal(
        ranking.exact_percentiles(df, ["g"], "score", (1, 50, 100)), expected
    )


def test_grouping_id_distinguishes_subtotal_from_null_key(spark):
    df = make_df(spark, "k string, n int", [(None, 1), ("a", 2)])
    assert_rows_equal(
        grouping.rollup(df, ["k"], ["n"]), [(None, 0, 1), ("a", 0, 2), (None, 1, 3)]
    )


def test_fill_gaps_adds_leading_interior_and_trailing_periods(spark):
    df = make_df(
        spark,
        "k string, period int, n int",
        [(None, 2, 5), (None, 4, None), ("a", 5, 1)],
    )
    expected = [(None, period, 5 * (period == 2)) for period in range(1, 6)]
    expected += [("a", period, int(period == 5)) for period in range(1, 6)]
    assert_rows_equal(
        series.fill_gaps(df, ["k"], "period", F.lit(1), F.lit(5)), expected
    )


def test_replicated_rows_are_numbered_consecutively_across_blocks(spark):
    replicated_df = series.replicate_rows(
        make_df(spark, "n long", [(1,), (4,), (9,)]), "n", "i", block=4
    )
    assert_rows_equal(
        replicated_df, [(n, i) for n in (1, 4, 9) for i in range(1, n + 1)]
    )


def test_connected_components_handle_long_chains_in_any_order(spark):
    rng = random.Random(5)
    chains = [
        list(range(300)),
        rng.sample(range(1000, 1300), 300),
        [2000, 2000],
        [2002, 2001],
    ]
    hub_edges = [(3100, spoke) for spoke in range(3000, 3100)]
    edges = [*hub_edges, *(edge for chain in chains for edge in pairwise(chain))]
    components = [*map(set, chains), range(3000, 3101)]
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(
        find_connected_components(make_df(spark, "a long, b long", edges), "a", "b"),
        expected,
    )


def test_stratified_sample_ignores_row_order_and_draws_duplicates_independently(spark):
    values = (
        [("big", 0)] * 15_000
        + [("big", v) for v in range(1, 15_001)]
        + [(None, None)] * 3
    )
    input_dfs = [
        make_df(spark, "g string, v int", rows) for rows in (values, values[::-1])
    ]
    samples = [
        collect_rows(stratified_sample(df, ["g"], lambda _: F.lit(400)))
        for df in input_dfs
    ]
    assert_rows_equal(*samples)
    sample_sizes = Counter(
        (g, population, weight) for g, _, population, _, weight in samples[0]
    )
    assert sample_sizes == {("big", 30_000, 75.0): 400, (None, 3, 1.0): 3}
    assert 160 < sum(row[1] == 0 for row in samples[0]) < 240
