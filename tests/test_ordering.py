"""Check sliced windows, percentiles, trailing sums and range joins against plain Python."""

import math
import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tests.compare import column, rows_of
from tests.samples import make_df
from txnflow.operators import ordering
from txnflow.operators.quantiles import medians, percentiles, value_counts
from txnflow.operators.ranges import aggregate_covering_ranges
from txnflow.operators.trailing import TrailingSum, with_history

SCHEMA = "key string, time bigint, id bigint, amount bigint"


@pytest.fixture(scope="module")
def events():
    """Return rows with a hot key, many null keys, many tied timestamps and null amounts."""
    rng = random.Random(3)
    keys = ["hot"] * 10 + [None] * 5 + list("abcdefghijklmno")
    return [
        {
            "key": rng.choice(keys),
            "time": rng.randrange(-20, 80),
            "id": event_id,
            "amount": rng.choice([None, rng.randrange(-50, 500), rng.randrange(5)]),
        }
        for event_id in range(700)
    ]


@pytest.fixture(params=[16, ordering.DEFAULT_SLICE_ROWS], ids=["sliced", "whole"])
def either_size(request, setting):
    setting(ordering.SLICE_ROWS_SETTING, request.param)


def group_events_by_key(events):
    sorted_events = sorted(
        events, key=lambda row: (str(row["key"]), row["time"], row["id"])
    )
    return {
        key: list(rows) for key, rows in groupby(sorted_events, lambda row: row["key"])
    }


def test_window_measures_are_independent_of_slice_size(spark, events, either_size):
    windowed_df = ordering.with_window_measures(
        make_df(spark, SCHEMA, events),
        ["key"],
        ["time", "id"],
        prior=ordering.previous_row("id"),
        place=ordering.count_before(),
        so_far=ordering.sum_before(col("amount")),
        highest=ordering.max_before(col("amount")),
        size=ordering.sum_per_key(lit(1)),
    )
    results = group_events_by_key(rows_of(windowed_df))
    for key, rows in group_events_by_key(events).items():
        for index, (row, result) in enumerate(zip(rows, results[key], strict=True)):
            amounts = [
                prior["amount"] for prior in rows[:index] if prior["amount"] is not None
            ]
            assert result == row | {
                "prior": {"id": rows[index - 1]["id"]} if index else None,
                "place": index,
                "so_far": sum(amounts),
                "highest": max(amounts, default=None),
                "size": len(rows),
            }


def test_hot_key_is_split_into_slices_near_configured_size(spark, setting):
    setting(ordering.SLICE_ROWS_SETTING, 1000)
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id % 997) AS key", "id")
    sliced_df = ordering.find_slice_boundaries(df, ["key"], ["id"]).with_slices(
        df, struct("id")
    )
    assert max(column(sliced_df.groupBy("key", "_slice").count(), "count")) < 2500


def test_row_numbers_are_consecutive_despite_ties(spark, events, either_size):
    numbered_df = ordering.with_row_number(
        make_df(spark, SCHEMA, events), ["time"], "place"
    )
    rows = numbered_df.orderBy("place").collect()
    assert [row.place for row in rows] == list(range(len(events)))
    assert [row.time for row in rows] == sorted(row["time"] for row in events)


def test_percentiles_and_medians_are_exact(spark, events, either_size):
    counts_df = value_counts(make_df(spark, SCHEMA, events), ["key"], "amount")
    median_by_key = dict(
        medians(counts_df, ["key"], "median").select("key", "median").collect()
    )
    p95_by_key = dict(percentiles(counts_df, ["key"], p95=95).collect())
    for key, rows in group_events_by_key(events).items():
        amounts = sorted(row["amount"] for row in rows if row["amount"] is not None)
        assert median_by_key[key] == statistics.median(amounts)
        assert p95_by_key[key] == amounts[math.ceil(len(amounts) * 95 / 100) - 1]


def test_history_includes_only_strictly_earlier_rows(spark, events, either_size):
    lags = {"now": 0, "back": 7}
    by_key = group_events_by_key(events)
    history_df = with_history(
        make_df(spark, SCHEMA, events), ["key"], "time", "id", lags, ["amount"]
    )
    results = rows_of(history_df)
    assert len(results) == len(events)
    for result in results:
        for name, lag in lags.items():
            prior_rows = [
                row
                for row in by_key[result["key"]]
                if row["time"] < result["time"] - lag
            ]
            assert result[name] == {
                "amount": sum(row["amount"] or 0 for row in prior_rows),
                "latest": prior_rows[-1]["time"] if prior_rows else None,
            }


def test_trailing_sum_keeps_precision_with_outliers_outside_window(
    spark, events, either_size
):
    rng = random.Random(4)
    outliers = {-20: 1e308, -19: 1e308, 0: 1e40, 12: 2e18}
    base_amounts = (
        rng.choice([None, 4e-9, 5.0 * (row["time"] < 50)]) for row in events
    )
    rows = [
        row | {"amount": outliers.get(row["time"], next(base_amounts))}
        for row in events
    ]
    df = make_df(spark, SCHEMA.replace("amount bigint", "amount double"), rows)
    totals_df = with_history(
        df, ["key"], "time", "id", {}, [], total=TrailingSum("amount", 7)
    )
    results = rows_of(totals_df)
    by_key = group_events_by_key(rows)
    assert len(results) == len(rows)
    for result in results:
        window_rows = (
            row
            for row in by_key[result["key"]]
            if 0 < result["time"] - row["time"] <= 7
        )
        expected = sum(row["amount"] or 0 for row in window_rows)
        assert math.isclose(result["total"], expected, rel_tol=1e-12)


@pytest.mark.parametrize("widest", [1, 40, 2**62])
def test_aggregates_exactly_the_ranges_covering_each_point(spark, widest):
    rng = random.Random(widest)
    points = [(key, point) for key in (0, 1) for point in [*range(-40, 1100), 2**40]]
    starts = [rng.randrange(-50, 1100) for _ in range(60)]
    widths = [
        min(widest, rng.choice([-3, 0, 1, 31, 32, 33, 1024, widest])) for _ in starts
    ]
    ranges = [(0, start, start + widths[n], 1 << n) for n, start in enumerate(starts)]
    aggregated_df = aggregate_covering_ranges(
        make_df(spark, "key int, at bigint", points),
        make_df(spark, "key int, low bigint, high bigint, mark bigint", ranges),
        keys=["key"],
        at="at",
        first="low",
        last="high",
        mark=F.sum,
    )
    for row, (key, point) in zip(sorted(aggregated_df.collect()), points, strict=True):
        bits = [
            bit
            for range_key, low, high, bit in ranges
            if range_key == key and low <= point <= high
        ]
        assert row == (key, point, sum(bits) or None)
