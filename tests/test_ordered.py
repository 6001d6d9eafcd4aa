"""Tests that compare blockwise operators with single-partition-per-key results on skewed, clustered input."""

import random
from itertools import groupby

import numpy as np
import pytest

from tests.support import assert_same_rows, collect_rows
from wickline.functions.columns import to_named_columns
from wickline.operators.ordered import quantiles
from wickline.operators.ordered.chunks import chunk_window, split_into_chunks
from wickline.operators.ordered.running import (
    running_max,
    total,
    with_running_aggregates,
)
from wickline.operators.ordered.running_quantile import running_quantile
from wickline.operators.ordered.stretches import find_segments


@pytest.fixture(scope="module")
def series(spark):
    """Build a time series with bursts and long gaps before and after the epoch, skewed toward one symbol."""
    rng, start, rows = random.Random(1), -(10**7), []
    for _ in range(1_500):
        start += rng.choice([1, 60, 60, 60, 60, 90_000])
        rows.append(
            (rng.choice("AAAAAABC"), start, rng.choice([1, 1, 1, 1, 1, 1, 2, None]))
        )
    return spark.createDataFrame(
        rows, "symbol STRING, interval_start BIGINT, value BIGINT"
    )


@pytest.mark.parametrize(
    ("size", "behind", "ahead"), [(7, 20, 9), (100, 3, 0), (10_000, 5, 5)]
)
def test_each_row_is_owned_by_one_chunk_with_full_window_frame(
    series, size, behind, ahead
):
    def build_window_sum(spec):
        return f"sum(interval_start) OVER ({spec} ROWS BETWEEN {behind} PRECEDING AND {ahead} FOLLOWING) AS context"

    symbol_window = "PARTITION BY symbol ORDER BY interval_start"
    chunked_df = split_into_chunks(series, behind, ahead, size=size)
    assert_same_rows(
        chunked_df.selectExpr("*", build_window_sum(chunk_window()))
        .filter("owned")
        .drop("chunk", "owned"),
        series.selectExpr(
            "*",
            f"row_number() OVER ({symbol_window}) - 1 AS position",
            build_window_sum(symbol_window),
        ),
    )
    assert (
        chunked_df.groupBy("symbol", "chunk")
        .count()
        .filter(f"count > {size + behind + ahead}")
        .isEmpty()
    )


@pytest.mark.parametrize("widths", [(), (500,), (100, 2_000, 7)])
def test_running_aggregates_match_per_key_window(series, widths):
    preceding_window = "OVER (PARTITION BY symbol ORDER BY interval_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    aggregates = {
        "added": total("value"),
        "peak": running_max("value * interval_start"),
    }
    assert_same_rows(
        with_running_aggregates(
            series, ["symbol"], "interval_start", widths, inclusive=False, **aggregates
        ),
        series.selectExpr(
            "*",
            f"coalesce(sum(value) {preceding_window}, 0) AS added",
            f"max(value * interval_start) {preceding_window} AS peak",
        ),
    )


@pytest.mark.parametrize("widths", [(), (100,), (100, 10**6)])
def test_segments_are_merged_across_blocks(series, widths):
    segments_df = find_segments(
        series,
        keys=["symbol"],
        fields=["interval_start", "value"],
        blocks=[f"head.interval_start DIV {width}" for width in widths],
        breaks="NOT head.value <=> previous.value",
        keep="length != 2",
        length=("sum", "1"),
    )

    expected = []
    for symbol, rows in groupby(
        sorted(map(tuple, series.collect())), lambda row: row[0]
    ):
        runs = [[row[1] for row in run] for _, run in groupby(rows, lambda row: row[2])]
        expected += [
            (symbol, run[0], run[-1], next_run[0], len(run))
            for run, next_run in zip(runs, [*runs[1:], [None]])
        ]
    boundaries_df = segments_df.select(
        "symbol",
        "head.interval_start",
        "tail.interval_start",
        "next_head.interval_start",
        "length",
    )
    assert sorted(map(tuple, boundaries_df.collect())) == [
        run for run in expected if run[-1] != 2
    ]


def generate_distributions(length):
    """Return value series that cover different edge cases for quantile search."""
    rng = random.Random(2)
    return [
        [rng.expovariate(1) for _ in range(length)],
        [float(i) for i in range(length)],
        [-float(i) for i in range(length)],
        [
            rng.choice(
                [1.0] * 94 + [rng.random(), 2.0, 2.0, 2.0, 2.0, 9 * rng.random()]
            )
            for _ in range(length)
        ],
        [None] * (length // 2)
        + [rng.choice([None, 1e9 + rng.random()]) for _ in range(length // 2)],
        [None] * 70,
        [3.0, None, 1.0],
    ]


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.95, 1.0])
@pytest.mark.parametrize("rough_first", [False, True])
def test_brackets_respect_row_limit_and_preserve_exact_quantile(
    spark, fraction, rough_first
):
    non_null_series = (
        [value for value in values if value is not None]
        for values in generate_distributions(9_000)
    )
    groups = dict(enumerate(filter(None, non_null_series)))
    values_df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key INT, value DOUBLE",
    )
    in_bracket_count = "count_if(value > bracket_low AND value < bracket_high)"
    actual = quantiles.with_bracket(
        values_df, ["key"], fraction, 9_000, rough_first
    ).groupBy("key")
    actual = collect_rows(
        actual.agg(
            *to_named_columns(
                quantile=f"percentile({quantiles.CLAMPED_VALUE}, {fraction})",
                inside=in_bracket_count,
            )
        )
    )

    assert all(row.pop("inside") <= quantiles.BRACKET_ROWS for row in actual)
    assert_same_rows(
        actual,
        [
            {"key": key, "quantile": np.quantile(groups[key], fraction)}
            for key in groups
        ],
        1e-14,
    )


def test_approximate_bracket_preserves_lower_median_for_any_group_size(spark):
    series = (
        values
        for length in (2, 50, 200, 201, 202, 333, 5_000)
        for values in generate_distributions(length)
    )
    groups = dict(
        enumerate(
            [
                *series,
                [7.0],
                [-np.inf, np.inf] * 300,
                [np.inf] * 300,
                [0.0, -0.0, 1.0] * 300,
            ]
        )
    )
    rows = [(key, value) for key in groups for value in groups[key]]
    values_df = spark.createDataFrame(rows, "key INT, value DOUBLE").repartition(23)
    median_expr = f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {quantiles.CLAMPED_VALUE}) FILTER (WHERE value IS NOT NULL)"
    grouped = quantiles.with_bracket(
        values_df, ["key"], 0.5, 5_000, rough_first=True
    ).groupBy("key")

    sorted_groups = {
        key: sorted(value for value in groups[key] if value is not None) or [None]
        for key in groups
    }
    expected = {
        key: sorted_values[(len(sorted_values) - 1) // 2]
        for key, sorted_values in sorted_groups.items()
    }
    assert (
        dict(grouped.agg(*to_named_columns(median=median_expr)).collect()) == expected
    )


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize("fraction", [0.5, 0.95])
def test_running_quantile_is_exact_across_tiles_and_for_skewed_step(spark, fraction):
    rows, expected = [], []
    for key, values in enumerate(generate_distributions(3_000)):
        steps = [300 if 900 <= i < 2_000 else i // 3 for i in range(len(values))]
        rows += [(key, step, value) for step, value in zip(steps, values)]
        for step, end in {step: i + 1 for i, step in enumerate(steps)}.items():
            prefix = [value for value in values[:end] if value is not None]
            statistics = {
                "mean": np.mean(prefix or [0.0]),
                "quantile": np.quantile(prefix or [0.0], fraction),
            }
            expected.append(
                {"series": key, "step": step, "value_count": len(prefix), **statistics}
            )
    values = spark.createDataFrame(rows, "series BIGINT, step BIGINT, value DOUBLE")
    assert_same_rows(running_quantile(values, fraction), expected)
