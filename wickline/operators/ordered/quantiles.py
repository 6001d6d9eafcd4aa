"""Exact quantiles of groups of any size.

Spark's exact ``percentile`` holds every distinct value of a group in one buffer. Clamping values to a bracket (a lower
and an upper bound) leaves the quantiles inside it unchanged, so a narrow bracket limits the buffer size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wickline.functions.columns import to_named_columns
from wickline.functions.numbers import INFINITY, double
from wickline.runtime import materialize_lookup_table

BRACKET_ROWS = 100_000
CLAMPED_VALUE = "least(greatest(value, bracket_low), bracket_high)"

# Each pass splits the bracket into _REFINE_STEPS buckets and keeps the one containing the target rank, plus
# _REFINE_MARGIN on each side, which far exceeds the approximation error of the bucket boundaries.
_REFINE_STEPS = 500
_REFINE_MARGIN = 2
# The initial pass has a relative rank error of at most 1 / _INITIAL_ACCURACY, and keeps three times that on each side.
_INITIAL_ACCURACY = 100
_INITIAL_MARGIN = 3


def with_bracket(
    values: DataFrame,
    keys: Sequence[str],
    fraction: float,
    largest: int,
    rough_first: bool = False,
) -> DataFrame:
    """Add ``bracket_low`` and ``bracket_high`` bounds around each group's quantile of the ``value`` column.

    At most ``BRACKET_ROWS`` values per group lie strictly between the bounds; aggregate ``CLAMPED_VALUE`` instead of
    ``value``. ``largest`` is an upper bound on group size. Each pass over the values narrows the brackets about
    100x and shuffles only quantile sketches.

    When a task has only a few thousand values of a group, the sketch is nearly as large as the data. With
    ``rough_first``, a much smaller sketch first narrows all groups, including those under ``BRACKET_ROWS``.
    """
    bracketed = values.selectExpr(
        "*", f"-{INFINITY} AS bracket_low", f"{INFINITY} AS bracket_high"
    )
    if rough_first:
        brackets, metrics = materialize_lookup_table(
            _estimate_initial_bracket(values, keys, fraction),
            size="coalesce(max(size), 0)",
        )
        bracketed = values.join(brackets.drop("size"), list(keys))
        largest = metrics["size"] * (2 * _INITIAL_MARGIN + 2) // _INITIAL_ACCURACY
    while largest > BRACKET_ROWS:
        brackets, metrics = materialize_lookup_table(
            _refine_bracket(bracketed, keys, fraction),
            inside="coalesce(max(inside), 0)",
        )
        bracketed = values.join(brackets.drop("inside"), list(keys))
        largest = metrics["inside"] * (2 * _REFINE_MARGIN + 2) // _REFINE_STEPS
    return bracketed


def _estimate_initial_bracket(
    values: DataFrame, keys: Sequence[str], fraction: float
) -> DataFrame:
    """Return each group's ``size`` and initial bracket, left unbounded if the margin would be only a few values."""
    margin = _INITIAL_MARGIN / _INITIAL_ACCURACY
    percentiles = f"array({double(max(fraction - margin, 0))}, {double(min(fraction + margin, 1))})"
    group_stats = values.groupBy(*keys).agg(
        *to_named_columns(
            size="count(value)",
            cuts=f"percentile_approx(value, {percentiles}, {_INITIAL_ACCURACY})",
        )
    )
    is_large_group = f"size > {2 * _INITIAL_ACCURACY}"
    return group_stats.selectExpr(
        *keys,
        "size",
        f"IF({is_large_group}, cuts[0], -{INFINITY}) AS bracket_low",
        f"IF({is_large_group}, cuts[1], {INFINITY}) AS bracket_high",
    )


def _refine_bracket(
    bracketed: DataFrame, keys: Sequence[str], fraction: float
) -> DataFrame:
    in_bracket = "value > bracket_low AND value < bracket_high"
    percentiles = ", ".join(
        f"{step / _REFINE_STEPS}D" for step in range(_REFINE_STEPS + 1)
    )
    group_stats = bracketed.groupBy(*keys, "bracket_low", "bracket_high").agg(
        *to_named_columns(
            wanted=f"{double(fraction)} * (count(value) - 1) - count_if(value <= bracket_low)",
            inside=f"count_if({in_bracket})",
            cuts=f"percentile_approx(IF({in_bracket}, value, NULL), array({percentiles}), {4 * _REFINE_STEPS})",
        )
    )
    low_index = f"floor((wanted - 1) * {_REFINE_STEPS} / greatest(inside, 1)) - {_REFINE_MARGIN}"
    high_index = (
        f"ceil((wanted + 2) * {_REFINE_STEPS} / greatest(inside, 1)) + {_REFINE_MARGIN}"
    )
    needs_refinement = f"inside > {BRACKET_ROWS}"
    return group_stats.selectExpr(
        *keys,
        "inside",
        f"IF({needs_refinement} AND {low_index} >= 0, cuts[int(least({low_index}, {_REFINE_STEPS}))], bracket_low) AS bracket_low",
        f"IF({needs_refinement} AND {high_index} <= {_REFINE_STEPS}, cuts[int(greatest({high_index}, 0))], bracket_high) AS bracket_high",
    )
