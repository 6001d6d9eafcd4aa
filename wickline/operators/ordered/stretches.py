"""Split ordered rows into contiguous segments (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wickline.functions.columns import (
    alias_expressions,
    to_named_columns,
    struct,
    window_spec,
)

# A segment is complete once it is known to start at a break and the row following it has been seen.
_IS_COMPLETE = "(NOT may_continue AND next_head IS NOT NULL)"


def find_segments(
    rows: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    blocks: Sequence[str],
    breaks: str,
    keep: str = "true",
    **measures: tuple[str, str],
) -> DataFrame:
    """Return one row per segment: a maximal run of a key's consecutive rows with no break between them.

    Rows are ordered by the ``fields`` columns. The structs ``head`` and ``tail`` hold those columns for a segment's
    first and last rows. ``next_head`` is the next segment's ``head``, or null for the key's last segment.

    ``breaks`` is a condition on the structs ``previous`` and ``head`` of two adjacent rows. ``measures`` maps output
    names to an aggregate function (sum, min or max) and its input. ``keep`` filters the result.

    ``blocks`` are non-decreasing expressions of ``head``, ordered from finest to coarsest. Segments are found within
    the finest blocks, and only the two at each block's boundaries are candidates for merging at the next level.
    """
    input_exprs = {name: expr for name, (_, expr) in measures.items()}
    agg_exprs = {
        name: f"{agg_function}({name})" for name, (agg_function, _) in measures.items()
    }
    row_struct = struct(fields)
    segments = rows.selectExpr(
        *keys,
        *alias_expressions(
            head=row_struct,
            tail=row_struct,
            next_head=f"IF(false, {row_struct}, NULL)",
            may_continue="true",
            **input_exprs,
        ),
    )
    for block_expr in (*blocks, "0L"):
        segments = _merge_adjacent_segments(
            segments, keys, block_expr, breaks, agg_exprs
        ).filter(f"NOT {_IS_COMPLETE} OR ({keep})")
    return segments.filter(keep).drop("may_continue")


def _merge_adjacent_segments(
    segments: DataFrame,
    keys: Sequence[str],
    block_expr: str,
    breaks: str,
    agg_exprs: dict[str, str],
) -> DataFrame:
    """Merge incomplete segments within each block. Complete ones pass through, hash-partitioned evenly across tasks."""
    partition_keys = [*keys, "settled", "lane"]
    window = window_spec(partition_keys, "head")
    return (
        segments.selectExpr(
            "*",
            f"{_IS_COMPLETE} AS settled",
            f"IF({_IS_COMPLETE}, xxhash64(head), {block_expr}) AS lane",
        )
        .selectExpr(
            "*",
            f"lag(tail) OVER ({window}) AS previous",
            f"lead(head) OVER ({window}) AS neighbour",
        )
        .selectExpr(
            "*", f"previous IS NULL OR NOT may_continue OR ({breaks}) AS begins"
        )
        .selectExpr(
            "*", f"count_if(begins) OVER ({window} ROWS UNBOUNDED PRECEDING) AS stretch"
        )
        .groupBy(*partition_keys, "stretch")
        .agg(
            *to_named_columns(
                head="min(head)",
                tail="max(tail)",
                next_head="max_by(coalesce(next_head, neighbour), head)",
                may_continue="bool_or(may_continue AND previous IS NULL)",
                **agg_exprs,
            )
        )
        .drop("settled", "lane", "stretch")
    )
