"""Running aggregates and row numbers."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wickline.functions.columns import alias_expressions, to_named_columns, window_spec
from wickline.runtime import materialize_lookup_table, materialize

# Block widths for unique arrival sequence numbers. They limit every window to 2**24 rows over the full BIGINT range.
ARRIVAL_BLOCK_WIDTHS = (2**18, 2**22)


class RunningAggregate(NamedTuple):
    """A mergeable aggregate: its input, a SQL template over ``{0}``, and one to merge results ``{0}`` and ``{1}``."""

    value: str
    aggregate: str
    merge: str


def total(value: str) -> RunningAggregate:
    """Define a running sum that is 0 until the first non-null value."""
    return RunningAggregate(value, "sum({0})", "coalesce({0}, 0) + coalesce({1}, 0)")


def running_max(value: str) -> RunningAggregate:
    """Define a running maximum. For a struct whose first field is the sort key, this gives the latest value."""
    return RunningAggregate(value, "max({0})", "greatest({0}, {1})")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    widths: Sequence[int],
    inclusive: bool = True,
    ties: str | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running ``aggregates`` per key, ordered by the integer ``order`` with ``ties`` as the tiebreaker.

    Each window covers a block of only ``widths[0]`` consecutive order values, and its result is merged with the
    aggregate of the earlier blocks. That prefix is itself a running aggregate over one row per block, computed
    recursively with any remaining widths. Keys must not be null, and ``rows`` is read twice.
    """
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if inclusive else '1 PRECEDING'}"
    agg_exprs = {
        name: agg.aggregate.format(agg.value) for name, agg in aggregates.items()
    }

    def add_window_aggregates(
        df: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        over_clause = f"OVER ({window_spec(partition_keys, f'{order}, {ties}' if ties else order)} {frame})"
        return df.selectExpr(
            "*",
            *(f"{expr} {over_clause} AS {name}" for name, expr in agg_exprs.items()),
        )

    if not widths:
        merge_exprs = {
            name: agg.merge.format("NULL", name) for name, agg in aggregates.items()
        }
        return add_window_aggregates(rows, keys).selectExpr(
            *rows.columns, *alias_expressions(**merge_exprs)
        )

    block_column = f"block_{len(widths)}"
    with_block = rows.selectExpr("*", f"{order} DIV {widths[0]} AS {block_column}")
    block_summaries = with_block.groupBy(*keys, block_column).agg(
        *to_named_columns(**agg_exprs)
    )
    if widths[1:]:
        block_summaries = materialize(block_summaries)
    prefix_aggregates = {
        f"carried_{name}": agg._replace(value=name) for name, agg in aggregates.items()
    }
    prefixes = with_running_aggregates(
        block_summaries,
        keys,
        block_column,
        widths[1:],
        inclusive=False,
        **prefix_aggregates,
    ).drop(*aggregates)
    merge_exprs = {
        name: agg.merge.format(f"carried_{name}", name)
        for name, agg in aggregates.items()
    }
    # The window has already partitioned the rows by block, so this join shuffles only the summaries.
    joined = add_window_aggregates(with_block, [*keys, block_column]).join(
        prefixes.hint("shuffle_hash"), [*keys, block_column]
    )
    return joined.selectExpr(*rows.columns, *alias_expressions(**merge_exprs))


def partition_by_range(
    rows: DataFrame,
    order: Sequence[str],
    num_partitions: int | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Sort rows into range partitions of roughly equal size, with the partition id in ``slab``.

    Use this for orderings with no natural blocks. The boundaries are sampled, so the result is materialized to keep
    them stable. ``extra`` expressions are evaluated on the sorted rows.
    """
    partitioned = (
        rows.repartitionByRange(num_partitions, *order)
        if num_partitions
        else rows.repartitionByRange(*order)
    )
    return materialize(
        partitioned.sortWithinPartitions(*order).selectExpr(
            "*", "spark_partition_id() AS slab", *extra
        )
    )


def with_row_number(
    rows: DataFrame, key: str, order: Sequence[str], output_column: str = "position"
) -> DataFrame:
    """Add a 1-based row number per key as ``output_column``. The ``order`` columns must define a unique ordering."""
    partitioned = partition_by_range(
        rows, [key, *order], extra=["monotonically_increasing_id() AS serial"]
    )
    rows_before = f"sum(slab_rows) OVER ({window_spec([key], 'slab')}) - slab_rows"
    offsets, _ = materialize_lookup_table(
        partitioned.groupBy(key, "slab")
        .agg(*to_named_columns(slab_rows="count(*)", first_serial="min(serial)"))
        .selectExpr(key, "slab", f"{rows_before} - first_serial + 1 AS shift")
    )
    return partitioned.join(offsets, [key, "slab"]).selectExpr(
        *rows.columns, f"serial + shift AS {output_column}"
    )
