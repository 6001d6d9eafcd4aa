"""Select rows by rank. Both operators reduce rows map-side before the shuffle, so hot keys are cheap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wickline.functions.columns import to_named_columns, struct, window_spec


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the row with the greatest ``order`` columns per key, with ``aggregates`` over all the key's rows.

    Nulls sort lowest. An aggregate with the same name as an existing column replaces that column.
    """
    value_columns = [
        column for column in rows.columns if column not in (*keys, *order, *aggregates)
    ]
    latest = rows.groupBy(*keys).agg(
        *to_named_columns(
            winner=f"max({struct([*order, *value_columns])})", **aggregates
        )
    )
    output_columns = dict.fromkeys([*rows.columns, *aggregates])
    return latest.selectExpr(
        *(
            name if name in (*keys, *aggregates) else f"winner.{name} AS {name}"
            for name in output_columns
        )
    )


def get_top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, n: int, rank: str
) -> DataFrame:
    """Return the first ``n`` rows per key in the SQL sort ``order``, numbered from 1 in the column ``rank``."""
    return rows.selectExpr(
        "*", f"row_number() OVER ({window_spec(keys, order)}) AS {rank}"
    ).filter(f"{rank} <= {n}")
