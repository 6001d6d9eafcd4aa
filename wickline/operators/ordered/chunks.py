"""Row-based sliding windows over series of any length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.columns import alias_expressions, to_named_columns, window_spec
from wickline.operators.ordered.newest import get_latest_per_key
from wickline.runtime import materialize_lookup_table, ensure_parallelism
from wickline.schemas import DAY, HOUR, MINUTE

CHUNK_ROWS = 8_192

_DAY_EXPR = f"interval_start DIV {DAY} AS day"


def chunk_window(keys: Sequence[str] = ("symbol",)) -> str:
    """Return the window specification to use on the result of :func:`split_into_chunks`."""
    return window_spec([*keys, "chunk"], "interval_start")


def split_into_chunks(
    series: DataFrame,
    behind: int,
    ahead: int = 0,
    keys: Sequence[str] = ("symbol",),
    size: int | None = None,
    versions: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Split series with one row per ``interval_start`` into overlapping chunks that own ``size`` rows each.

    Adds ``chunk``, ``position`` (the row's index in its full series) and ``owned``. Each row is owned by one chunk,
    which also contains the ``behind`` preceding rows and the ``ahead`` following rows. Evaluate window
    functions over :func:`chunk_window`, then filter on ``owned``.

    Days are assigned to chunks by their row counts, so the overlap is measured in rows even for sparse series.
    The counts are computed eagerly, in an initial pass over the keys of ``series``.

    With ``versions``, rows sharing an ``interval_start`` are deduplicated to the one that is greatest in those
    columns. This reuses the chunk's sort, or runs before the shuffle if any day has more than ``size`` duplicates.
    The retained row gets ``aggregates`` computed over all its versions.
    """
    window = chunk_window(keys)
    size = size or CHUNK_ROWS
    first_chunk = f"greatest(rows_before - {ahead}, 0) DIV {size}"
    last_chunk = f"(rows_before + day_rows - 1 + {behind}) DIV {size}"
    chunk_lookup, metrics = materialize_lookup_table(
        _count_rows_per_day(series, keys, distinct=bool(versions))
        .selectExpr(
            "*",
            f"sum(day_rows) OVER ({window_spec(keys, 'day')}) - day_rows AS rows_before",
        )
        .selectExpr(
            *keys,
            "day",
            "rows_before",
            "surplus",
            f"explode(sequence({first_chunk}, {last_chunk})) AS chunk",
        ),
        surplus="coalesce(max(surplus), 0)",
    )
    dedup_before_shuffle = metrics["surplus"] > size
    if dedup_before_shuffle:
        series = get_latest_per_key(
            series, [*keys, "interval_start"], versions, **aggregates
        )
    chunked = ensure_parallelism(
        series.selectExpr("*", _DAY_EXPR).join(chunk_lookup, [*keys, "day"]),
        *keys,
        "chunk",
    )
    if versions and not dedup_before_shuffle:
        replaced_expr = f"lead(interval_start) OVER ({window}, {', '.join(versions)}) <=> interval_start AS replaced"
        agg_exprs = alias_expressions(
            **{
                name: f"{expr} OVER ({window} RANGE CURRENT ROW)"
                for name, expr in aggregates.items()
            }
        )
        chunked = (
            chunked.selectExpr("*", replaced_expr)
            .selectExpr("*", *agg_exprs)
            .filter("NOT replaced")
            .drop("replaced")
        )
    position_expr = f"min(rows_before) OVER ({window} ROWS UNBOUNDED PRECEDING) + row_number() OVER ({window}) - 1"
    return (
        chunked.selectExpr(
            "* EXCEPT (day, rows_before, surplus)", f"{position_expr} AS position"
        )
        .filter(
            f"position >= chunk * {size} - {behind} AND position < (chunk + 1) * {size} + {ahead}"
        )
        .selectExpr("*", f"position DIV {size} = chunk AS owned")
    )


def find_neighbouring_days(
    series: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Return each ``symbol`` and ``day`` of ``series`` within ``max_distance`` of a day in ``targets``.

    Distance is measured in distinct interval starts. Only key columns are read, and duplicate keys are allowed.
    """
    asc_window = window_spec(["symbol"], "day")
    desc_window = window_spec(["symbol"], "day DESC")
    rows_since_target = f"rows_before - max(IF(marked, rows_before + day_rows, NULL)) OVER ({asc_window})"
    rows_until_target = f"min(IF(marked, rows_before, NULL)) OVER ({desc_window}) - rows_before - day_rows"
    return (
        _count_rows_per_day(series, ["symbol"], distinct=True)
        .join(
            targets.selectExpr("symbol", _DAY_EXPR, "true AS marked").distinct(),
            ["symbol", "day"],
            "left",
        )
        .selectExpr("*", f"sum(day_rows) OVER ({asc_window}) - day_rows AS rows_before")
        .selectExpr(
            "symbol",
            "day",
            f"least({rows_since_target}, {rows_until_target}) AS rows_between",
        )
        .filter(f"rows_between < {max_distance}")
        .drop("rows_between")
    )


def _count_rows_per_day(
    series: DataFrame, keys: Sequence[str], distinct: bool
) -> DataFrame:
    """Count distinct interval starts (``day_rows``) and duplicate rows (``surplus``) per series and day."""
    if not distinct:
        return series.groupBy(*keys, F.expr(_DAY_EXPR)).agg(
            *to_named_columns(day_rows="count(*)", surplus="0L")
        )
    # Starts with the same hour and second-of-minute share a bitmask, so the distinct count shuffles few rows.
    minute_of_hour = f"int(pmod(interval_start, {HOUR}) DIV {MINUTE})"
    mask_key = to_named_columns(
        first_minute=f"interval_start - {MINUTE} * {minute_of_hour}"
    )
    mask_counts = series.groupBy(*keys, F.expr(_DAY_EXPR), *mask_key).agg(
        *to_named_columns(
            starts=f"bit_count(bit_or(shiftleft(1L, {minute_of_hour})))",
            copies="count(*)",
        )
    )
    count_columns = to_named_columns(
        day_rows="sum(starts)", surplus="sum(copies - starts)"
    )
    return mask_counts.repartition(*keys).groupBy(*keys, "day").agg(*count_columns)
