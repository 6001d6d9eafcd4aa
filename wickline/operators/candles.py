"""Deduplication, history, rollups and data quality checks for stored candles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wickline.functions.columns import alias_expressions, to_named_columns
from wickline.functions.numbers import finite_or_null, floor_to_multiple
from wickline.functions.times import iso_time
from wickline.operators.ordered.newest import get_top_n_per_key, get_latest_per_key
from wickline.operators.ordered.running import running_max, with_running_aggregates
from wickline.schemas import (
    CANDLE_SCHEMA,
    CANDLE_COLUMNS,
    CANDLE_KEY,
    DAY,
    HOUR,
    MINUTE,
    OHLCV,
)

HISTORY_DEPTH = 180
ROLLUP_WIDTHS = (5 * MINUTE, HOUR, DAY)
HAS_CANDLE_KEY = "(symbol IS NOT NULL AND interval_start IS NOT NULL)"


def ohlcv_merge_aggregates(
    open_order: str, close_order: str | None = None
) -> dict[str, str]:
    """Return the aggregate expressions that merge candles, ignoring nulls in each column.

    The open comes from the minimum ``open_order`` and the close from the maximum ``close_order`` (default: the same).
    """
    return {
        "open": f"min_by(open, IF(open IS NULL, NULL, {open_order}))",
        "high": "max(high)",
        "low": "min(low)",
        "close": f"max_by(close, IF(close IS NULL, NULL, {close_order or open_order}))",
        "volume": "sum(volume)",
    }


def merge_trade_candles(parts: DataFrame) -> DataFrame:
    """Merge partial candles into one per key. Each part covers the trades between ``first_seq`` and ``last_seq``."""
    trade_aggs = {
        "trade_count": "sum(trade_count)",
        "first_seq": "min(first_seq)",
        "last_seq": "max(last_seq)",
    }
    return parts.groupBy(*CANDLE_KEY).agg(
        *to_named_columns(
            **ohlcv_merge_aggregates("first_seq", "last_seq"), **trade_aggs
        )
    )


def _finite_ohlcv_exprs() -> list[str]:
    return alias_expressions(**{name: finite_or_null(name) for name in OHLCV})


def conform_to_schema(candles: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast the ten candle columns in schema order, then append ``extra_columns``. Failed casts become null."""
    fields = (field.split() for field in CANDLE_SCHEMA.split(","))
    return candles.selectExpr(
        *(f"try_cast({name} AS {data_type}) AS {name}" for name, data_type in fields),
        *extra_columns,
    )


def get_latest_versions(
    candles: DataFrame, arrival: str = "seq", **aggregates: str
) -> DataFrame:
    """Deduplicate candles by greatest timestamp string, breaking ties by latest arrival. Null keys are dropped."""
    return get_latest_per_key(
        candles.filter(HAS_CANDLE_KEY), CANDLE_KEY, ["timestamp", arrival], **aggregates
    )


def merge_into_history(
    history: DataFrame, new_candles: DataFrame, arrival: str = "msg_offset"
) -> DataFrame:
    """Upsert ``new_candles`` into ``history``, keeping the latest versions; ``arrived`` flags keys in ``new_candles``.

    On equal timestamps, the new version takes precedence over the stored one.
    """
    combined = conform_to_schema(new_candles, arrival).unionByName(
        conform_to_schema(history), allowMissingColumns=True
    )
    return get_latest_versions(combined, arrival, arrived=f"count({arrival}) > 0")


def get_history_tail(
    candles: DataFrame, depth: int = HISTORY_DEPTH, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return the latest ``depth`` candles of each series."""
    return get_top_n_per_key(
        candles, keys, "interval_start DESC", depth, rank="age"
    ).drop("age")


def get_archive_tail(archive: DataFrame, depth: int = HISTORY_DEPTH) -> DataFrame:
    """Return the history a scorer would hold after processing the whole archive. Older minutes are never shuffled."""
    rank_expr = (
        "dense_rank() OVER (PARTITION BY symbol ORDER BY interval_start DESC) AS age"
    )
    return get_latest_versions(
        archive.filter(HAS_CANDLE_KEY)
        .selectExpr("*", rank_expr)
        .filter(f"age <= {depth}")
    ).select(*CANDLE_COLUMNS)


def repair_fragments(candles: DataFrame) -> DataFrame:
    """Merge all versions of each candle to restore full candles that were overwritten by late-trade fragments."""
    emitted_expr = f"{iso_time('timestamp')} AS emitted"
    parsed = candles.filter(HAS_CANDLE_KEY).selectExpr(
        *CANDLE_KEY, emitted_expr, "seq", *_finite_ohlcv_exprs()
    )
    versions = (
        parsed.filter("emitted IS NOT NULL")
        .groupBy(*CANDLE_KEY, "emitted")
        .agg(*to_named_columns(**{name: f"max_by({name}, seq)" for name in OHLCV}))
    )
    return versions.groupBy(*CANDLE_KEY).agg(
        *to_named_columns(**ohlcv_merge_aggregates("emitted"), versions="count(*)")
    )


def roll_up(
    latest_candles: DataFrame, widths: Sequence[int] = ROLLUP_WIDTHS
) -> DataFrame:
    """Aggregate one-minute candles to each of ``widths`` (in seconds) in a single pass."""
    return (
        latest_candles.selectExpr(
            *CANDLE_KEY,
            *_finite_ohlcv_exprs(),
            f"explode(array({', '.join(map(str, widths))})) AS width_seconds",
        )
        .groupBy(
            "width_seconds",
            "symbol",
            *to_named_columns(
                bucket_start=floor_to_multiple("interval_start", "width_seconds")
            ),
        )
        .agg(
            *to_named_columns(
                **ohlcv_merge_aggregates("interval_start"), candle_count="count(*)"
            )
        )
    )


def find_gaps(candles: DataFrame) -> DataFrame:
    """Find the ranges of missing minutes between each symbol's first and last candle."""
    minutes = (
        candles.filter(HAS_CANDLE_KEY)
        .selectExpr(
            "symbol", f"{floor_to_multiple('interval_start', MINUTE)} AS minute"
        )
        .distinct()
    )
    with_previous = with_running_aggregates(
        minutes,
        ["symbol"],
        "minute",
        [30 * DAY],
        inclusive=False,
        previous=running_max("minute"),
    )
    missing_count_expr = f"minute DIV {MINUTE} - previous DIV {MINUTE} - 1"
    gap_exprs = alias_expressions(
        gap_start=f"previous + {MINUTE}",
        gap_end="minute",
        missing_minutes=missing_count_expr,
    )
    return with_previous.selectExpr("symbol", *gap_exprs).filter("missing_minutes > 0")


def check_quality(candles: DataFrame) -> DataFrame:
    """Count revised candles and rows with an invalid key, timestamp or OHLCV value, per symbol."""
    all_finite = " AND ".join(f"{finite_or_null(name)} IS NOT NULL" for name in OHLCV)
    violations = {
        "bad_start": f"interval_start IS NULL OR interval_start % {MINUTE} != 0",
        "bad_timestamp": f"{iso_time('timestamp')} IS NULL",
        "bad_number": f"NOT ({all_finite})",
        "bad_sign": f"{all_finite} AND (least(open, high, low, close) <= 0 OR volume < 0)",
        "bad_range": f"{all_finite} AND (least(open, close) < low OR greatest(open, close) > high)",
    }
    count_aggs = {"row_count": "count(*)"} | {
        name: f"count_if({condition})" for name, condition in violations.items()
    }
    per_candle = candles.groupBy(*CANDLE_KEY).agg(
        *to_named_columns(**count_aggs, revised="min(timestamp) < max(timestamp)")
    )
    return per_candle.groupBy("symbol").agg(
        *to_named_columns(
            **{name: f"sum({name})" for name in count_aggs},
            candle_count="count(interval_start)",
            revised_candles="count_if(revised AND interval_start IS NOT NULL)",
        )
    )
