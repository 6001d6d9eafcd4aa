"""Heartbeat-driven candle emission: a heartbeat flushes its connection's open candles for all earlier minutes.

Trades and heartbeats share one *events* table. A trade is represented as a single-trade candle, so an open candle
carried over from an earlier micro-batch is an ordinary event. For a heartbeat, ``interval_start`` is its clock
truncated to the minute and ``heard_at`` is its arrival time in epoch microseconds.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.columns import alias_expressions, to_named_columns, struct
from wickline.functions.times import bucket_start, format_iso_timestamp
from wickline.kernels.heartbeats import flush_within_block
from wickline.operators.candles import ohlcv_merge_aggregates
from wickline.operators.ordered.running import (
    ARRIVAL_BLOCK_WIDTHS,
    running_max,
    with_running_aggregates,
)
from wickline.runtime import (
    materialize_lookup_table,
    materialize_with_metrics,
    ensure_parallelism,
)
from wickline.schemas import CANDLE_KEY, OHLCV, build_double_schema

BLOCK_FRAMES = ARRIVAL_BLOCK_WIDTHS[0]
SOURCE_LABEL = "exchange-feed"

_FLUSH_COLUMNS = ("flush_seq", "emitted_at")
_OHLCV_SCHEMA = build_double_schema(OHLCV)
EVENT_SCHEMA = (
    "conn_id BIGINT, seq BIGINT, place INT, is_heartbeat BOOLEAN, heard_at BIGINT, "
    f"symbol STRING, interval_start BIGINT, {_OHLCV_SCHEMA}, trade_count BIGINT"
)
EMISSION_SCHEMA = f"conn_id BIGINT, flush_seq BIGINT, emitted_at TIMESTAMP, symbol STRING, interval_start BIGINT, {_OHLCV_SCHEMA}"
CONNECTION_CANDLE_SCHEMA = f"conn_id BIGINT, symbol STRING, interval_start BIGINT, {_OHLCV_SCHEMA}, trade_count BIGINT"


def extract_events(decoded: DataFrame, symbols: Sequence[str] = ()) -> DataFrame:
    """Extract trades and heartbeats from decoded frames. Trades are filtered to ``symbols``, if given."""
    events = (
        decoded.selectExpr(
            "conn_id",
            "seq",
            "received_at",
            "clock",
            "posexplode_outer(trades) AS (place, trade)",
        )
        .filter("clock IS NOT NULL OR trade IS NOT NULL")
        .selectExpr(
            "conn_id",
            "seq",
            "place",
            "trade IS NULL AS is_heartbeat",
            "IF(trade IS NULL, unix_micros(received_at), NULL) AS heard_at",
            "trade.symbol AS symbol",
            f"{bucket_start('coalesce(trade.trade_time, clock)')} AS interval_start",
            *(f"trade.price AS {name}" for name in ("open", "high", "low", "close")),
            "trade.size AS volume",
            "1L AS trade_count",
        )
    )
    return (
        events.filter(F.col("is_heartbeat") | F.col("symbol").isin(*symbols))
        if symbols
        else events
    )


def _merge_events(
    events: DataFrame, keys: Sequence[str], arrival: str = "seq"
) -> DataFrame:
    """Aggregate events by connection, symbol, minute and ``keys``, in ``arrival`` order."""
    arrival_aggs = to_named_columns(seq="max(seq)", place="0", heard_at="max(heard_at)")
    candle_aggs = to_named_columns(
        **ohlcv_merge_aggregates(arrival), trade_count="sum(trade_count)"
    )
    return events.groupBy("conn_id", "is_heartbeat", *CANDLE_KEY, *keys).agg(
        *arrival_aggs, *candle_aggs
    )


def _merge_within_blocks(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge events per ``block``, where arrival order packs into a single integer that aggregates much faster."""
    return _merge_events(
        events, ["block", *keys], f"shiftleft(seq % {BLOCK_FRAMES}, 32) + place"
    )


def flush_candles(events: DataFrame, small: bool = False) -> DataFrame:
    """Merge trades into one candle per flushing heartbeat, symbol and minute.

    A trade is flushed by the next heartbeat on its connection whose minute is later than the trade's. ``flush_seq``
    and ``emitted_at`` come from that heartbeat and are null for candles that are still open. Set ``small`` to skip
    partitioning into blocks when the input is known to be small.
    """
    if small:
        trades = _find_block_flushes(events, "conn_id").filter("NOT is_heartbeat")
        return _merge_events(trades, _FLUSH_COLUMNS, arrival="struct(seq, place)")
    return _merge_events(
        _with_flush_heartbeat(
            events, lambda df: _merge_within_blocks(df, _FLUSH_COLUMNS)
        ),
        _FLUSH_COLUMNS,
    )


def _find_block_flushes(events: DataFrame, *keys: str) -> DataFrame:
    output_schema = (
        f"{events.schema.toNullable().toDDL()}, flush_seq BIGINT, emitted_at BIGINT"
    )
    return events.groupBy(*keys).applyInArrow(flush_within_block, output_schema)


def _with_flush_heartbeat(
    events: DataFrame, pre_aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the non-heartbeat events with the ``flush_seq`` and ``emitted_at`` of their flushing heartbeat.

    Each connection is processed in blocks of ``BLOCK_FRAMES`` sequence numbers, which resolves all but roughly the last
    minute of each block. The block that flushes the rest is found recursively, using one heartbeat per block.
    """
    partitioned = ensure_parallelism(
        events.selectExpr("*", f"seq DIV {BLOCK_FRAMES} AS block"), "conn_id", "block"
    )
    block_results, metrics = materialize_with_metrics(
        pre_aggregate(_find_block_flushes(partitioned, "conn_id", "block")),
        several_blocks="min(block) < max(block)",
    )
    if not metrics["several_blocks"]:
        return block_results.filter("NOT is_heartbeat")

    unflushed = block_results.filter("flush_seq IS NULL").drop(*_FLUSH_COLUMNS)
    cross_block_results = unflushed.join(
        _find_cross_block_flushes(block_results).hint("shuffle_hash"),
        ["conn_id", "block", "interval_start"],
    )
    return block_results.filter(
        "flush_seq IS NOT NULL AND NOT is_heartbeat"
    ).unionByName(cross_block_results)


def _find_cross_block_flushes(block_results: DataFrame) -> DataFrame:
    """For each minute still open at the end of a block, find the heartbeat in a later block that flushes it."""
    block_summaries = (
        block_results.filter("is_heartbeat OR flush_seq IS NULL")
        .groupBy(
            "conn_id",
            "block",
            "is_heartbeat",
            *to_named_columns(minute="IF(is_heartbeat, NULL, interval_start)"),
        )
        .agg(
            *to_named_columns(
                interval_start="max(interval_start)", heard_at="max(heard_at)"
            )
        )
        .selectExpr(
            "conn_id", "block AS seq", "is_heartbeat", "heard_at", "interval_start"
        )
    )
    open_minutes = _with_flush_heartbeat(block_summaries, lambda df: df).selectExpr(
        "conn_id",
        "interval_start",
        "is_heartbeat",
        "seq AS block",
        "flush_seq AS target",
    )
    heartbeats = block_results.filter("is_heartbeat").selectExpr(
        "conn_id",
        "interval_start",
        "is_heartbeat",
        "block",
        "block AS target",
        f"{struct(_FLUSH_COLUMNS)} AS flush",
    )
    # Within its target block, a minute is flushed by the earliest heartbeat with a later minute. Minutes that are
    # never flushed are partitioned by their own block, separately from the heartbeats.
    first_flush_expr = (
        "min(flush) OVER (PARTITION BY conn_id, target, coalesce(target, block) "
        "ORDER BY interval_start DESC, is_heartbeat ROWS UNBOUNDED PRECEDING)"
    )
    return (
        open_minutes.unionByName(heartbeats, allowMissingColumns=True)
        .selectExpr("* EXCEPT (flush)", f"{first_flush_expr} AS flush")
        .filter("NOT is_heartbeat")
        .select("conn_id", "block", "interval_start", "flush.*")
    )


def select_emissions(candles: DataFrame) -> DataFrame:
    """Return the candles emitted by a heartbeat. Late trades produce an extra version containing only those trades."""
    emitted = candles.filter("flush_seq IS NOT NULL")
    return emitted.selectExpr(
        "conn_id",
        "flush_seq",
        "timestamp_micros(emitted_at) AS emitted_at",
        *CANDLE_KEY,
        *OHLCV,
    )


def select_open_candles(candles: DataFrame) -> DataFrame:
    """Return the candles not yet emitted by a heartbeat, as events."""
    return candles.filter("flush_seq IS NULL").drop("flush_seq", "emitted_at")


def to_candle_records(emissions: DataFrame, source: str = SOURCE_LABEL) -> DataFrame:
    """Add the remaining candle schema columns: emission timestamp string, source label and granularity."""
    records = emissions.selectExpr(
        "*", f"{format_iso_timestamp('emitted_at')} AS timestamp", "'1m' AS granularity"
    )
    return records.withColumn("source", F.lit(source))


def apply_late_trade_policies(emissions: DataFrame) -> DataFrame:
    """Return each minute's final candle under each policy for late versions: drop, replace and merge."""
    policies = {
        "drop": {name: f"min_by({name}, flush_seq)" for name in OHLCV},
        "replace": {name: f"max_by({name}, flush_seq)" for name in OHLCV},
        "merge": ohlcv_merge_aggregates("flush_seq"),
    }
    map_entries = ", ".join(
        f"'{policy}', {struct(alias_expressions(**aggs))}"
        for policy, aggs in policies.items()
    )
    return (
        emissions.groupBy("conn_id", *CANDLE_KEY)
        .agg(*to_named_columns(versions="count(*)", outcomes=f"map({map_entries})"))
        .selectExpr("*", "explode(outcomes) AS (policy, candle)")
        .select("policy", "conn_id", *CANDLE_KEY, "versions", "candle.*")
    )


def compare_connections(events: DataFrame) -> DataFrame:
    """Find the candles whose close or trade count differs between connections."""
    connection_candles = _merge_events(
        events.filter("NOT is_heartbeat"), [], arrival="struct(seq, place)"
    )
    comparison_aggs = to_named_columns(
        connections="count(*)",
        min_close="min(close)",
        max_close="max(close)",
        min_trades="min(trade_count)",
        max_trades="max(trade_count)",
        fullest_conn_id="max_by(conn_id, struct(trade_count, conn_id))",
    )
    return (
        connection_candles.groupBy(*CANDLE_KEY)
        .agg(*comparison_aggs)
        .filter("min_close < max_close OR min_trades < max_trades")
    )


def finalize_candles(events: DataFrame, small: bool = False) -> DataFrame:
    """Merge events into candles, dropping late trades so that a closed minute never reopens.

    Returns one event per candle, with ``closed`` set if a heartbeat has passed its minute, and one heartbeat per
    connection that holds its watermark (the maximum clock minute).
    """
    watermark_agg = running_max("IF(is_heartbeat, interval_start, NULL)")
    with_watermark = with_running_aggregates(
        events,
        ["conn_id"],
        "seq",
        () if small else ARRIVAL_BLOCK_WIDTHS,
        clock_so_far=watermark_agg,
    )
    on_time_trades = with_watermark.filter(
        "NOT is_heartbeat AND (clock_so_far IS NULL OR interval_start >= clock_so_far)"
    )
    candles = _merge_events(on_time_trades, [], arrival="struct(seq, place)")
    watermarks, _ = materialize_lookup_table(
        events.filter("is_heartbeat")
        .groupBy("conn_id", "is_heartbeat")
        .agg(
            *to_named_columns(
                seq="max(seq)", interval_start="max(interval_start)", closed="false"
            )
        )
    )
    return (
        candles.join(
            watermarks.selectExpr("conn_id", "interval_start AS furthest"),
            "conn_id",
            "left",
        )
        .selectExpr(
            "* EXCEPT (furthest)",
            "coalesce(interval_start < furthest, false) AS closed",
        )
        .unionByName(watermarks, allowMissingColumns=True)
    )
