"""Decode raw exchange frames into trades, heartbeats and rejected records."""

from pyspark.sql import DataFrame

from wickline.functions.columns import (
    alias_expressions,
    to_named_columns,
    struct,
    with_columns_evaluated_once,
)
from wickline.functions.numbers import parse_double
from wickline.functions.payloads import with_json_object
from wickline.functions.times import (
    bucket_start,
    heartbeat_time,
    iso_time,
    seconds_between,
)
from wickline.operators.ordered.running import ARRIVAL_BLOCK_WIDTHS
from wickline.operators.ordered.stretches import find_segments
from wickline.schemas import FRAME_SCHEMA, MINUTE

# The feed's channel names.
TRADE_CHANNEL = "market_trades"
HEARTBEAT_CHANNEL = "heartbeats"

QUARANTINE_SCHEMA = (
    "seq BIGINT, conn_id BIGINT, reason STRING, trades_lost BIGINT, value STRING"
)


def prefilter_by_channel(frames: DataFrame, channel: str) -> DataFrame:
    """Filter frames before parsing, keeping those that contain ``channel`` or a Unicode escape that could encode it."""
    return frames.filter(rf"contains(value, '{channel}') OR contains(value, r'\u')")


def decode_frames(frames: DataFrame) -> DataFrame:
    """Parse each frame once, keeping one row per frame.

    Adds ``channel`` (null if malformed), ``trades`` (typed, before the first invalid one), ``trades_lost`` (count of
    the remaining trades), ``clock`` (a heartbeat's first non-empty time) and ``reason`` (null for a valid frame).
    """
    is_well_formed = (
        "body IS NOT NULL AND NOT mistyped AND NOT coalesce("
        "exists(body.events, event -> event IS NULL OR exists(event.trades, trade -> trade IS NULL)), false)"
    )
    trade_struct = struct(
        alias_expressions(
            event_pos="event_pos",
            trade_pos="trade_pos",
            symbol="trade.product_id",
            trade_time=iso_time("trade.time"),
            price=parse_double("trade.price"),
            size=parse_double("trade.size"),
        )
    )
    trades_expr = (
        "flatten(transform(body.events, (event, event_pos) -> "
        f"transform(coalesce(event.trades, array()), (trade, trade_pos) -> {trade_struct})))"
    )
    first_time_expr = "get(filter(body.events.`current_time`, text -> text != ''), 0)"
    is_invalid_trade = "trade.symbol IS NULL OR trade.trade_time IS NULL OR trade.price IS NULL OR trade.size IS NULL"

    parsed = with_json_object(frames, "value", FRAME_SCHEMA).selectExpr(
        "*", f"{is_well_formed} AS well_formed"
    )
    extracted = with_columns_evaluated_once(
        parsed,
        listed=f"coalesce(IF(well_formed AND body.channel = '{TRADE_CHANNEL}', {trades_expr}, NULL), array())",
        clock_text=f"IF(well_formed AND body.channel = '{HEARTBEAT_CHANNEL}', {first_time_expr}, NULL)",
    ).selectExpr(
        "*",
        f"int(array_position(concat(transform(listed, trade -> {is_invalid_trade}), array(true)), true)) - 1 AS counted",
        f"{heartbeat_time('clock_text')} AS clock",
    )
    return extracted.selectExpr(
        *frames.columns,
        "IF(well_formed, body.channel, NULL) AS channel",
        "slice(listed, 1, counted) AS trades",
        "bigint(size(listed) - counted) AS trades_lost",
        "clock",
        """CASE WHEN NOT well_formed THEN 'malformed'
                WHEN counted < size(listed) THEN 'bad_trade'
                WHEN clock_text IS NOT NULL AND clock IS NULL THEN 'bad_heartbeat' END AS reason""",
    )


def clear_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Set the raw payload of valid frames to null to reduce storage. Rejected frames keep theirs."""
    return decoded.selectExpr(
        "* EXCEPT (value)", "IF(reason IS NULL, NULL, value) AS value"
    )


def extract_trades(decoded: DataFrame) -> DataFrame:
    """Return one row per accepted trade, with its position in arrival order."""
    return decoded.selectExpr("seq", "conn_id", "inline(trades)")


def extract_heartbeats(decoded: DataFrame) -> DataFrame:
    """Return one row per heartbeat with a parseable timestamp."""
    heartbeats = decoded.filter("clock IS NOT NULL")
    return heartbeats.selectExpr(
        "seq", "conn_id", "clock", f"{bucket_start('clock')} AS clock_minute"
    )


def extract_rejects(decoded: DataFrame) -> DataFrame:
    """Return one row per frame that could not be fully processed."""
    return decoded.filter("reason IS NOT NULL").select(
        "seq", "conn_id", "reason", "trades_lost", "value"
    )


def summarize_connections(decoded: DataFrame) -> DataFrame:
    """Summarize each connection's time range, frame counts by channel, and trade and symbol counts."""
    frame_conditions = {
        "frames": "true",
        "trade_frames": f"channel = '{TRADE_CHANNEL}'",
        "heartbeat_frames": f"channel = '{HEARTBEAT_CHANNEL}'",
        "other_frames": (
            f"NOT reason <=> 'malformed' AND coalesce(channel, '') NOT IN ('{TRADE_CHANNEL}', '{HEARTBEAT_CHANNEL}')"
        ),
        "malformed_frames": "reason = 'malformed'",
    }
    # Count each frame only on its first exploded row, so that frames and symbols are counted in a single pass.
    per_symbol = (
        decoded.selectExpr("*", "posexplode_outer(trades.symbol) AS (place, symbol)")
        .groupBy("conn_id", "symbol")
        .agg(
            *to_named_columns(
                first_received="min(received_at)",
                last_received="max(received_at)",
                trade_count="count(symbol)",
            ),
            *to_named_columns(
                **{
                    name: f"count_if(coalesce(place, 0) = 0 AND {condition})"
                    for name, condition in frame_conditions.items()
                }
            ),
        )
    )
    return per_symbol.groupBy("conn_id").agg(
        *to_named_columns(
            first_received="min(first_received)", last_received="max(last_received)"
        ),
        *to_named_columns(
            **{name: f"sum({name})" for name in (*frame_conditions, "trade_count")},
            symbol_count="count(symbol)",
        ),
    )


def find_outages(decoded: DataFrame, threshold_seconds: float = MINUTE) -> DataFrame:
    """Find heartbeat gaps longer than ``threshold_seconds`` and count the trades that arrived during each."""
    frames = decoded.filter("clock IS NOT NULL OR size(trades) > 0").selectExpr(
        "*", "clock IS NOT NULL AS is_heartbeat"
    )
    gap_expr = seconds_between("head.received_at", "next_head.received_at")
    fine_width, coarse_width = ARRIVAL_BLOCK_WIDTHS
    outages = find_segments(
        frames,
        keys=["conn_id"],
        fields=["seq", "received_at", "is_heartbeat"],
        blocks=[
            f"head.seq DIV {fine_width}",
            f"head.seq DIV {fine_width * coarse_width}",
        ],
        breaks="head.is_heartbeat",
        keep=f"head.is_heartbeat AND {gap_expr} > {threshold_seconds}",
        trades_waiting=("sum", "bigint(size(trades))"),
    )
    return outages.selectExpr(
        "conn_id",
        *alias_expressions(
            from_seq="head.seq",
            to_seq="next_head.seq",
            began_at="head.received_at",
            gap_seconds=gap_expr,
        ),
        "trades_waiting",
    )
