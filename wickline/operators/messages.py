"""Serialize and deserialize candles as topic messages, with the symbol as key and a JSON object as value."""

from pyspark.sql import DataFrame

from wickline.functions.columns import struct
from wickline.functions.numbers import finite_or_null
from wickline.functions.payloads import with_json_object
from wickline.operators.candles import HAS_CANDLE_KEY
from wickline.operators.ordered.running import with_row_number
from wickline.schemas import CANDLE_SCHEMA, CANDLE_COLUMNS, OHLCV

REJECT_SCHEMA = "msg_offset BIGINT, reason STRING, value BINARY"

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def _json_field_pattern(name: str) -> str:
    """Build a regex that matches a JSON field name, with each character either literal or Unicode-escaped."""
    return "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)


# Spark parses a quoted NaN or Infinity as a number, although it correctly rejects all other quoted numbers.
_QUOTED_NUMBER_PATTERN = (
    rf'("(?:{"|".join(map(_json_field_pattern, OHLCV))})"\s*:\s*){_JSON_STRING_PATTERN}'
)
# Spark's parser accepts these unquoted literals in addition to NaN, Infinity and -Infinity.
_NONSTANDARD_LITERAL_PATTERN = r"INF|\+Infinity"


def encode_candles(candles: DataFrame, *extra_exprs: str) -> DataFrame:
    """Serialize each candle to UTF-8 ``key`` and ``value`` columns, preceded by ``extra_exprs``.

    Null and non-finite fields are omitted, so every value is standard JSON.
    """
    payload_struct = struct(
        f"{finite_or_null(name)} AS {name}" if name in OHLCV else name
        for name in CANDLE_COLUMNS
    )
    return candles.selectExpr(
        *extra_exprs,
        "binary(symbol) AS key",
        f"binary(to_json({payload_struct})) AS value",
    )


def encode_archive(archive: DataFrame) -> DataFrame:
    """Encode each archived version as a message with its ``seq`` and per-symbol ``position``, ordered by minute."""
    return encode_candles(
        with_row_number(
            archive.filter(HAS_CANDLE_KEY), "symbol", ["interval_start", "seq"]
        ),
        "seq",
        "position",
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each message, adding the ten candle columns and a rejection ``reason`` if it is invalid."""
    needs_sanitizing = " OR ".join(
        f"contains(text, r'{token}')" for token in ("NaN", "Infinity", "INF", r"\u00")
    )
    with_text = messages.selectExpr("*", "try_validate_utf8(string(value)) AS text")
    sanitized_json = f"""CASE WHEN NOT ({needs_sanitizing}) THEN text
                       WHEN regexp_replace(text, r'{_JSON_STRING_PATTERN}', '') NOT RLIKE r'{_NONSTANDARD_LITERAL_PATTERN}'
                       THEN regexp_replace(text, r'{_QUOTED_NUMBER_PATTERN}', '$1null') END"""
    parsed = with_json_object(with_text, sanitized_json, CANDLE_SCHEMA)
    return parsed.selectExpr(
        *messages.columns,
        *(f"body.{name}" for name in CANDLE_COLUMNS),
        """CASE WHEN body IS NULL THEN 'malformed'
                WHEN body.symbol IS NULL THEN 'no_symbol'
                WHEN body.interval_start IS NULL THEN 'no_interval_start' END AS reason""",
    )


def clear_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Drop ``key`` and keep the raw ``value`` only for rejected messages, to reduce storage."""
    return decoded.selectExpr(
        "* EXCEPT (key, value)", "IF(reason IS NULL, NULL, value) AS value"
    )


def extract_candles(decoded: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return valid messages as candles, with their offset and ``extra_exprs``."""
    return decoded.filter("reason IS NULL").selectExpr(
        "msg_offset", *extra_exprs, *CANDLE_COLUMNS
    )


def extract_rejects(decoded: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return rejected messages with their offset, ``extra_exprs``, rejection reason and raw value."""
    return decoded.filter("reason IS NOT NULL").selectExpr(
        "msg_offset", *extra_exprs, "reason", "value"
    )
