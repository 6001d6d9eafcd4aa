"""Strict parsing of JSON payloads."""

import secrets

from pyspark.sql import DataFrame

from wickline.functions.columns import with_columns_evaluated_once

# Randomized so that a payload cannot spoof the sentinel field.
_SENTINEL_KEY = f"k{secrets.token_hex(12)}"


def with_json_object(df: DataFrame, json_expr: str, fields: str) -> DataFrame:
    """Parse ``json_expr`` into a struct column ``body`` with the schema given by ``fields``.

    ``body`` is null unless the input is exactly one JSON object. A field of the wrong type is null and sets
    ``mistyped``. ``from_json`` ignores trailing content, so the input is wrapped in an array and followed by a
    sentinel. The sentinel parses as the second element only if the input has no trailing content and does not
    close the array.
    """
    envelope = (
        f"""from_json(concat('{{"{_SENTINEL_KEY}":[', {json_expr}, ',{{"{_SENTINEL_KEY}":true}}]}}'), """
        f"'{_SENTINEL_KEY} ARRAY<STRUCT<{fields}, {_SENTINEL_KEY} BOOLEAN>>, fault STRING', "
        "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'fault'))"
    )
    items = f"envelope.{_SENTINEL_KEY}"
    return with_columns_evaluated_once(df, envelope=envelope).selectExpr(
        "* EXCEPT (envelope)",
        f"CASE WHEN get({items}, 1).{_SENTINEL_KEY} THEN {items}[0] END AS body",
        "envelope.fault IS NOT NULL AS mistyped",
    )
