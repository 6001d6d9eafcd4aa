"""Parsers for the pipeline's three timestamp formats, and timestamp arithmetic.

Invalid input returns null. Sub-microsecond digits are truncated, never rounded.
"""

from wickline.functions.numbers import floor_to_multiple
from wickline.schemas import MINUTE

# A plain cast would also accept date-only strings, missing time zones and single-digit fields.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,9})?"
_ISO_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}T{_TIME_PATTERN}(?:Z|[+-]\d\d:\d\d)\z"
_NAIVE_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN} {_TIME_PATTERN}\z"
_HEARTBEAT_TIMESTAMP_PATTERN = (
    rf"^({_DATE_PATTERN} {_TIME_PATTERN} [+-]\d\d:?\d\d)(?: UTC)?(?:\z| m=\+)"
)


def iso_time(text: str) -> str:
    """Parse an ISO 8601 timestamp such as ``2024-01-01T00:00:05.25Z``, ending in ``Z`` or an offset."""
    return f"CASE WHEN {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN try_cast({text} AS TIMESTAMP) END"


def plain_time(text: str) -> str:
    """Read ``2021-01-04 00:01:04.64`` as UTC."""
    return f"CASE WHEN {text} RLIKE r'{_NAIVE_TIMESTAMP_PATTERN}' THEN try_cast(concat({text}, 'Z') AS TIMESTAMP) END"


def heartbeat_time(text: str) -> str:
    """Read ``2025-02-03 00:01:00.123456789 +0000 UTC m=+12.5``; what follows the offset is optional."""
    return f"try_cast(regexp_extract({text}, r'{_HEARTBEAT_TIMESTAMP_PATTERN}', 1) AS TIMESTAMP)"


def format_iso_timestamp(timestamp: str) -> str:
    """Format a timestamp as a fixed-width ISO 8601 string in UTC, so that strings sort chronologically."""
    date_time = f"CAST(timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01') AS STRING)"
    fraction = f"lpad(CAST(pmod(unix_micros({timestamp}), 1000000) AS STRING), 6, '0')"
    return f"concat(replace({date_time}, ' ', 'T'), '.', {fraction}, '+00:00')"


def bucket_start(timestamp: str, width: int = MINUTE) -> str:
    """Return the start of the timestamp's ``width``-second bucket, in epoch seconds."""
    return floor_to_multiple(f"unix_seconds({timestamp})", width)


def seconds_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / 1e6D)"
