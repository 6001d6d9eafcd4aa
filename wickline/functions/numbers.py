"""Expressions for parsing, cleaning and formatting numbers."""

# A plain cast would also accept hexadecimal strings, control characters and type suffixes such as "1d".
_NON_DECIMAL_PATTERN = "[^0-9.eE +-]"

INFINITY = "double('Infinity')"


def double(value: float) -> str:
    """Convert a Python number to an exact DOUBLE literal."""
    return f"double('{float(value)!r}')"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN abs({number}) < {INFINITY} THEN {number} END"


def nan_to_null(number: str) -> str:
    """Replace NaN with null."""
    return f"nanvl({number}, CAST(NULL AS DOUBLE))"


def parse_double(text: str) -> str:
    """Parse a decimal string as a DOUBLE, returning null if it is invalid or not finite."""
    return f"CASE WHEN {text} NOT RLIKE '{_NON_DECIMAL_PATTERN}' THEN {finite_or_null(f'try_cast({text} AS DOUBLE)')} END"


def floor_to_multiple(integer: str, width: int | str) -> str:
    """Round an integer down to the nearest multiple of ``width``."""
    return f"({integer} - pmod({integer}, {width}))"


def format_fixed_point(number: str, decimals: int) -> str:
    """Format a number with exactly ``decimals`` decimal places and no grouping separators. NaN becomes null."""
    return f"replace(format_number({nan_to_null(number)}, '0.{'0' * decimals}'), '∞', 'inf')"


def rate_per_second(count: str, seconds: str) -> str:
    """Return ``count / seconds``, or 0 if ``seconds`` is not a positive number."""
    return f"CASE WHEN {nan_to_null(seconds)} > 0 THEN {count} / {seconds} ELSE 0D END"
