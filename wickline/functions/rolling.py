"""Rolling market statistics.

``window`` is a window specification that orders one series of candles. Frames and lags count rows, not minutes, and
frames may be partial at the start of a series.
"""


def earlier(value: str, offset: int, window: str) -> str:
    """Return ``value`` lagged by ``offset`` rows."""
    return f"lag({value}, {offset}) OVER ({window})"


def rolling_aggregate(aggregate: str, num_rows: int, window: str) -> str:
    """Apply an aggregate over the last ``num_rows`` rows, including the current row."""
    return f"{aggregate} OVER ({window} ROWS {num_rows - 1} PRECEDING)"


def log_return(price: str, window: str) -> str:
    """Compute the log return from the previous row; null if the price ratio is undefined or not positive."""
    return f"ln(try_divide({price}, {earlier(price, 1, window)}))"


def realized_volatility(returns: str, num_rows: int, window: str) -> str:
    """Compute the sample standard deviation of the last ``num_rows`` returns; null with fewer than two values."""
    return rolling_aggregate(f"stddev_samp({returns})", num_rows, window)


def rolling_mean(value: str, num_rows: int, window: str) -> str:
    """Compute the mean of the non-null values in the last ``num_rows`` rows."""
    return rolling_aggregate(f"avg({value})", num_rows, window)


def rate_of_change(price: str, num_rows: int, window: str) -> str:
    """Compute the fractional price change over ``num_rows`` rows; null if the lagged price is missing or 0."""
    lagged_price = earlier(price, num_rows, window)
    return f"try_divide({price} - {lagged_price}, {lagged_price})"
