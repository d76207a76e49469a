"""Expressions for exact totals, means and rates, probability arithmetic and number formatting.

Monetary amounts are summed and divided as decimals, so half-cent rounding ties are exact and
results do not depend on how rows are partitioned.
"""


def total(column: str) -> str:
    """Sum an amount column, returning 0 if it has no non-null values."""
    return f"cast(coalesce(sum({column}), 0) AS DECIMAL(22, 2))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide and round half-even to two decimal places, returning null if the denominator is 0."""
    return f"bround(try_divide(cast({numerator} AS DECIMAL(24, 2)), {denominator}), 2)"


def mean(column: str) -> str:
    """Return the mean of the non-null values, rounded half-even to two decimal places."""
    return (
        f"cast({safe_divide(f'sum({column})', f'count({column})')} AS DECIMAL(18, 2))"
    )


def rate(flag: str) -> str:
    """Return the mean of a 0/1 flag as a percentage, rounded half-even to two decimal places."""
    return (
        f"cast({safe_divide(f'100 * sum({flag})', f'count({flag})')} AS DECIMAL(18, 2))"
    )


def unrounded_mean(column: str) -> str:
    """Return the mean of a decimal column as a double. `avg` would keep only six decimal places."""
    return f"try_divide(double(sum({column})), count({column}))"


def share(numerator: str, denominator: str) -> str:
    """Return the unrounded ratio, or 0 if the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp the value to [low, high]. The value must not be null."""
    return f"least(greatest({value}, {low}), {high})"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def format_count(number: str) -> str:
    """Round half-even to an integer and format with thousands separators, e.g. 1,234."""
    return f"format_number(bround({number}, 0), 0)"


def format_dollars(amount: str) -> str:
    """Format an amount as whole dollars, e.g. $1,234."""
    return f"concat('$', {format_count(amount)})"


def format_percent(percent: str) -> str:
    """Format a decimal with scale 2 as a percentage, e.g. 12.30%."""
    return f"concat(string({percent}), '%')"
