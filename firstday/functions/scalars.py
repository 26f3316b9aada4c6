"""Scalar SQL expressions. Undefined results are null, never NaN or an error."""


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return f"(abs({value}) < double('inf'))"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def to_log_scale(value: str) -> str:
    """Compute ln(1 + x); null for x <= -1."""
    return f"log1p({value})"


def from_log_scale(value: str) -> str:
    """Compute exp(x) - 1, the inverse of `to_log_scale`, without losing precision near zero."""
    return f"expm1({value})"


def ratio(numerator: str, denominator: str) -> str:
    """Divide two values; null if the denominator is zero."""
    return f"try_divide({numerator}, {denominator})"


def indicator(value: str, category: object) -> str:
    """Encode a value as 1 if it equals the category and 0 otherwise, including for null."""
    return f"CAST({value} <=> {category} AS INT)"


def double(number: float) -> str:
    """Format a number as a SQL double literal that round-trips exactly."""
    return f"double('{float(number)!r}')"


def normal_density(value: str, mean: str, stddev: str) -> str:
    """Evaluate the normal probability density function at `value`."""
    return f"(exp(-0.5D * pow(({value} - {mean}) / {stddev}, 2)) / ({stddev} * sqrt(2 * pi())))"
