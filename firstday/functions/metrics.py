"""SQL expressions for forecast error metrics."""


def percentage_error(actual: str, forecast: str) -> str:
    """Compute the absolute percentage error; null if the actual value is zero or either input is null."""
    return f"(100 * abs(try_divide({actual} - {forecast}, {actual})))"


def mape(actual: str, forecast: str) -> str:
    """Compute the mean absolute percentage error over the rows where it is defined."""
    return f"avg({percentage_error(actual, forecast)})"


def error_summary(
    actual: str = "target", forecast: str = "prediction"
) -> dict[str, str]:
    """Build aggregates for MAPE and the scored and undefined row counts, so no rows are silently excluded."""
    error = percentage_error(actual, forecast)
    return {
        "n_scored": f"count({error})",
        "n_undefined": f"count_if({error} IS NULL)",
        "mape": mape(actual, forecast),
    }
