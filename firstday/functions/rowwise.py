"""Row-wise statistics across columns. Nulls are ignored; all-null input gives null (or a count of zero)."""

from collections.abc import Sequence


def row_count(values: Sequence[str]) -> str:
    """Count the non-null values."""
    return (
        "(" + " + ".join(f"CAST({value} IS NOT NULL AS INT)" for value in values) + ")"
    )


def row_max(values: Sequence[str]) -> str:
    """Compute the row-wise maximum."""
    return f"greatest({', '.join(values)})" if len(values) > 1 else values[0]


def row_min(values: Sequence[str]) -> str:
    """Compute the row-wise minimum."""
    return f"least({', '.join(values)})" if len(values) > 1 else values[0]


def row_sorted(values: Sequence[str]) -> str:
    """Sort the values into an array, replacing nulls with infinity so they sort last."""
    filled = (f"coalesce({value}, double('inf'))" for value in values)
    return f"sort_array(array({', '.join(filled)}))"


def row_median(sorted_array: str, count: str) -> str:
    """Compute the median of a `row_sorted` array, averaging the two middle values if the count is even."""
    return f"((get({sorted_array}, shiftright({count} - 1, 1)) + get({sorted_array}, shiftright({count}, 1))) * 0.5D)"


def row_mean(values: Sequence[str], count: str, minimum: str) -> str:
    """Compute the mean from offsets to the minimum, so the result is exact when all values are equal."""
    offset_sum = " + ".join(f"coalesce({value} - {minimum}, 0D)" for value in values)
    return f"({minimum} + try_divide({offset_sum}, {count}))"


def row_variance(values: Sequence[str], count: str, mean: str) -> str:
    """Compute the sample variance; null for fewer than two values."""
    sum_of_squares = " + ".join(
        f"coalesce(({value} - {mean}) * ({value} - {mean}), 0D)" for value in values
    )
    return f"IF({count} > 1, ({sum_of_squares}) / ({count} - 1), NULL)"
