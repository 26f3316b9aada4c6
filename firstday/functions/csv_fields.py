"""SQL expressions for splitting CSV lines and strictly parsing their fields.

Spark's CSV reader applies one header to all files and coerces or drops malformed values without reporting
their location. These expressions support per-file headers and make every parse failure traceable.
"""

from firstday.functions.expressions import text
from firstday.functions.scalars import is_finite

# Tokens that represent a missing value in input files.
NULL_TOKENS = ("", "NA", "NaN", "nan", "null", "inf", "-inf")

_INTEGER_PATTERN = r"[+-]?[0-9]++(?:\.0)?"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FIELD_PATTERN = r'( *+"(?:[^"]++|"")*+" *+|[^,]*+),'


def _matches(value: str, pattern: str) -> str:
    return f"({value} RLIKE {text(f'^{pattern}' + r'\z')})"


def split_fields(line: str) -> str:
    """Split a CSV line into unquoted fields. Lines without quotes skip the regex extraction."""
    unescaped = (
        """replace(substr(trim(field), 2, length(trim(field)) - 2), '""', '"')"""
    )
    unquoted = f"""IF(trim(field) LIKE '"%"', {unescaped}, field)"""
    quote_aware_split = f"transform(regexp_extract_all({line} || ',', {text(_FIELD_PATTERN)}), field -> {unquoted})"
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ',', -1))"""


def normalize_field(field: str) -> str:
    """Trim a field and convert missing-value tokens to null."""
    return f"IF(trim({field}) IN ({', '.join(map(text, NULL_TOKENS))}), NULL, trim({field}))"


def is_safe_to_cast(line: str) -> str:
    """Check that a line is short and simple enough that a cast cannot accept an invalid value from it."""
    return f"(length({line}) < 300 AND {_matches(line, r'[-.0-9]*+(?:,(?:NaN|[-.0-9]*+))*+')})"


def parse_value(value: str, data_type: str, safe_to_cast: str = "false") -> str:
    """Parse a value as a date, a finite double or an integer (optionally ending in `.0`); null if invalid."""
    if data_type == "date":
        return f"IF({_matches(value, _DATE_PATTERN)}, try_cast({value} AS DATE), NULL)"
    if data_type == "double":
        number = f"try_cast({value} AS DOUBLE)"
        return f"IF({safe_to_cast} OR ({_matches(value, _DECIMAL_PATTERN)} AND {is_finite(number)}), {number}, NULL)"
    return (
        f"try_cast(CASE WHEN {safe_to_cast} AND NOT contains({value}, '.') THEN {value} "
        f"WHEN {_matches(value, _INTEGER_PATTERN)} THEN substring_index({value}, '.', 1) END AS {data_type})"
    )


def infer_type(value: str) -> str:
    """Infer a value's type by trying 'bigint', 'double', 'date' and 'string' in order; null for null input."""
    return (
        f"CASE WHEN {value} IS NULL THEN NULL "
        f"WHEN NOT contains({value}, '.') AND {parse_value(value, 'bigint')} IS NOT NULL THEN 'bigint' "
        f"WHEN {parse_value(value, 'double')} IS NOT NULL THEN 'double' "
        f"WHEN {parse_value(value, 'date')} IS NOT NULL THEN 'date' ELSE 'string' END"
    )
