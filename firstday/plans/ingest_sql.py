"""DuckDB SQL equivalents of the CSV ingestion jobs, using an intermediate CTE with one row per field."""

from firstday.schema import CSV_NAMES, READING_TYPES

_DECLARED_TYPES = ", ".join(
    f"('{CSV_NAMES.get(name, name)}', '{dtype}')"
    for name, dtype in READING_TYPES.items()
)

VALIDATED_LINES = rf"""
split_lines AS (
    SELECT upload_id, CAST(generate_subscripts(parts, 1) AS BIGINT) AS line_no, unnest(parts) AS raw_line
    FROM (SELECT *, regexp_split_to_array(regexp_replace(content, '^' || chr(65279), ''), '\r?\n') AS parts
          FROM csv_uploads)),
tokenised AS (
    SELECT *, [trim(CASE WHEN trim(f) LIKE '"%"' THEN replace(trim(f)[2:-2], '""', '"') ELSE f END)
               FOR f IN regexp_extract_all(raw_line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)] AS fields
    FROM split_lines WHERE raw_line != ''),
headers AS (
    SELECT upload_id, min(line_no) AS header_no, arg_min(fields, line_no) AS header FROM tokenised GROUP BY ALL),
data_lines AS (FROM tokenised JOIN headers USING (upload_id) WHERE line_no > header_no),
cells AS (
    SELECT * EXCLUDE (header), list_position(header, name) = field_no AS is_first,
        CASE WHEN field NOT IN ('', 'NA', 'NaN', 'nan', 'null', 'inf', '-inf') THEN field END AS v,
        CASE WHEN regexp_full_match(v, '\d{{4}}-\d\d-\d\d') AND v >= '0001' THEN try_cast(v AS DATE) END AS as_date,
        CASE WHEN regexp_full_match(v, '[+-]?\d+(\.0)?')
             THEN try_cast(split_part(v, '.', 1) AS BIGINT) END AS as_bigint,
        try_cast(as_bigint AS INT) AS as_int,
        CASE WHEN regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(v AS DOUBLE))
             THEN try_cast(v AS DOUBLE) END AS as_double
    FROM (SELECT upload_id, line_no, header, generate_subscripts(fields, 1) AS field_no,
              unnest(header) AS name, unnest(fields) AS field
          FROM data_lines WHERE len(fields) = len(header))),
failures AS (
    SELECT upload_id, line_no, arg_min(name, field_no) AS bad_column
    FROM cells JOIN (VALUES {_DECLARED_TYPES}) declared (name, kind) USING (name)
    WHERE is_first AND v IS NOT NULL AND CASE kind WHEN 'date' THEN as_date IS NULL WHEN 'int' THEN as_int IS NULL
        WHEN 'bigint' THEN as_bigint IS NULL ELSE as_double IS NULL END
    GROUP BY ALL),
checked AS (
    SELECT upload_id, line_no,
        CASE WHEN len(fields) != len(header) THEN 'field_count'
             WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason,
        bad_column, raw_line
    FROM data_lines LEFT JOIN failures USING (upload_id, line_no))
"""

_PIVOTED = ", ".join(
    f"max(as_{dtype}) FILTER (name = '{CSV_NAMES.get(name, name)}' AND is_first) AS {name}"
    for name, dtype in READING_TYPES.items()
)

CSV_INGEST = f"""
WITH {VALIDATED_LINES}
SELECT upload_id, {_PIVOTED} FROM cells ANTI JOIN failures USING (upload_id, line_no) GROUP BY upload_id, line_no
"""

CSV_QUARANTINE = (
    f"WITH {VALIDATED_LINES} SELECT * FROM checked WHERE reason IS NOT NULL"
)

CSV_SCHEMA_INFERENCE = f"""
WITH {VALIDATED_LINES},
named AS (SELECT upload_id, generate_subscripts(header, 1) AS field_no, unnest(header) AS column_name FROM headers)
SELECT upload_id, CAST(field_no AS INT) AS field_no, column_name,
    CASE WHEN count(v) = 0 THEN 'empty' WHEN column_name = 'Date' AND count(as_date) = count(v) THEN 'date'
         WHEN count(as_bigint) FILTER (v NOT LIKE '%.0') = count(v) THEN 'bigint'
         WHEN count(as_double) = count(v) THEN 'double' ELSE 'string' END AS inferred_type,
    count(v) AS n_values, count(line_no) - count(v) AS n_missing
FROM named LEFT JOIN cells USING (upload_id, field_no) GROUP BY upload_id, field_no, column_name
"""
