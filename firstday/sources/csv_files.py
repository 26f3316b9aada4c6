"""Read and parse CSV files of readings, each with a header row, from an uploads table or a folder.

Both sources produce one row per line, with `upload_id`, `line_no`, `raw_line` and the file's `layout`.
Lines are distributed across tasks before parsing, so large files are parsed in parallel.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from firstday.functions.csv_fields import (
    normalize_field,
    is_safe_to_cast,
    infer_type,
    parse_value,
    split_fields,
)
from firstday.functions.expressions import (
    aliased_columns,
    text,
    with_expressions,
    with_wide_projection,
    with_pushdown_barrier,
)
from firstday.operators.combine import union_all
from firstday.operators.folds import with_row_numbers
from firstday.schema import CSV_NAMES, DAY, READING_COLUMNS, READING_TYPES
from firstday.sources.tables import SchemaError
from firstday.sources.workspace import (
    broadcast_if_small,
    materialize,
    materialize_as_parquet,
)

# Uploads are distributed across tasks in chunks of this many lines.
RUN_LINES = 2_000

# Line number offset between consecutive parts of a multi-part file.
LINES_PER_PART = 10**12

HEADER_NAMES = tuple(CSV_NAMES.get(name, name) for name in READING_COLUMNS)

_NAME_ARRAY = f"array({', '.join(map(text, HEADER_NAMES))})"
_BYTE_ORDER_MARK = "\ufeff"


def _header_expr(line: str) -> str:
    return f"transform({split_fields(line)}, name -> trim(name))"


def _layout_expr(header: str) -> str:
    """Build a SQL struct of the field count and each reading column's zero-based position (-1 if missing)."""
    positions = f"transform({_NAME_ARRAY}, name -> CAST(array_position({header}, name) - 1 AS INT))"
    return f"struct(size({header}) AS n_fields, {positions} AS places)"


def _with_header(uploads: DataFrame) -> DataFrame:
    """Parse each upload's first non-empty line as its header, dropping uploads that have none."""
    content = f"IF(startswith(content, {text(_BYTE_ORDER_MARK)}), substr(content, 2), content)"
    split_df = uploads.selectExpr(
        "upload_id", rf"split({content}, '\r?\n', -1) AS lines"
    )
    indexed_df = with_pushdown_barrier(
        split_df,
        "header_no",
        "CAST(array_position(transform(lines, l -> l != ''), true) AS INT)",
    )
    return with_expressions(
        indexed_df.filter("header_no > 0"),
        {"header": _header_expr("get(lines, header_no - 1)")},
    )


def explode_upload_lines(uploads: DataFrame) -> DataFrame:
    """Explode each upload's `content`, which holds an entire file, into one row per data line."""
    chunk_starts = f"sequence(header_no + 1, size(lines) + 1, {RUN_LINES})"
    chunks = _with_header(uploads).selectExpr(
        "upload_id",
        f"{_layout_expr('header')} AS layout",
        f"inline(transform({chunk_starts}, n -> struct(n AS first_no, slice(lines, n, {RUN_LINES}) AS run)))",
    )
    spark = uploads.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, uploads.rdd.getNumPartitions()
    )
    repartitioned_df = chunks.repartition(n_partitions, "upload_id", "first_no")
    lines = repartitioned_df.selectExpr("*", "posexplode(run) AS (place, raw_line)")
    return lines.filter("raw_line != ''").selectExpr(
        "upload_id", "CAST(first_no + place AS BIGINT) AS line_no", "raw_line", "layout"
    )


def read_csv_lines(
    spark: SparkSession, path: str, *, all_columns: bool = False
) -> DataFrame:
    """Read the data lines of a CSV file, or a folder of CSV files, using input splits.

    `upload_id` is the file's zero-based index in `file_name` order. With `all_columns`, every
    header must contain all 29 columns.
    """
    return extract_data_lines(
        materialize_text_lines(read_text_splits(spark.read, path)),
        must_be_complete=path if all_columns else None,
    )


def read_text_splits(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read text files as one `raw_line` per row, with its `file_name` and input split offset `split_start`."""
    return reader.text(str(path), lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS raw_line",
    )


def materialize_text_lines(text_lines: DataFrame) -> DataFrame:
    """Add a monotonically increasing `serial` and materialize, since splits and IDs can differ between scans."""
    return materialize_as_parquet(
        with_expressions(text_lines, {"serial": "monotonically_increasing_id()"})
    )


def extract_data_lines(
    lines: DataFrame, must_be_complete: str | None = None
) -> DataFrame:
    """Extract the data lines from materialized text, dropping headers and empty lines.

    If `must_be_complete` is set to a source name, raise SchemaError for that source when a header lacks a column.
    """
    splits = materialize(_build_split_metadata(lines))
    if must_be_complete:
        missing_flags = splits.selectExpr(
            *(f"bool_or(layout.places[{i}] < 0)" for i in range(len(HEADER_NAMES)))
        ).first()
        if errors := [
            f"{name} is missing"
            for name, is_missing in zip(HEADER_NAMES, missing_flags)
            if is_missing
        ]:
            raise SchemaError(must_be_complete, errors)
    joined_df = lines.join(broadcast_if_small(splits), ["file_name", "split_start"])
    return joined_df.filter(
        "raw_line != '' AND NOT serial <=> header_serial"
    ).selectExpr(
        "upload_id",
        "serial + serial_to_line AS line_no",
        "raw_line",
        "layout",
        "file_name",
    )


def _build_split_metadata(lines: DataFrame) -> DataFrame:
    """Return each split's file ID, layout, serial-to-line offset and, if it contains the header, header serial."""
    aggregations = {
        "first_serial": "min(serial)",
        "n": "count(*)",
        "opening": "min_by(raw_line, serial) FILTER (WHERE raw_line != '')",
        "opening_serial": "min(serial) FILTER (WHERE raw_line != '')",
    }
    splits = materialize(
        lines.groupBy("file_name", "split_start").agg(*aliased_columns(aggregations))
    )
    files = with_row_numbers(
        splits.select("file_name").distinct(), ["file_name"], splits.count()
    )
    file_window = "PARTITION BY file_name ORDER BY split_start"
    split_metadata = splits.join(files, "file_name").selectExpr(
        "file_name",
        "split_start",
        "row_no AS upload_id",
        f"sum(n) OVER ({file_window}) - n - first_serial + 1 AS serial_to_line",
        f"first(opening, true) OVER ({file_window}) AS header_line",
        f"IF(count(opening) OVER ({file_window}) = 1, opening_serial, NULL) AS header_serial",
    )
    return with_expressions(
        split_metadata, {"layout": _layout_expr(_header_expr("header_line"))}
    ).drop("header_line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into the 29 typed columns. Only rejected lines keep `raw_line` and get a `reason`.

    The reason is 'field_count', or 'bad_value' with the leftmost unparseable field in `bad_column`.
    """
    fields = with_expressions(
        lines,
        {"fields": split_fields("raw_line"), "is_plain": is_safe_to_cast("raw_line")},
    )
    field_exprs = {
        f"_{name}": normalize_field(f"get(fields, layout.places[{i}])")
        for i, name in enumerate(READING_COLUMNS)
    }
    value_exprs = {
        name: parse_value(f"_{name}", dtype, "is_plain")
        for name, dtype in READING_TYPES.items()
    }
    error_positions = [
        f"IF({name} IS NULL AND _{name} IS NOT NULL, layout.places[{i}], NULL)"
        for i, name in enumerate(READING_COLUMNS)
    ]
    field_count_matches = "size(fields) = layout.n_fields"
    typed_df = with_wide_projection(
        with_wide_projection(fields, field_exprs), value_exprs
    )
    bad_column_index = f"CAST(array_position(layout.places, least({', '.join(error_positions)})) - 1 AS INT)"
    validated_df = with_expressions(
        typed_df,
        {
            "bad_column": f"IF({field_count_matches}, get({_NAME_ARRAY}, {bad_column_index}), NULL)"
        },
    )
    reason = f"CASE WHEN NOT {field_count_matches} THEN 'field_count' WHEN bad_column IS NOT NULL THEN 'bad_value' END"
    parsed_lines = with_pushdown_barrier(validated_df, "reason", reason).drop(
        "fields", "is_plain", "layout", *field_exprs
    )
    return with_expressions(
        parsed_lines, {"raw_line": "IF(reason IS NULL, NULL, raw_line)"}
    )


def get_accepted_rows(parsed_lines: DataFrame) -> DataFrame:
    """Return the readings from lines that passed validation."""
    return parsed_lines.filter("reason IS NULL").select("upload_id", *READING_COLUMNS)


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their source location, rejection reason and raw text."""
    source_columns = [
        name for name in ("upload_id", "file_name") if name in parsed_lines.columns
    ]
    return parsed_lines.filter("reason IS NOT NULL").select(
        *source_columns, "line_no", "reason", "bad_column", "raw_line"
    )


def read_csv_readings(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the readings and rejected lines of a training or test file.

    For multi-part files, the readings' `line_no` increases across parts.
    """
    parsed_lines = materialize_as_parquet(
        parse_lines(read_csv_lines(spark, path, all_columns=True))
    )
    line_no = f"upload_id * {LINES_PER_PART} + line_no AS line_no"
    return parsed_lines.filter("reason IS NULL").selectExpr(
        line_no, *READING_COLUMNS
    ), get_rejected_lines(parsed_lines)


def infer_types(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each upload, ignoring lines with the wrong field count."""
    fields = with_pushdown_barrier(
        explode_upload_lines(uploads), "fields", split_fields("raw_line")
    )
    well_formed_lines = fields.filter("size(fields) = layout.n_fields")
    cells = well_formed_lines.selectExpr(
        "upload_id", "posexplode(fields) AS (place, field)"
    )
    values = with_expressions(cells, {"value": normalize_field("field")})
    value_types = with_expressions(values, {"kind": infer_type("value")})
    type_counts = value_types.groupBy("upload_id", "place", "kind").count()
    header_fields = _with_header(uploads).selectExpr(
        "upload_id", "posexplode(header) AS (place, name)", "0L AS count"
    )
    inferred_type = (
        "CASE WHEN count(kind) = 0 THEN 'empty' "
        f"WHEN every(kind = 'date') AND max(name) = {text(CSV_NAMES[DAY])} THEN 'date' "
        "WHEN every(kind = 'bigint') THEN 'bigint' "
        "WHEN every(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END"
    )
    aggregations = {
        "column_name": "max(name)",
        "inferred_type": inferred_type,
        "n_values": "sum(IF(kind IS NULL, 0, count))",
        "n_missing": "sum(IF(kind IS NULL, count, 0))",
    }
    return (
        union_all([type_counts, header_fields])
        .groupBy("upload_id", *aliased_columns({"field_no": "place + 1"}))
        .agg(*aliased_columns(aggregations))
    )
