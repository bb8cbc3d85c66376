"""Readers for messy delimited text that account for every input line.

Each takes a folder or a DataFrame of lines (see ``sources.lines``) and keeps ``file_id`` and ``line_no``, so
rejected rows can be traced to their source. Except in ``load_csv``, each line is one record, so an unbalanced quote
corrupts only that line. For multiline quoted fields, pass in the DataFrame produced by ``sources.records``.
"""

import logging
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tallyglass.functions.columns import all_of, as_column, array_literal
from tallyglass.functions.fields import DECIMAL_PATTERN, csv_fields, parse_field
from tallyglass.functions.missing import replace_sentinels
from tallyglass.operators.joins import (
    estimate_broadcast_bytes,
    collect_levels,
    join_lookup,
    join_sized_lookup,
)
from tallyglass.operators.positions import with_position
from tallyglass.operators.reshaping import deduplicate_names
from tallyglass.sources import inference
from tallyglass.sources.lines import Lines, as_lines, strip_byte_order_mark
from tallyglass.sources.records import read_records_and_headers
from tallyglass.workspace import materialize, materialize_with_metrics

DEFAULT_MISSING = ("", "NA")
_CELL_KINDS = ("missing", "integer", "decimal", "text")

log = logging.getLogger(__name__)


def _with_fields(lines: DataFrame, fields: Column) -> DataFrame:
    return lines.filter(col("line_text") != "").withColumn("_fields", fields)


def _get_fields_by_position(schema: StructType) -> list[Column]:
    return [get("_fields", index) for index in range(len(schema))]


def _parse_and_validate_fields(
    lines: DataFrame,
    schema: StructType,
    raw_values: Sequence[Column],
    is_well_formed: Column,
    keep_partial: bool = False,
) -> DataFrame:
    """Parse ``raw_values`` into the schema's columns and add an ``is_valid`` flag.

    A line is valid if it is well formed and every non-null field parses as its type. All values of an
    invalid line are null, unless ``keep_partial`` is set to retain those that parsed.
    """
    temp_cols = [f"_value_{index}" for index in range(len(schema))]
    extracted = lines.withColumns(
        {
            f"{temp_col}_text": raw_value
            for temp_col, raw_value in zip(temp_cols, raw_values)
        }
    )
    parsed = extracted.withColumns(
        {
            temp_col: parse_field(f"{temp_col}_text", field.dataType)
            for temp_col, field in zip(temp_cols, schema)
        }
    )
    all_fields_parsed = all_of(
        expr(f"{temp_col}_text IS NULL OR {temp_col} IS NOT NULL")
        for temp_col in temp_cols
    )
    validated = parsed.withColumn(
        "is_valid", coalesce(is_well_formed & all_fields_parsed, lit(False))
    )
    values = [
        expr(temp_col if keep_partial else f"if(is_valid, {temp_col}, NULL)")
        for temp_col in temp_cols
    ]
    return validated.select(
        *lines.columns,
        *[value.alias(name) for value, name in zip(values, schema.names)],
        "is_valid",
    )


def read_csv_with_header(
    source: Lines,
    schema: str,
    missing: Sequence[str] = DEFAULT_MISSING,
    missing_by_column: Mapping[str, Sequence[str]] | None = None,
    separator: str = ",",
) -> DataFrame:
    """Read CSV with a header line using an explicit ``schema``, whose columns must be in file order.

    ``missing`` lists the strings to read as null. ``missing_by_column`` overrides it per column, e.g. where ``NA``
    is a real code. Lines that don't match the schema are kept in ``bad_line``, with ``is_valid`` set to false.
    """
    parsed_schema = DataType.fromDDL(schema)
    overrides = missing_by_column or {}
    lines = _with_fields(
        as_lines(source).filter("line_no != 0"), csv_fields("line_text", separator)
    )
    null_markers = [overrides.get(name, missing) for name in parsed_schema.names]
    raw_values = list(
        map(replace_sentinels, _get_fields_by_position(parsed_schema), null_markers)
    )
    rows = _parse_and_validate_fields(
        lines, parsed_schema, raw_values, array_size("_fields") == len(parsed_schema)
    )
    return rows.withColumn("bad_line", expr("if(is_valid, NULL, line_text)")).drop(
        "line_text", "_fields"
    )


def read_headerless_csv(
    source: Lines, schema: str | None = None, separator: str = ","
) -> DataFrame:
    """Read headerless CSV using the names and types in ``schema``; ``row_no`` numbers the rows within each file.

    Without a schema, columns are strings named by position: ``c0``, ``c1`` and so on. Short lines are padded
    with nulls. Lines with extra fields or unparseable values have ``is_valid`` set to false.
    """
    lines = strip_byte_order_mark(as_lines(source)).filter(col("line_text") != "")
    fields = csv_fields("line_text", separator)
    if schema is None:
        num_columns = lines.agg(F.max(array_size(fields))).first()[0] or 0
        parsed_schema = StructType(
            [StructField(f"c{index}", StringType()) for index in range(num_columns)]
        )
    else:
        parsed_schema = DataType.fromDDL(schema)
    numbered = with_position(lines, ["line_no"], "row_no", by=["file_id"]).withColumn(
        "_fields", fields
    )
    raw_values = [
        replace_sentinels(raw_value, [""])
        for raw_value in _get_fields_by_position(parsed_schema)
    ]
    return _parse_and_validate_fields(
        numbered, parsed_schema, raw_values, array_size("_fields") <= len(parsed_schema)
    ).drop("line_text", "_fields")


def read_pattern_delimited(
    source: Lines, schema: str, separator_pattern: str
) -> DataFrame:
    """Read headerless lines whose fields are delimited by a regular expression.

    ``field_count`` is the number of fields in a line, including empty ones. Missing, empty or unparseable
    fields are null, and fields beyond the schema are ignored.
    """
    parsed_schema = DataType.fromDDL(schema)
    lines = _with_fields(as_lines(source), split("line_text", separator_pattern))
    raw_values = [
        replace_sentinels(raw_value, [""])
        for raw_value in _get_fields_by_position(parsed_schema)
    ]
    rows = _parse_and_validate_fields(
        lines, parsed_schema, raw_values, lit(True), keep_partial=True
    )
    field_count = array_size("_fields").alias("field_count")
    return rows.select(
        "file_id", "line_no", field_count, *map(as_column, parsed_schema.names)
    )


def read_whitespace_table(
    source: Lines, schema: str, missing: Sequence[str] = DEFAULT_MISSING
) -> DataFrame:
    """Read a table delimited by spaces and tabs, skipping the header line and blank lines.

    A line with the wrong field count or an unparseable field has ``is_valid`` set to false but keeps its other values.
    """
    parsed_schema = DataType.fromDDL(schema)
    data_lines = as_lines(source).filter(
        (col("line_no") != 0) & col("line_text").rlike(r"[^ \t]")
    )
    lines = data_lines.withColumn(
        "_fields", regexp_extract_all("line_text", lit(r"[^ \t]+"), 0)
    )
    raw_values = [
        replace_sentinels(raw_value, missing)
        for raw_value in _get_fields_by_position(parsed_schema)
    ]
    rows = _parse_and_validate_fields(
        lines,
        parsed_schema,
        raw_values,
        array_size("_fields") == len(parsed_schema),
        keep_partial=True,
    )
    return rows.drop("line_text", "_fields")


def read_embedded_table(
    source: Lines,
    schema: str,
    skip_lines: Sequence[int] = (),
    separator: str = ",",
    rows_per_file: int | None = None,
) -> DataFrame:
    """Read an unquoted table embedded in other text, such as a log; ``row_no`` numbers the rows within each file.

    Empty lines and ``skip_lines`` (0-based physical line numbers) are skipped in each file, and the first
    remaining line is its header. Columns are matched by name, so their order may differ between files,
    and missing columns are null. ``rows_per_file`` limits the result to the first rows of each file.
    """
    parsed_schema = DataType.fromDDL(schema)
    separator_pattern = re.escape(separator)
    lines = as_lines(source).filter(
        ~col("line_no").isin(list(skip_lines)) & (col("line_text") != "")
    )
    header_names = split(min_by("line_text", "line_no"), separator_pattern)
    positions = [
        (array_position(header_names, name) - 1).cast("int")
        for name in parsed_schema.names
    ]
    headers = lines.groupBy("file_id").agg(
        array_size(header_names).alias("_width"),
        *[position.alias(f"_at_{index}") for index, position in enumerate(positions)],
    )
    data_lines = with_position(
        lines, ["line_no"], "row_no", by=["file_id"], start=-1
    ).filter("row_no >= 0")
    if rows_per_file is not None:
        data_lines = data_lines.filter(col("row_no") < rows_per_file)
    data_lines = join_lookup(data_lines, headers, ["file_id"], "inner").withColumn(
        "_fields", split("line_text", separator_pattern)
    )
    raw_values = [
        replace_sentinels(get("_fields", f"_at_{index}"), [""])
        for index in range(len(parsed_schema))
    ]
    rows = _parse_and_validate_fields(
        data_lines, parsed_schema, raw_values, array_size("_fields") == col("_width")
    )
    return rows.select(
        "file_id", "line_no", "row_no", *map(as_column, parsed_schema.names), "is_valid"
    )


def infer_csv_types(
    source: Lines, missing: Sequence[str] = DEFAULT_MISSING, separator: str = ","
) -> DataFrame:
    """Infer each named column's type from its values across all files, and count the values of each type.

    A single non-numeric value makes a column a string. Lines whose field count differs from their header's are
    ignored. Cells are pre-aggregated by file and position, so only the counts are joined to the headers.
    """
    lines = _with_fields(as_lines(source), csv_fields("line_text", separator))
    cells = lines.selectExpr(
        "file_id", "line_no", "array_size(_fields) AS width", "_fields"
    ).select(
        "file_id",
        "line_no",
        "width",
        posexplode_outer("_fields").alias("place", "cell"),
    )
    cell = col("cell")
    cell_kind = (
        when(cell.isin(*missing), "missing")
        .when(inference.has_safe_digits(cell), "integer")
        .when(cell.rlike(DECIMAL_PATTERN), "decimal")
        .otherwise("text")
    )
    counts = (
        cells.filter("line_no != 0")
        .groupBy("file_id", "width", "place", cell_kind.alias("kind"))
        .count()
    )
    headers = cells.filter("line_no = 0 AND place >= 0").select(
        "file_id", "width", "place", cell.alias("column_name")
    )
    count_exprs = [
        expr(f"sum(if(kind = '{kind}', count, 0)) AS n_{kind}") for kind in _CELL_KINDS
    ]
    return (
        headers.join(counts, ["file_id", "width", "place"], "left")
        .groupBy("column_name")
        .agg(expr("sum(if(kind != 'missing', count, 0)) AS n_present"), *count_exprs)
        .selectExpr(
            "*",
            "CASE WHEN n_text > 0 THEN 'string' WHEN n_decimal > 0 OR n_present = 0 THEN 'double' ELSE 'bigint' END"
            " AS inferred_type",
            "n_text = 0 AS is_numeric",
        )
    )


class LoadedCsv(NamedTuple):
    """A typed table and the malformed lines dropped while loading it."""

    table: DataFrame
    dropped: DataFrame


def load_csv(
    source: Lines,
    missing: Sequence[str] = DEFAULT_MISSING,
    missing_by_column: Mapping[str, Sequence[str]] | None = None,
    separator: str = ",",
) -> LoadedCsv:
    """Load arbitrary CSV files with headers, inferring the schema. Quoted fields may span lines.

    Columns are matched by each file's header, so files may differ in their columns and column order. Types are
    inferred from all values. Short records are padded with nulls. Records with extra fields or an unclosed quote
    are dropped, and their count is logged. If a header repeats a name, the first occurrence is used. Names that are
    ambiguous to Spark are numbered, and the ``header`` key in each column's metadata holds its original name.
    See ``read_csv_with_header`` for the null markers.
    """
    is_path = isinstance(source, str)
    records_and_headers = (
        read_records_and_headers(SparkSession.active(), source, separator)
        if is_path
        else _read_lines_and_headers(source)
    )
    return _load_with_inferred_schema(
        *records_and_headers,
        missing,
        missing_by_column,
        separator,
        inference.fits_bigint,
    )


def load_csv_lines(
    source: Lines,
    missing: Sequence[str] = DEFAULT_MISSING,
    missing_by_column: Mapping[str, Sequence[str]] | None = None,
    separator: str = ",",
) -> LoadedCsv:
    """Load hand-edited CSV like ``load_csv``, but with one record per line. Integers over 18 digits count as decimals."""
    return _load_with_inferred_schema(
        *_read_lines_and_headers(source),
        missing,
        missing_by_column,
        separator,
        inference.has_safe_digits,
    )


def _read_lines_and_headers(source: Lines) -> tuple[DataFrame, DataFrame]:
    lines = as_lines(source)
    return lines, lines.filter("line_no = 0")


def _load_with_inferred_schema(
    lines: DataFrame,
    header_lines: DataFrame,
    missing: Sequence[str],
    missing_by_column: Mapping[str, Sequence[str]] | None,
    separator: str,
    is_integer: inference.IntegerTest,
) -> LoadedCsv:
    lines, header_lines = (
        strip_byte_order_mark(df).filter("line_text != ''")
        for df in (lines, header_lines)
    )
    fields = csv_fields("line_text", separator)
    names, lines_with_positions = _with_column_positions(
        lines.filter("line_no != 0"),
        header_lines.select("file_id", fields.alias("names")),
    )
    records = lines_with_positions.withColumn("_fields", fields)
    is_well_formed = expr("ifnull(array_size(_fields) <= _width, false)")
    temp_cols = [f"_cell_{index}" for index in range(len(names))]
    cells = [expr(f"get(_fields, _places[{index}])") for index in range(len(names))]
    extracted = records.select(
        "file_id", "line_no", when(~is_well_formed, col("line_text")), *cells
    )
    materialized, metrics = materialize_with_metrics(
        extracted.toDF("file_id", "line_no", "line_text", *temp_cols),
        materialize,
        dropped=count("line_text"),
    )
    log.info(
        "Dropped %d records with surplus fields or an open quote", metrics["dropped"]
    )

    null_markers = {
        temp_col: (missing_by_column or {}).get(name, missing)
        for temp_col, name in zip(temp_cols, names)
    }
    untyped = inference.without_markers(
        materialized.filter("line_text IS NULL"), temp_cols, missing, null_markers
    )
    typed = inference.with_inferred_types(untyped, temp_cols, is_integer)
    output_names = deduplicate_names(["file_id", "line_no", *names])[2:]
    columns = [
        col(temp_col).alias(output_name, metadata={"header": name})
        for temp_col, output_name, name in zip(temp_cols, output_names, names)
    ]
    dropped = materialized.filter("line_text IS NOT NULL").select(
        "file_id", "line_no", "line_text"
    )
    return LoadedCsv(typed.select("file_id", "line_no", *columns), dropped)


def _with_column_positions(
    records: DataFrame, headers: DataFrame
) -> tuple[list[str], DataFrame]:
    """Return the column names across all files, and the records joined to their file's header layout.

    ``_width`` is the header's field count, and ``_places`` holds each column's index in it, or -1 if absent.
    Positions are resolved once per file, since a per-record lookup would be quadratic in the number of columns.
    """
    key_bytes = F.sum(estimate_broadcast_bytes(headers.select("file_id")))
    materialized, metrics = materialize_with_metrics(
        headers, files=count("*"), key_bytes=key_bytes
    )
    min_positions = collect_levels(
        materialized.select(posexplode("names")).groupBy("col").min("pos"),
        "column names",
    )
    names = [name for name, _ in sorted(min_positions, key=lambda row: row[::-1])]
    positions = transform(
        array_literal(names, "string"),
        lambda name: array_position("names", name).cast("int") - 1,
    )
    layouts = materialized.select(
        "file_id", array_size("names").alias("_width"), positions.alias("_places")
    )
    estimated_bytes = (metrics["key_bytes"] or 0) + metrics["files"] * 8 * (
        4 + len(names)
    )
    return names, join_sized_lookup(records, layouts, ["file_id"], estimated_bytes)
