"""Read and write column-oriented JSON, ``{column: {row label: value}}``, which preserves row labels.

Documents are not splittable, so a large table is stored as a folder of documents with a bounded row count each.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    from_json,
    get,
    inline,
    inline_outer,
    input_file_name,
    json_object_keys,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    posexplode,
    schema_of_variant_agg,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

from tallyglass.functions.columns import as_column, let, evaluate_once, quoted
from tallyglass.operators.joins import collect_levels
from tallyglass.operators.nulls import nan_as_null
from tallyglass.operators.positions import with_position
from tallyglass.operators.reshaping import deduplicate_names
from tallyglass.session import create_local_dataframe
from tallyglass.sources import filesystem
from tallyglass.sources.versions import current, new_version
from tallyglass.workspace import checkpoint

ROWS_PER_DOCUMENT = 1_000

# Strict JSON grammar for this document layout. Spark's parser alone would accept trailing text,
# quoted numbers and null columns.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"


def _build_object_pattern(value_pattern: str) -> str:
    member_pattern = f"{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{value_pattern}){_WHITESPACE_PATTERN}"
    return rf"\{{{_WHITESPACE_PATTERN}(?:{member_pattern}(?:,{_WHITESPACE_PATTERN}{member_pattern})*+)?\}}"


_NUMERIC_DOCUMENT_PATTERN = rf"\A{_WHITESPACE_PATTERN}{_build_object_pattern(_build_object_pattern(_NUMBER_PATTERN + '|null'))}{_WHITESPACE_PATTERN}\z"


def _read_documents(source: DataFrame | str) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    spark = SparkSession.active()
    files = spark.read.format("binaryFile").load(folder := current(spark, source))
    contents = files.select(
        input_file_name().alias("file_id"),
        col("content").cast("string").alias("document"),
    )
    # The scan skips zero-byte files, which must also be reported as invalid. Compare file counts to detect them.
    if files.count() == len(files._jdf.inputFiles()):
        return contents
    empty_files = create_local_dataframe(
        spark,
        [{"file_id": path} for path in filesystem.list_empty_files(spark, folder)],
        "file_id string",
    )
    return contents.unionByName(empty_files, allowMissingColumns=True)


def _members(json_map: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping the last value for each duplicate key."""
    keys = map_keys(json_map)
    values = map_values(json_map)
    indexed_keys = transform(
        keys, lambda key, index: struct(key.alias("name"), index.alias("place"))
    )

    def keep_last_per_key(sorted_keys: Column) -> Column:
        unique_keys = F.filter(
            sorted_keys,
            lambda entry, index: ~entry["name"].eqNullSafe(
                get(sorted_keys, index + 1)["name"]
            ),
        )
        return transform(
            unique_keys,
            lambda entry: struct(
                entry["name"].alias("key"), values[entry["place"]].alias("value")
            ),
        )

    has_duplicates = array_size(array_distinct(keys)) < array_size(keys)
    return when(
        has_duplicates, let(sort_array(indexed_keys), keep_last_per_key)
    ).otherwise(map_entries(json_map))


def read_column_json(source: DataFrame | str) -> DataFrame:
    """Read numeric documents with varying columns and labels into a long-format DataFrame.

    ``source`` is a folder or a DataFrame of ``file_id`` and ``document``. A valid document yields one row per
    combination of its columns and row labels, with a null ``cell_value`` where the value is missing.
    Duplicate keys keep their last value. An invalid document yields a single row with ``is_valid`` set to false.
    """
    documents = _read_documents(source)
    is_valid = coalesce(col("document").rlike(_NUMERIC_DOCUMENT_PATTERN), lit(False))
    parsed = when(
        col("is_valid"), from_json("document", "map<string, map<string, double>>")
    )
    all_labels = array_distinct(
        flatten(transform("columns", lambda column: map_keys(column["value"])))
    )
    missing_entries = expr(
        "transform(array_except(labels, map_keys(cells)), key -> struct(key, double(NULL) AS value))"
    )
    return (
        documents.withColumn("is_valid", is_valid)
        .select("file_id", "is_valid", parsed.alias("columns"))
        .withColumn("columns", _members(col("columns")))
        .withColumn("labels", all_labels)
        .select(
            "file_id",
            "is_valid",
            "labels",
            inline_outer("columns").alias("column_name", "cells"),
        )
        .select(
            "*",
            inline_outer(concat(_members(col("cells")), missing_entries)).alias(
                "row_label", "cell_value"
            ),
        )
        .filter("row_label IS NOT NULL OR NOT is_valid")
        .select("file_id", "column_name", "row_label", "cell_value", "is_valid")
    )


class LoadedJson(NamedTuple):
    """A typed table and the ``file_id`` of each rejected document."""

    table: DataFrame
    rejected: DataFrame


def load_column_json(source: DataFrame | str) -> LoadedJson:
    """Load documents with schema inference, producing one row per ``file_id`` and ``row_label``.

    An initial full scan infers each column as boolean, bigint, double, string or an array of those.
    Columns without values become double, and those with mixed types or objects become string. Missing cells are null.
    Column naming follows ``load_csv``. A document is rejected unless it is a single JSON object of objects
    with no duplicate keys. Cell values are not shuffled.
    """
    # Spark's parser stops after the first value. Wrap the document in an array so trailing text fails to parse.
    wrapped_json = try_parse_json(concat(lit("["), "document", lit("]")))
    values = try_variant_get(
        wrapped_json, "$", "array<map<string, map<string, variant>>>"
    )
    parsed = (
        _read_documents(source)
        .withColumn("values", evaluate_once(values))
        .withColumn("columns", get("values", 0))
    )
    is_valid = expr(
        "ifnull(array_size(values) = 1 AND forall(map_values(columns), each -> each IS NOT NULL), false)"
    )
    documents = parsed.filter(is_valid)

    exploded_columns = documents.select(
        "columns", posexplode(json_object_keys("document")).alias("place", "name")
    )
    cells = exploded_columns.selectExpr(
        "place", "name", "explode_outer(map_values(columns[name])) AS cell"
    )
    column_types = cells.groupBy("name").agg(
        F.min("place").alias("place"), schema_of_variant_agg("cell").alias("kind")
    )
    inferred_fields = sorted(
        collect_levels(column_types.select("place", "name", "kind"), "column names")
    )

    labels_expr = "array_sort(array_distinct(flatten(transform(map_values(columns), each -> map_keys(each)))))"
    labelled = documents.select(
        "file_id", "columns", evaluate_once(expr(labels_expr)).alias("labels")
    )
    aligned_values = [
        _align_cells_to_labels(name, _resolve_column_type(variant_type))
        for _, name, variant_type in inferred_fields
    ]
    output_names = deduplicate_names(
        ["file_id", "row_label", *[name for _, name, _ in inferred_fields]]
    )
    rows = labelled.select(
        "file_id", inline(arrays_zip("labels", *aligned_values))
    ).toDF(*output_names)
    columns = [
        as_column(name).alias(name, metadata={"header": field["name"]})
        for name, field in zip(output_names[2:], inferred_fields)
    ]
    return LoadedJson(
        rows.select(*output_names[:2], *columns),
        parsed.filter(~is_valid).select("file_id"),
    )


def _resolve_column_type(variant_type: str) -> str:
    data_type = re.sub(r"DECIMAL\(.*?\)|VOID", "DOUBLE", variant_type)
    return "STRING" if "VARIANT" in data_type or "OBJECT" in data_type else data_type


def _align_cells_to_labels(column_name: str, data_type: str) -> Column:
    """Return one column's values aligned to the document's sorted ``labels``, with nulls for missing cells."""

    def fill_missing_cells(cells: Column) -> Column:
        missing_labels = array_except("labels", map_keys(cells))
        null_entries = transform(
            missing_labels,
            lambda label: struct(
                label.alias("key"), lit(None).cast(data_type).alias("value")
            ),
        )
        return coalesce(
            sort_array(concat(map_entries(cells), null_entries))["value"], array()
        )

    return let(
        try_element_at("columns", lit(column_name)).cast(f"map<string, {data_type}>"),
        fill_missing_cells,
    )


def write_column_json(
    df: DataFrame,
    folder: str,
    label_col: str,
    rows_per_document: int = ROWS_PER_DOCUMENT,
) -> DataFrame:
    """Write one JSON file per shard of consecutive rows, ordered by the unique column ``label_col``.

    Missing values are written as null. Returns one row per shard with ``shard_no``, ``n_rows``,
    ``first_label``, ``last_label`` and ``document``.
    """
    value_cols = [name for name in df.columns if name != label_col]
    rows = nan_as_null(df).select(
        struct(*map(as_column, [label_col, *value_cols])).alias("row")
    )
    numbered = with_position(rows, [col("row")[label_col]], "place")
    labels = col("rows")[label_col]
    columns = [
        map_from_arrays(labels.cast("array<string>"), col("rows")[name]).alias(name)
        for name in value_cols
    ]
    shards = checkpoint(
        numbered.groupBy(expr(f"place div {rows_per_document} AS shard_no"))
        .agg(sort_array(collect_list("row")).alias("rows"))
        .select(
            "shard_no",
            array_size("rows").cast("long").alias("n_rows"),
            array_min(labels).alias("first_label"),
            array_max(labels).alias("last_label"),
            struct(*columns).alias("document"),
        )
    )
    with new_version(df.sparkSession, folder) as path:
        shards.select("document.*").write.option("maxRecordsPerFile", 1).json(path)
    return shards.withColumn("document", to_json("document"))


def read_column_json_table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the output of ``write_column_json`` into a DataFrame. The first column of ``schema`` is the row label.

    All columns in a document must list the same labels in the same order, so no shuffle is needed.
    A document with mismatched labels raises an error.
    """
    label_field, *value_fields = DataType.fromDDL(schema)
    document_schema = StructType(
        [
            StructField(field.name, MapType(StringType(), field.dataType))
            for field in value_fields
        ]
    )
    documents = (
        spark.read.schema(document_schema)
        .option("mode", "FAILFAST")
        .json(current(spark, folder))
    )
    key_exprs = [f"map_keys({quoted(name)})" for name in document_schema.names]
    is_aligned = " AND ".join(
        f"{key_expr} <=> {key_exprs[0]}" for key_expr in key_exprs
    )
    labels = expr(
        f"if({is_aligned}, {key_exprs[0]}, raise_error('The columns of a document differ in their labels.'))"
    )
    values = [map_values(as_column(name)).alias(name) for name in document_schema.names]
    rows = documents.select(inline(arrays_zip(labels.alias(label_field.name), *values)))
    return rows.withColumn(
        label_field.name, as_column(label_field.name).cast(label_field.dataType)
    )
