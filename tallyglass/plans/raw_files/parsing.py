"""Parse the raw lines of each file format into a typed DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyglass.plans.clinic.pulse import VISIT_SCHEMA
from tallyglass.sources import column_json, delimited
from tallyglass.sources.inference import typed_cells
from tallyglass.sources.tables import Table

RAW_LINES = Table(
    "raw_lines", "file_id bigint, line_no bigint, layout string, line_text string"
)

HEART_EXAM_SCHEMA = (
    "age bigint, sex string, cp string, trestbps bigint, chol bigint, fbs string, restecg bigint, thalach bigint, "
    "exang bigint, oldpeak double, slope bigint, ca bigint, thal bigint, state bigint"
)
# "NA" is a valid chest pain type (cp), not a null marker. "?" marks an unknown vessel count (ca).
HEART_EXAM_NULL_MARKERS = {"cp": [""], "ca": ["", "NA", "?"]}
CODE_SCHEMA = "c0 bigint, c1 bigint, c2 bigint"
SHELL_SIZE_SCHEMA = "presz double, postsz double, inc double, year int, lf int"
TALLY_SCHEMA = "white bigint, red bigint, blue bigint, green bigint, animal string"
# Line numbers of the banners and comments in a tally log.
TALLY_SKIP_LINES = (0, 1, 3, 6)


def _read_raw_lines(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    return RAW_LINES.read(spark, data_dir).filter(col("layout") == layout)


def read_headed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse heart exams from CSV with a header, keeping and flagging malformed lines."""
    return delimited.read_csv_with_header(
        _read_raw_lines(spark, data_dir, "clinic"), HEART_EXAM_SCHEMA
    )


def load_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load heart exams with schema inference, returning one row per cell with its column's inferred type."""
    df = delimited.load_csv_lines(
        _read_raw_lines(spark, data_dir, "clinic"),
        missing_by_column=HEART_EXAM_NULL_MARKERS,
    ).table
    return df.select("file_id", "line_no", typed_cells(df))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each heart exam column from all of its values."""
    return delimited.infer_csv_types(_read_raw_lines(spark, data_dir, "clinic"))


def read_headerless_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse clinic visits from headerless CSV, handling byte-order marks and empty records."""
    return delimited.read_headerless_csv(
        _read_raw_lines(spark, data_dir, "pulse"), VISIT_SCHEMA
    )


def read_pattern_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse three integers per line, delimited by one or more non-digit characters."""
    return delimited.read_pattern_delimited(
        _read_raw_lines(spark, data_dir, "coded"), CODE_SCHEMA, "[^0-9]+"
    )


def read_whitespace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse shell sizes from whitespace-delimited tables."""
    return delimited.read_whitespace_table(
        _read_raw_lines(spark, data_dir, "spaced"), SHELL_SIZE_SCHEMA
    )


def read_log_skip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse animal counts from tables embedded in log files, each with its own header."""
    return delimited.read_embedded_table(
        _read_raw_lines(spark, data_dir, "log"), TALLY_SCHEMA, TALLY_SKIP_LINES
    )


def read_column_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse single-line, column-oriented JSON files into one row per cell."""
    documents = (
        _read_raw_lines(spark, data_dir, "frame")
        .filter("line_no = 0")
        .selectExpr("file_id", "line_text AS document")
    )
    return column_json.read_column_json(documents)
