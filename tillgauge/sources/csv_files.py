"""Readers for CSV files with headers, using an explicit or inferred schema.

Each line is one record, regardless of its field count or contents. Lines end in LF or CRLF.
Fields are read as strings and cast afterwards, so a malformed value affects only that field and
never drops the record. A path may be a file, a directory (searched recursively) or a glob.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from tillgauge import settings
from tillgauge.functions.csv_fields import (
    INFERRED_TYPES,
    unquote_field,
    infer_type_index,
    parse_field,
    split_fields,
)
from tillgauge.functions.sql import quoted
from tillgauge.sources.tables import create_file_stream_reader
from tillgauge.storage import small_table

CSV_COLUMN_FIELDS = "column_no int, column_name string, data_type string, is_nullable boolean, n_values bigint"

# Spark's CSV reader splits lines and skips each file's header. Its field parsing fails above a fixed column
# limit, so the delimiter and quote are set to a character no line can contain, which returns each line intact.
_WHOLE_LINE_OPTIONS = dict.fromkeys(("lineSep", "sep", "quote", "escape"), "\n")
_LINE_SQL = r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"

# Extracts the file ID from an enclosing directory named file=<id>.
FOLDER_ID_SQL = "try_cast(substring_index(substring_index(source_file, '/file=', -1), '/', 1) AS bigint)"


def _natural_sort_key_sql(path_expr: str) -> str:
    return f"regexp_replace(regexp_replace({path_expr}, '[0-9]+', '{'0' * 20}$0'), '0*([0-9]{{20}})', '$1')"


# Files are ordered by directory ID and by path, in natural sort order: 9.csv precedes 10.csv.
FILE_ORDER_SQL = f"""struct(
    {_natural_sort_key_sql("substring_index(source_file, '/file=', 1)")}, {FOLDER_ID_SQL}, {_natural_sort_key_sql("source_file")})"""


class CsvColumn(NamedTuple):
    """Metadata for an inferred CSV column, including its 1-based position, original name and non-null count."""

    column_no: int
    column_name: str
    data_type: str
    is_nullable: bool
    n_values: int


def deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Append the column number to blank and duplicate names."""
    names = []
    for column_no, name in enumerate(header, 1):
        while not name or name.lower() in map(str.lower, names):
            name = f"{name}_{column_no}"
        names.append(name)
    return names


def read_records(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read each record's ``source_file`` and raw ``fields``, with quotes preserved.

    Skips headers and lines that contain only spaces and control characters.
    """
    reader = (create_file_stream_reader(spark) if streaming else spark.read).schema(
        "value string"
    )
    with settings.batched_listing(spark):
        raw_df = reader.csv(
            path, header=True, recursiveFileLookup=True, **_WHOLE_LINE_OPTIONS
        )
    lines = raw_df.selectExpr("_metadata.file_path AS source_file", _LINE_SQL)
    return lines.selectExpr("source_file", f"{split_fields('line')} AS fields")


def read_first_lines(spark: SparkSession, path: str, n_lines: int) -> DataFrame:
    """Return ``source_file, line_no, texts`` for each file's first ``n_lines`` non-blank lines. Line 1 is the header."""
    with settings.batched_listing(spark):
        raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return (
        raw_df.filter(
            r"_metadata.file_block_start = 0 AND value RLIKE '[^\\x00-\\x20]'"
        )
        .selectExpr(
            "_metadata.file_path AS source_file",
            _LINE_SQL,
            "monotonically_increasing_id() AS reading_order",
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY source_file ORDER BY reading_order) AS line_no",
        )
        .filter(f"line_no <= {n_lines}")
        .selectExpr(
            "source_file",
            "line_no",
            f"transform({split_fields('line')}, f -> {unquote_field('f')}) AS texts",
        )
    )


def extract_headers(lines: DataFrame) -> DataFrame:
    """Extract header ``names`` from ``read_first_lines`` output, skipping headers with no named columns."""
    headers = lines.filter("line_no = 1 AND size(array_compact(texts)) > 0")
    return headers.withColumn(
        "names", expr("transform(texts, name -> coalesce(name, ''))")
    ).drop("line_no", "texts")


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the original column names from the first file with a non-empty header."""
    return (
        extract_headers(read_first_lines(spark, path, 1))
        .selectExpr(f"min_by(names, {FILE_ORDER_SQL})")
        .first()[0]
        or []
    )


def apply_schema(
    records: DataFrame,
    schema: StructType,
    passthrough_cols: Sequence[Column] = (),
    places: Sequence[int | str] = (),
) -> DataFrame:
    """Return the passthrough columns, followed by ``fields`` named and cast according to the schema.

    Fields are matched by position, unless ``places`` gives a SQL expression for each column's 0-based field index.
    """
    field_exprs = [
        f"get(fields, {position})" for position in places or range(len(schema))
    ]
    text_exprs = [
        f"{unquote_field(field)} AS _text_{i}" for i, field in enumerate(field_exprs)
    ]
    typed_cols = [
        parse_field(f"_text_{i}", field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]
    return records.selectExpr("*", *text_exprs).select(*passthrough_cols, *typed_cols)


def explode_fields(
    records: DataFrame, fields_expr: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode a SQL array into one row per non-empty field: passthrough columns, 0-based ``place`` and ``text``."""
    exploded_df = records.selectExpr(
        *passthrough_cols, f"posexplode({fields_expr}) AS (place, field)"
    )
    return exploded_df.selectExpr(
        *passthrough_cols, "place", f"{unquote_field('field')} AS text"
    ).filter("text IS NOT NULL")


def infer_columns(
    records: DataFrame, fields_expr: str, names: Sequence[str]
) -> list[CsvColumn]:
    """Infer the narrowest type (int, bigint, double or string) for each position in a SQL array of fields.

    Columns with no values default to string.
    """
    type_stats_df = (
        explode_fields(records, fields_expr)
        .groupBy("place")
        .agg(F.max(infer_type_index("text")), count("*"))
    )
    inferred = (
        {
            position: (INFERRED_TYPES[type_index], True, n)
            for position, type_index, n in type_stats_df.collect()
        }
        if names
        else {}
    )
    return [
        CsvColumn(position + 1, name, *inferred.get(position, ("string", True, 0)))
        for position, name in enumerate(names)
    ]


def _infer_csv_columns(spark: SparkSession, path: str) -> list[CsvColumn]:
    names = read_header(spark, path)
    return infer_columns(
        read_records(spark, path), f"slice(fields, 1, {len(names)})", names
    )


def csv_schema(spark: SparkSession, path: str) -> DataFrame:
    """Describe the schema of CSV files, taking names from the first header and inferring types from all records."""
    return small_table(spark, CSV_COLUMN_FIELDS, _infer_csv_columns(spark, path))


def csv_scan(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files into a typed DataFrame. Passing a schema skips the inference scan."""
    if schema is None:
        columns = _infer_csv_columns(spark, path)
        if not columns:
            raise ValueError(f"No CSV header found in {path}")
        names = deduplicate_column_names([column.column_name for column in columns])
        schema = ", ".join(
            f"{quoted(name)} {column.data_type}" for name, column in zip(names, columns)
        )
    return apply_schema(
        read_records(spark, path),
        StructType.fromDDL(schema) if isinstance(schema, str) else schema,
    )
