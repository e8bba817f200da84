"""Readers that parse point-of-sale and partner CSV exports into typed purchase records."""

import re
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, expr
from pyspark.sql.types import StructType

from tillgauge.functions.sql import literal, quoted
from tillgauge.operators.lookups import Lookup
from tillgauge.sources.csv_files import (
    FOLDER_ID_SQL,
    deduplicate_column_names,
    read_first_lines,
    extract_headers,
    infer_columns,
    read_records,
    apply_schema,
)
from tillgauge.sources.tables import PURCHASE_SCHEMA
from tillgauge.storage import checkpoint

# The leading columns of every export header, and the optional column that pharmacy counters add.
EXPORT_HEADER = (
    "CustomerID",
    "Age",
    "Gender",
    "AnnualIncome",
    "SpendingScore",
    "PurchaseCategory",
    "TotalPurchases",
    "PurchaseAmount",
)
BLOOD_PRESSURE_HEADER = "BloodPressure"

# A bundle combines records from many exports, each prefixed with its source file ID.
BUNDLE_HEADER = ("FileID", *EXPORT_HEADER)

_BLOOD_PRESSURE_COLUMN = "blood_pressure"
_LOWERCASE_NAME_SQL = f"translate(name, '{ascii_uppercase}', '{ascii_lowercase}')"


def read_exports(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read each record's ``file_id`` and parse its first eight fields with the purchase schema.

    Exports outside a ``file=<id>`` directory use a hash of their path as the ID. If ``streaming`` is true,
    returns a streaming DataFrame over the files that land in the directory.
    """
    file_id = expr(f"coalesce({FOLDER_ID_SQL}, xxhash64(source_file)) AS file_id")
    return apply_schema(
        read_records(spark, path, streaming),
        StructType.fromDDL(PURCHASE_SCHEMA),
        [file_id],
    )


def read_bundles(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read files with the ``BUNDLE_HEADER`` layout, returning the same columns as ``read_exports``."""
    return apply_schema(
        read_records(spark, path, streaming),
        StructType.fromDDL(f"file_id bigint, {PURCHASE_SCHEMA}"),
    )


def read_exports_with_blood_pressure(spark: SparkSession, path: str) -> DataFrame:
    """Read the eight purchase columns, plus ``blood_pressure`` if any file's header includes it.

    Fields after the eighth vary by channel, so each file is parsed using its own header.
    The value is null for records from files without the column.
    """
    records = read_records(spark, path)
    schema = StructType.fromDDL(PURCHASE_SCHEMA)
    position_expr = f"int(array_position(names, {literal(BLOOD_PRESSURE_HEADER)})) - 1 AS reading_place"
    positions_df = (
        extract_headers(read_first_lines(spark, path, 1))
        .selectExpr("source_file", position_expr)
        .filter("reading_place >= 0")
    )
    position_lookup = Lookup.measure(checkpoint(positions_df), ["source_file"])
    if not position_lookup.n_rows:
        return apply_schema(records, schema)
    field_positions = [*range(len(schema)), "reading_place"]
    return apply_schema(
        position_lookup.attach(records, "left"),
        schema.add(_BLOOD_PRESSURE_COLUMN, "double"),
        places=field_positions,
    )


def snake_case(name: str) -> str:
    """Convert a name to snake case: ``CustomerID`` to ``customer_id``, ``Annual Income`` to ``annual_income``."""
    return (
        re.sub(r"\W+", "_", re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name))
        .strip("_")
        .lower()
    )


class ParsedExports(NamedTuple):
    """The result of parsing exports by header.

    ``features`` maps the lowercase header name of each extra column usable as a model feature to its column in
    ``records``. ``further_columns`` lists all extra columns as ``column_name, n_files, data_type, left_out``,
    where ``left_out`` is the reason a column was excluded from the features.
    """

    records: DataFrame
    features: dict[str, str]
    further_columns: DataFrame


def _summarize_header_columns(headers: DataFrame) -> DataFrame:
    """Return ``column_name, n_files, written``: each lowercase name, its file count and one original spelling."""
    names_df = headers.selectExpr(
        "source_file", "explode(array_remove(names, '')) AS name"
    )
    return names_df.groupBy(expr(f"{_LOWERCASE_NAME_SQL} AS column_name")).agg(
        countDistinct("source_file").alias("n_files"), F.min("name").alias("written")
    )


def _with_column_positions(
    records: DataFrame, headers: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Add ``places``: the 0-based position of each given column in the record's file header, or -1 if missing."""
    positions_expr = f"transform(array({', '.join(map(literal, column_names))}), name -> int(array_position(names, name)) - 1)"
    lowercase_headers = headers.withColumn(
        "names", expr(f"transform(names, name -> {_LOWERCASE_NAME_SQL})")
    )
    positions_df = lowercase_headers.selectExpr(
        "source_file", f"{positions_expr} AS places"
    )
    return Lookup.measure(positions_df, ["source_file"]).attach(records, "left")


def _build_column_report(
    extra_columns_df: DataFrame, column_types: Mapping[str, str], n_headers: int
) -> DataFrame:
    map_entries = ", ".join(
        literal(item) for pair in column_types.items() for item in pair
    )
    return extra_columns_df.selectExpr(
        "column_name",
        "n_files",
        f"CAST(map({map_entries}) AS map<string, string>)[column_name] AS data_type",
        f"""CASE WHEN n_files < {n_headers} THEN 'not in every header'
                 WHEN data_type = 'string' THEN 'not numeric' END AS left_out""",
    )


def read_exports_by_header(spark: SparkSession, path: str) -> ParsedExports:
    """Read exports with varying layouts, resolving columns by each file's header (ASCII case-insensitive).

    Duplicate names resolve to the first occurrence, and columns missing from a file are null in its records.
    Purchase columns use their declared types, and ``blood_pressure`` is numeric or null. An extra column is a
    feature if it appears in every header and all its values are numeric; one present in only some files would
    make the models drop all rows from the others. Extra columns are prefixed with ``extra_`` to avoid collisions.
    """
    headers = checkpoint(extract_headers(read_first_lines(spark, path, 1)))
    base_names = [name.lower() for name in EXPORT_HEADER]
    blood_pressure_name = BLOOD_PRESSURE_HEADER.lower()
    extra_columns_df = checkpoint(
        _summarize_header_columns(headers).filter(~col("column_name").isin(base_names))
    )
    n_headers = headers.count()
    candidates = sorted(
        extra_columns_df.filter(
            f"n_files = {n_headers} OR column_name = '{blood_pressure_name}'"
        ).collect()
    )
    extra_names = [row.column_name for row in candidates]

    records = _with_column_positions(
        read_records(spark, path), headers, base_names + extra_names
    )
    extra_fields_expr = f"transform(slice(places, {len(base_names) + 1}, {len(extra_names)}), place -> get(fields, place))"
    column_types = {
        column.column_name: column.data_type
        for column in infer_columns(records, extra_fields_expr, extra_names)
    }
    output_cols = deduplicate_column_names(
        [
            (
                _BLOOD_PRESSURE_COLUMN
                if name == blood_pressure_name
                else f"extra_{snake_case(raw_name)}"
            )
            for name, _, raw_name in candidates
        ]
    )
    features = {
        name: column
        for (name, n_files, _), column in zip(candidates, output_cols)
        if n_files == n_headers and column_types[name] != "string"
    }

    schema = StructType.fromDDL(
        ", ".join(
            [PURCHASE_SCHEMA, *(f"{quoted(column)} double" for column in output_cols)]
        )
    )
    typed_df = apply_schema(
        records, schema, places=[f"places[{i}]" for i in range(len(schema))]
    )
    unused_cols = set(output_cols) - {_BLOOD_PRESSURE_COLUMN, *features.values()}
    return ParsedExports(
        typed_df.drop(*unused_cols),
        features,
        _build_column_report(extra_columns_df, column_types, n_headers),
    )
