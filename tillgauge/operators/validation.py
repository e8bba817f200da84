"""Validation of CSV lines against their file headers and a schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    from_csv,
    inline,
    isnotnull,
    isnull,
    when,
)
from pyspark.sql.types import NumericType, StructType

from tillgauge.functions.csv_fields import (
    CSV_OPTIONS,
    field_count,
    is_simple_record,
    has_valid_quoting,
    parse_field,
    text_schema,
)
from tillgauge.operators.lookups import Lookup
from tillgauge.storage import checkpoint

LINE = "line_text"

_FIRST_ERROR_SQL = """
    CASE WHEN NOT _well_quoted THEN 'bad_quotes'
         WHEN _surplus < 0 THEN 'too_few_fields'
         WHEN _surplus > 0 THEN 'too_many_fields'
         WHEN field_no IS NOT NULL THEN 'bad_number' END"""


def _first_unparseable_field(schema: StructType) -> Column:
    parse_failures = [
        when(
            isnotnull(f"field_{field_no}")
            & isnull(parse_field(f"field_{field_no}", field.dataType)),
            field_no,
        )
        for field_no, field in enumerate(schema, 1)
        if isinstance(field.dataType, NumericType)
    ]
    return coalesce(*parse_failures, expr("int(NULL)"))


def find_malformed_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the malformed rows of a ``file_id, line_no, line_text`` table, adding ``fault`` and ``field_no``.

    Line 1 is the file's header. Every other non-blank line is reported with the first error that applies:

    * ``bad_quotes``: a double quote neither encloses a field nor is escaped by doubling inside one
    * ``too_few_fields``, ``too_many_fields``: the field count differs from the header, or from the schema
      if the file has no parseable header
    * ``bad_number``: a numeric field cannot be parsed; ``field_no`` identifies the first such field

    A single regex filters out clearly valid lines, so only the rest are parsed into fields.
    """
    non_blank_df = lines_df.filter(f"trim({LINE}) <> ''")
    headers_df = non_blank_df.filter("line_no = 1").filter(has_valid_quoting(LINE))
    header_widths = Lookup.measure(
        checkpoint(headers_df.select("file_id", field_count(LINE).alias("_width"))),
        ["file_id"],
    )
    field_count_diff = field_count(LINE) - expr(f"coalesce(_width, {len(schema)})")
    records_df = header_widths.attach(non_blank_df.filter("line_no <> 1"), "left")
    candidates_df = records_df.filter(
        ~is_simple_record(LINE, schema) | (field_count_diff != 0)
    ).select(
        *lines_df.columns,
        has_valid_quoting(LINE).alias("_well_quoted"),
        field_count_diff.alias("_surplus"),
    )
    fields = from_csv(
        expr(f"if(_well_quoted AND _surplus = 0, {LINE}, NULL)"),
        text_schema(len(schema)),
        CSV_OPTIONS,
    )
    return (
        # Use a generator to parse each line once; a projection would be re-evaluated in the filter below.
        candidates_df.select("*", inline(array(fields)))
        .withColumn("field_no", _first_unparseable_field(schema))
        .selectExpr(*lines_df.columns, f"{_FIRST_ERROR_SQL} AS fault", "field_no")
        .filter("fault IS NOT NULL")
    )
