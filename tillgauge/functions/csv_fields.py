"""Expressions for parsing CSV fields, inferring their types and validating CSV lines."""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

from tillgauge.functions.sql import literal, quoted

# RFC 4180: a quote inside a quoted field is doubled. Spark's default escape is a backslash.
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Possessive quantifiers prevent backtracking and recursion on long lines.
INTEGER_PATTERN = r"[+-]?[0-9]++"
FLOAT_PATTERN = r"(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN)"
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'

# Fields guaranteed to parse as each type: unquoted numbers too short to overflow, or any string.
SIMPLE_FIELD_PATTERNS = {
    "int": "-?[0-9]{1,9}+",
    "bigint": "-?[0-9]{1,18}+",
    "double": FLOAT_PATTERN,
    "string": FIELD_PATTERN,
}

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def text_schema(n_fields: int) -> str:
    """Return a DDL schema that reads the first ``n_fields`` fields as strings, named ``field_1`` onwards."""
    return ", ".join(f"field_{position} string" for position in range(1, n_fields + 1))


def _matches(name: str, pattern: str) -> str:
    anchored_pattern = literal(rf"\A{pattern}\z")
    return f"{quoted(name)} RLIKE {anchored_pattern}"


def parse_field(name: str, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``, returning null for invalid values.

    Spaces around a number are ignored. The patterns are stricter than a cast, which would also
    accept ``12d``, ``0x1p3`` or ``inf``.
    """
    cast_sql = f"try_cast({quoted(name)} AS {data_type.simpleString()})"
    if not isinstance(data_type, IntegralType | FractionalType):
        return expr(cast_sql)
    pattern = INTEGER_PATTERN if isinstance(data_type, IntegralType) else FLOAT_PATTERN
    return expr(f"if({_matches(name, f' *+{pattern} *+')}, {cast_sql}, NULL)")


def infer_type_index(name: str) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that fits a non-null field."""
    integer_type_index = f"""CASE WHEN try_cast({quoted(name)} AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1} THEN 0
                    WHEN try_cast({quoted(name)} AS bigint) IS NOT NULL THEN 1
                    ELSE 2 END"""
    return expr(
        f"if({_matches(name, INTEGER_PATTERN)}, {integer_type_index}, if({_matches(name, f' *+{FLOAT_PATTERN} *+')}, 2, 3))"
    )


def has_valid_quoting(line_col: str) -> Column:
    """Return true if every double quote either encloses a whole field or is escaped by doubling inside one."""
    return expr(_matches(line_col, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"))


def is_simple_record(line_col: str, schema: StructType) -> Column:
    """Return true if the quoting is valid and each schema field is empty or matches ``SIMPLE_FIELD_PATTERNS``.

    This is a fast-path check that most valid lines pass.
    """
    schema_pattern = ",".join(
        f"(?>{SIMPLE_FIELD_PATTERNS.get(field.dataType.simpleString(), '')}|)"
        for field in schema
    )
    return expr(_matches(line_col, f"{schema_pattern}(?:,{FIELD_PATTERN})*+"))


def field_count(line_col: str) -> Column:
    """Count the fields, including empty ones, in a line with valid quoting."""
    line_col = quoted(line_col)
    stripped_line = f"""if(contains({line_col}, '"'), regexp_replace({line_col}, '"[^"]*+"', ''), {line_col})"""
    return expr(
        f"octet_length({stripped_line}) - octet_length(replace({stripped_line}, ',')) + 1"
    )


def split_fields(line_sql: str) -> str:
    """Return SQL that splits a line into raw fields. A field with malformed quoting ends at the next comma."""
    field_pattern = literal(r'("(?:[^"]++|"")*+"|[^,]*+),')
    return f"""if(contains({line_sql}, '"'), regexp_extract_all({line_sql} || ',', {field_pattern}), split({line_sql}, ','))"""


def unquote_field(field_sql: str) -> str:
    """Return SQL that unquotes and unescapes a raw field, yielding null if it is empty."""
    is_quoted = f"""startswith({field_sql}, '"') AND endswith({field_sql}, '"')"""
    return f"""nullif(if({is_quoted}, replace(substr({field_sql}, 2, length({field_sql}) - 2), '""', '"'), {field_sql}), '')"""
