"""DuckDB reference queries for the loading jobs."""

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,"]*)'
_INTEGER_PATTERN = "[+-]?[0-9]+"
_FLOAT_PATTERN = r"([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)"

_WITH_FIELDS = f"""
WITH lines AS (
    SELECT *, [
        nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)
    ] AS fields
    FROM export_lines WHERE NOT regexp_full_match(line_text, ' *'))"""


def _parse_number_sql(field_no: int, data_type: str) -> str:
    field_expr = f"fields[{field_no}]"
    pattern = _FLOAT_PATTERN if data_type == "DOUBLE" else _INTEGER_PATTERN
    return f"CASE WHEN regexp_full_match({field_expr}, ' *{pattern} *') THEN TRY_CAST({field_expr} AS {data_type}) END"


WITH_RECORDS = f"""{_WITH_FIELDS},
records AS (
    SELECT file_id, {_parse_number_sql(1, "BIGINT")} AS customer_id, {_parse_number_sql(2, "INTEGER")} AS age, fields[3] AS gender,
           {_parse_number_sql(4, "INTEGER")} AS annual_income, {_parse_number_sql(5, "INTEGER")} AS spending_score,
           fields[6] AS purchase_category, {_parse_number_sql(7, "INTEGER")} AS total_purchases,
           {_parse_number_sql(8, "DOUBLE")} AS purchase_amount
    FROM lines WHERE line_no <> 1)"""

TYPED_RECORDS_WITH_FILE = f"{WITH_RECORDS} SELECT * FROM records"

TYPED_RECORDS = f"{WITH_RECORDS} SELECT * EXCLUDE (file_id) FROM records"


def _infer_columns_sql(group_expr: str) -> str:
    return f"""{_WITH_FIELDS},
    headers AS (
        SELECT {group_expr} AS channel, fields FROM lines WHERE line_no = 1
        QUALIFY row_number() OVER (PARTITION BY {group_expr} ORDER BY lines.channel, file_id) = 1),
    names AS (SELECT channel, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name FROM headers),
    cells AS (
        SELECT {group_expr} AS channel, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS text
        FROM lines WHERE line_no <> 1)
    SELECT n.channel, CAST(n.column_no AS INTEGER) AS column_no, column_name,
        CASE WHEN bool_and(regexp_full_match(text, '{_INTEGER_PATTERN}') AND TRY_CAST(text AS INTEGER) IS NOT NULL) THEN 'int'
             WHEN bool_and(regexp_full_match(text, '{_INTEGER_PATTERN}') AND TRY_CAST(text AS BIGINT) IS NOT NULL) THEN 'bigint'
             WHEN bool_and(regexp_full_match(text, ' *{_FLOAT_PATTERN} *')) THEN 'double'
             ELSE 'string' END AS data_type,
        true AS is_nullable, count(text) AS n_values
    FROM names n LEFT JOIN cells c ON c.channel = n.channel AND c.column_no = n.column_no AND text IS NOT NULL
    GROUP BY n.channel, n.column_no, column_name"""


COLUMNS_PER_CHANNEL = _infer_columns_sql("channel")

COLUMNS_OF_ALL_CHANNELS = (
    f"SELECT * EXCLUDE (channel) FROM ({_infer_columns_sql('true')})"
)

_NUMERIC_FIELDS = {
    1: "BIGINT",
    2: "INTEGER",
    4: "INTEGER",
    5: "INTEGER",
    7: "INTEGER",
    8: "DOUBLE",
}
_UNPARSEABLE_FIELD = " ".join(
    f"WHEN fields[{field_no}] IS NOT NULL AND {_parse_number_sql(field_no, data_type)} IS NULL THEN {field_no}"
    for field_no, data_type in _NUMERIC_FIELDS.items()
)

FAULTY_LINES = f"""{_WITH_FIELDS},
checked AS (
    SELECT file_id, line_no, len(fields) AS width, CASE {_UNPARSEABLE_FIELD} END AS unreadable,
           regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AS well_quoted
    FROM lines),
faults AS (
    SELECT r.file_id, r.line_no, r.unreadable,
        CASE WHEN NOT r.well_quoted THEN 'bad_quotes'
             WHEN r.width < coalesce(h.width, 8) THEN 'too_few_fields'
             WHEN r.width > coalesce(h.width, 8) THEN 'too_many_fields'
             WHEN r.unreadable IS NOT NULL THEN 'bad_number' END AS fault
    FROM checked r LEFT JOIN checked h ON h.file_id = r.file_id AND h.line_no = 1 AND h.well_quoted
    WHERE r.line_no <> 1)
SELECT file_id, line_no, fault, CASE WHEN fault = 'bad_number' THEN unreadable END AS field_no
FROM faults WHERE fault IS NOT NULL"""
