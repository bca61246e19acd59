"""DuckDB queries for the CSV jobs."""

from orderlens.plans.cleansing_sql import BLANK_TO_NULL
from orderlens.plans.shared_sql import TOTAL_SALES_EXPR
from orderlens.schema import EXPORT_SCHEMA

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_TYPED_FIELDS = ", ".join(
    f"CASE WHEN well_formed THEN nullif(fields[{position}], '')::{field.dataType.simpleString()} END AS {field.name}"
    for position, field in enumerate(EXPORT_SCHEMA, 1)
)

_SPLIT_FIELDS_CTES = f"""unmarked AS (
    SELECT * REPLACE (CASE WHEN line_no = 1 THEN ltrim(line_text, chr(65279)) ELSE line_text END AS line_text)
    FROM order_csv_lines
), split AS (
    SELECT file_name, line_no, received_on, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)
    ] END AS fields
    FROM unmarked
)"""

PARSED_CTES = rf"""{_SPLIT_FIELDS_CTES}, judged AS (
    SELECT *, coalesce(len(fields) = 18 AND regexp_full_match(fields[1], '\d{{0,18}}')
        AND regexp_full_match(fields[18], '(-?\d{{1,8}}(\.\d{{1,4}})?)?'), false) AS well_formed
    FROM split
), parsed AS (
    SELECT file_name, line_no, received_on, well_formed, {_TYPED_FIELDS} FROM judged WHERE line_no <> 1
)"""

CSV_SCAN_TYPED = f"WITH {PARSED_CTES} SELECT * EXCLUDE (received_on, well_formed) FROM parsed WHERE well_formed"

CSV_SCAN_INFERRED = rf"""
WITH {_SPLIT_FIELDS_CTES}, headers AS (
    SELECT file_name, len(fields) AS width, unnest(fields) AS heading, generate_subscripts(fields, 1) AS place
    FROM split WHERE line_no = 1
), cells AS (
    SELECT headers.*, split.fields[place] AS cell
    FROM headers LEFT JOIN (SELECT * FROM split WHERE line_no <> 1) split
        ON split.file_name = headers.file_name AND len(split.fields) = width
)
SELECT file_name, place::INT AS "position",
    trim(regexp_replace(lower(heading), '[^a-z0-9]+', '_', 'g'), '_') AS column_name,
    CASE WHEN bool_and(regexp_full_match(nullif(cell, ''), '-?\d{{1,18}}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(nullif(cell, ''), '-?\d+(\.\d+)?')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(*) FILTER (cell <> '') AS value_count, count(*) FILTER (cell = '') AS null_count
FROM cells GROUP BY ALL
"""

CSV_FILE_AUDIT = f"""
WITH {PARSED_CTES}, files AS (SELECT file_name, min(received_on) AS received_on FROM order_csv_lines GROUP BY ALL)
SELECT file_name, files.received_on, count(line_no) AS data_lines, count(*) FILTER (NOT well_formed) AS malformed_lines,
    min(line_no) FILTER (NOT well_formed) AS first_bad_line, {TOTAL_SALES_EXPR}::DOUBLE AS total_sales,
    coalesce(bool_and(well_formed), true) AS accepted
FROM files LEFT JOIN parsed USING (file_name) GROUP BY ALL
"""

CSV_EXPORT_ROUND_TRIP = BLANK_TO_NULL
