"""DuckDB reference SQL for the CSV export queries."""

from pricewright.functions.csv_fields import MISSING_MARKERS
from pricewright.plans.shared_sql import (
    DECIMAL_PATTERN,
    PRICE_MODEL,
    deduplicate_sql,
    preparation,
    ridge,
    score_rows_sql,
    training_rows,
)

_COLUMNS = (
    "name",
    "year",
    "selling_price",
    "km_driven",
    "fuel",
    "transmission",
    "owner",
    "mileage",
    "engine",
    "max_power",
    "torque",
    "seats",
)
_NUMBERS = ("year", "selling_price", "km_driven", "seats")
_FIELD = '"(?:[^"]|"")*"|[^",][^,]*|'
_BY_HEADER = ", ".join(
    f"fields[list_position(header, '{name}')] AS {name}" for name in _COLUMNS
)
_TYPED = ", ".join(
    f"if(malformed, NULL, {name}){'::DOUBLE' * (name in _NUMBERS)} AS {name}"
    for name in _COLUMNS
)

_LINES = f"""
    split AS (
        SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 2 AS row_no,
               NOT regexp_full_match(line_text, '({_FIELD})(,({_FIELD}))*') AS unclosed,
               list_transform(regexp_extract_all(',' || line_text, ',({_FIELD})', 1),
                              lambda text: if(text[1] = '"', replace(text[2:-2], '""', '"'), text)) AS fields
        FROM car_csv_lines WHERE line_text <> ''),
    headers AS (SELECT file_name, fields AS header FROM split WHERE row_no = -1),
    lines AS (
        SELECT file_name, row_no, header, unclosed OR len(fields) > len(header) AS broken,
               list_transform(fields, lambda text: if(text IN {("", *MISSING_MARKERS)}, NULL, text)) AS fields
        FROM split JOIN headers USING (file_name) WHERE row_no >= 0)"""

_EXPORTS = f"""{_LINES},
    picked AS (SELECT *, {_BY_HEADER} FROM lines),
    judged AS (
        SELECT *, broken OR NOT list_bool_and([coalesce(regexp_full_match(text, ' *{DECIMAL_PATTERN} *'), true)
                                               FOR text IN [{", ".join(_NUMBERS)}]]) AS malformed
        FROM picked),
    exports AS MATERIALIZED (
        SELECT file_name, row_no, split_part(file_name, '/', 1) AS folder,
               row_number() OVER (PARTITION BY folder ORDER BY file_name, row_no) - 1 AS row_id, malformed,
               {_TYPED}
        FROM judged),
    well_formed AS (SELECT 0 AS g, * FROM exports WHERE folder = 'train' AND NOT malformed)"""

_EXPORT_MODEL = f"WITH RECURSIVE {_EXPORTS}, {preparation(training_rows(deduplicate_sql('well_formed')))}, {ridge()}"
_TEST_LINES = score_rows_sql("SELECT 0 AS g, * FROM exports WHERE folder = 'test'")

CSV_SCAN = f"WITH {_EXPORTS} SELECT * EXCLUDE (file_name, row_no) FROM exports"

CSV_INFER_TYPES = f"""WITH {_LINES},
cells AS (
    SELECT file_name, place, column_name, row_no, fields[place] AS value
    FROM (SELECT file_name, generate_subscripts(header, 1) AS place, unnest(header) AS column_name FROM headers)
    LEFT JOIN (SELECT * FROM lines WHERE NOT broken) USING (file_name))
SELECT file_name, (place - 1)::INT AS column_index, column_name, count(row_no) AS data_rows,
       count(row_no) - count(value) AS missing_rows,
       CASE WHEN missing_rows = 0 AND bool_and(regexp_full_match(value, ' *[+-]?[0-9]+ *')
                                               AND TRY_CAST(value AS BIGINT) IS NOT NULL) THEN 'long'
            WHEN coalesce(bool_and(regexp_full_match(value, ' *{DECIMAL_PATTERN} *')), true) THEN 'double'
            WHEN missing_rows = 0 AND bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM cells GROUP BY file_name, place, column_name"""

TRAIN_FROM_CSV = f"""{_EXPORT_MODEL}
SELECT input_rows, duplicate_rows, input_rows - duplicate_rows - training_rows AS rejected_rows, training_rows,
       (SELECT count(*) - 1 FROM weights) AS features, (SELECT weight FROM weights WHERE i = 0) AS intercept,
       mse, r2_score
FROM quality, (SELECT count(*) AS input_rows FROM exports WHERE folder = 'train'),
     (SELECT count(*) - (SELECT count(*) FROM {deduplicate_sql("well_formed")}) AS duplicate_rows FROM well_formed)"""

SCORE_CSV_TO_CSV = (
    f"{_EXPORT_MODEL}, {_TEST_LINES} SELECT row_id, prediction FROM scored"
)

STREAM_SCORE_CSV_FILES = f"{PRICE_MODEL}, {_EXPORTS}, {_TEST_LINES} SELECT file_name, row_no, prediction FROM scored"
