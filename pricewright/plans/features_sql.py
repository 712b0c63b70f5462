"""DuckDB reference SQL for the feature queries."""

from pricewright.plans.shared_sql import (
    NUMERIC,
    PREPARED_CARS,
    PRICE_MODEL,
    SCORED_TEST_ROWS,
    STOCK_CATEGORICAL,
    unpivot_sql,
    finite_or_null_sql,
)

_NUMBER_COLUMNS = (
    "year",
    "selling_price",
    "km_driven",
    "seats",
    "kerb_weight",
    "accident_free",
    "wheels",
    "stocked_epoch",
)
_STOCK_NUMBERS = f"(SELECT {unpivot_sql(_NUMBER_COLUMNS, 'value', finite_or_null_sql('{0}'))} FROM dealer_stock)"

FIT_MEDIANS = f"""
SELECT column_name, count(value) AS value_count, count(*) - count(value) AS missing_rows, median(value) AS median
FROM {_STOCK_NUMBERS} GROUP BY column_name"""

FIT_MOMENTS = f"""
SELECT column_name, count(value) AS value_count, avg(value) AS mean,
       if(min(value) = max(value), 1, stddev_pop(value)) AS scale, min(value) = max(value) AS is_constant
FROM {_STOCK_NUMBERS} WHERE column_name <> 'selling_price' GROUP BY column_name"""

_STOCK_LEVELS = (
    f"(SELECT row_id, {unpivot_sql(STOCK_CATEGORICAL, 'level')} FROM dealer_stock)"
)

FIT_VOCABULARY = f"""
SELECT column_name, level, count(*) AS row_count,
       row_number() OVER (PARTITION BY place ORDER BY level) - 1 AS level_index,
       nullif(row_number() OVER (ORDER BY place, level), count(*) OVER ()) - 1 AS indicator_index
FROM {_STOCK_LEVELS} WHERE level IS NOT NULL GROUP BY place, column_name, level"""

_INDEX = "max(indicator_index) FILTER (column_name = '{0}') AS {0}_index"

ONE_HOT_WIDE = f"""
WITH vocabulary AS ({FIT_VOCABULARY})
SELECT row_id, {", ".join(_INDEX.format(name) for name in STOCK_CATEGORICAL)},
       (SELECT count(indicator_index) FROM vocabulary) AS width
FROM {_STOCK_LEVELS} JOIN vocabulary USING (column_name, level) GROUP BY row_id HAVING count(*) = 6"""

_READABLE_TEST_ROWS = """(
    SELECT row_id, list(filled ORDER BY place) AS x, list(z ORDER BY place) AS z, count_if(is_filled) AS gaps
    FROM z_scores JOIN batch USING (row_id) WHERE fault IS DISTINCT FROM 'malformed_measurement' GROUP BY row_id)"""
_Z_SCORES = ", ".join(
    f"z[{position}] AS {name}" for position, name in enumerate(NUMERIC, 1)
)

IMPUTE_FROM_TRAINING = f"""{SCORED_TEST_ROWS}
SELECT row_id, x[1] AS year, x[2] AS km_driven, x[3] AS mileage, x[4]::BIGINT AS engine, x[5] AS max_power,
       x[6]::BIGINT AS seats, gaps::INT AS filled_values
FROM {_READABLE_TEST_ROWS}"""

STANDARDIZE_FROM_TRAINING = (
    f"{SCORED_TEST_ROWS} SELECT row_id, {_Z_SCORES} FROM {_READABLE_TEST_ROWS}"
)

ONE_HOT_FROM_TRAINING = f"""{SCORED_TEST_ROWS}
SELECT row_id, i - 7 AS indicator_index, column_name || '_' || level AS term
FROM known QUALIFY count(*) OVER (PARTITION BY row_id) = 3 AND has_indicator"""

FEATURE_MATRIX = f"""{PRICE_MODEL}
SELECT row_id, selling_price AS label, {_Z_SCORES}, array_to_string(z[7:]::INT[], '') AS indicators
FROM (SELECT row_id, selling_price, list(coalesce(x, 0) ORDER BY i) AS z
      FROM (SELECT row_id, selling_price, i FROM fitted, terms WHERE i > 0) LEFT JOIN design USING (row_id, i)
      GROUP BY ALL)"""

FEATURE_CORRELATIONS = f"""{PREPARED_CARS},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY place ORDER BY value) + count(*) OVER (PARTITION BY place, value) / 2 AS rank
    FROM numbers)
SELECT a.column_name AS column_a, b.column_name AS column_b, covar_pop(a.value, b.value) AS covariance,
       {finite_or_null_sql("corr(a.value, b.value)")} AS pearson, {finite_or_null_sql("corr(a.rank, b.rank)")} AS spearman
FROM ranked a JOIN ranked b ON a.row_id = b.row_id AND a.column_name < b.column_name GROUP BY ALL"""
