"""DuckDB reference SQL for the evaluation queries."""

from pricewright.plans.shared_sql import (
    ADVERT_DEDUP_KEYS,
    CATEGORICAL,
    LISTING_COLUMNS,
    MATCHED_SALES,
    MSE,
    NUMERIC,
    PRICE_MODEL,
    R2,
    SCORED_EVENTS,
    SCORED_TEST_ROWS,
    unpivot_sql,
    score_rows_sql,
)

HOLDOUT_METRICS = f"""{SCORED_TEST_ROWS},
membership AS (
    SELECT row_id, is_test, unnest(['all', if(bool_and(is_test) OVER (PARTITION BY {ADVERT_DEDUP_KEYS}), 'new', 'seen')]) AS subset
    FROM (SELECT true AS is_test, {LISTING_COLUMNS} FROM cars_test
          UNION ALL SELECT false, {LISTING_COLUMNS} FROM cars_train))
SELECT subset, count(error) AS row_count, {MSE} AS mse, avg(abs(error)) AS mae, {R2} AS r2_score
FROM (SELECT unnest(['all', 'seen', 'new']) AS subset)
LEFT JOIN (SELECT * FROM evaluated JOIN membership USING (row_id) WHERE is_test) USING (subset) GROUP BY subset"""

SEGMENT_ERRORS = f"""{SCORED_TEST_ROWS}
SELECT fuel, transmission, owner, count(*) AS row_count, avg(error) AS bias, {MSE} AS mse, {R2} AS r2_score
FROM evaluated GROUP BY CUBE (fuel, transmission, owner) HAVING count(*) > 0"""

ERRORS_BY_NAME = f"""{PRICE_MODEL}, {score_rows_sql("SELECT 0 AS g, * FROM cars_train")}
SELECT name, count(*) AS row_count, avg(error) AS bias, median(abs(error)) AS median_abs_error,
       sum(error ** 2) / nullif(sum(sum(error ** 2)) OVER (), 0) AS error_share
FROM evaluated GROUP BY name"""

CALIBRATION_DECILES = f"""{SCORED_TEST_ROWS}
SELECT decile::INT AS decile, count(*) AS row_count, min(prediction) AS min_prediction,
       max(prediction) AS max_prediction, avg(prediction) AS mean_prediction, avg(selling_price) AS mean_price
FROM (SELECT *, 10 * (row_number() OVER (ORDER BY prediction, row_id) - 1) // count(*) OVER () + 1 AS decile
      FROM evaluated)
GROUP BY decile"""

UNDERPRICED_LISTINGS = f"""{SCORED_TEST_ROWS}
SELECT name, (row_number() OVER (PARTITION BY name ORDER BY error DESC, row_id))::INT AS place,
       row_id, selling_price, prediction
FROM evaluated WHERE name IS NOT NULL AND error > 0 QUALIFY place <= 3"""

EXPLAIN_PREDICTIONS = f"""{SCORED_TEST_ROWS}
SELECT row_id, prediction,
       {", ".join(f"max(effect) FILTER (column_name = '{name}') AS {name}_effect" for name in NUMERIC + CATEGORICAL)},
       first(column_name ORDER BY abs(effect) DESC, i) AS strongest
FROM scored JOIN effects USING (row_id) WHERE prediction IS NOT NULL AND i > 0 GROUP BY row_id, prediction"""

PREDICTION_INTERVALS = f"""{SCORED_TEST_ROWS},
margins AS (
    SELECT fuel, count(*) AS n, list_sort(list(abs(error)))[(9 * (count(*) + 1) + 9) // 10] AS margin
    FROM evaluated GROUP BY fuel)
SELECT row_id, prediction, prediction - margin AS lower_price, prediction + margin AS upper_price,
       coalesce(n, 0) AS calibration_rows
FROM scored LEFT JOIN margins USING (fuel) WHERE prediction IS NOT NULL AND selling_price IS NULL"""

DAILY_SALE_ACCURACY = f"""{SCORED_EVENTS}
SELECT sale_day, count(*) AS reports, count(error) AS evaluated_rows, avg(error) AS bias, avg(error ** 2) AS mse,
       sum(sum(error ** 2)) OVER week / sum(count(error)) OVER week AS week_mse
FROM (SELECT sold_at::DATE AS sale_day, prediction - selling_price AS error
      FROM {MATCHED_SALES} LEFT JOIN scored USING (event_id))
GROUP BY sale_day WINDOW week AS (ORDER BY sale_day RANGE INTERVAL 6 DAY PRECEDING)"""

SALE_PRICE_INDEX = f"""{SCORED_EVENTS}
SELECT date_trunc('month', sold_at)::DATE AS sale_month, count(*) AS sales,
       median(selling_price / prediction) AS median_ratio, sum(selling_price) / sum(prediction) AS value_ratio
FROM {MATCHED_SALES} JOIN scored USING (event_id) WHERE selling_price IS NOT NULL AND prediction > 0 GROUP BY ALL"""

_SIDE_BY_SIDE = """
sides AS (
    SELECT * FROM (SELECT true AS is_train, {values} FROM train UNION ALL SELECT false, {values} FROM batch)
    WHERE value IS NOT NULL)"""

NUMERIC_DRIFT = f"""{SCORED_TEST_ROWS}, {_SIDE_BY_SIDE.format(values=unpivot_sql(NUMERIC, "value"))},
steps AS (
    SELECT *, value NOT BETWEEN min(value) FILTER (is_train) OVER whole
                            AND max(value) FILTER (is_train) OVER whole AS outside,
           sum(is_train::INT) OVER up_to / sum(is_train::INT) OVER whole
           - sum(1 - is_train::INT) OVER up_to / nullif(sum(1 - is_train::INT) OVER whole, 0) AS gap
    FROM sides WINDOW whole AS (PARTITION BY place), up_to AS (PARTITION BY place ORDER BY value))
SELECT column_name, count(*) FILTER (is_train) AS train_values, count(*) FILTER (NOT is_train) AS test_values,
       avg(value) FILTER (is_train) AS train_mean, avg(value) FILTER (NOT is_train) AS test_mean,
       count(*) FILTER (outside) AS outside_range, max(abs(gap)) AS ks_distance
FROM (SELECT unnest({list(NUMERIC)}) AS column_name) LEFT JOIN steps USING (column_name) GROUP BY column_name"""

LEVEL_DRIFT = f"""{SCORED_TEST_ROWS}, {_SIDE_BY_SIDE.format(values=unpivot_sql(CATEGORICAL, "value"))}
SELECT *, train_rows / nullif(sum(train_rows) OVER (PARTITION BY column_name), 0) AS train_share,
       test_rows / nullif(sum(test_rows) OVER (PARTITION BY column_name), 0) AS test_share, train_rows = 0 AS is_unseen
FROM (SELECT column_name, value AS level, count(*) FILTER (is_train) AS train_rows,
             count(*) FILTER (NOT is_train) AS test_rows
      FROM sides GROUP BY ALL)"""
