"""DuckDB reference SQL for the model selection queries."""

from pricewright.plans.shared_sql import (
    ADVERT_DEDUP_KEYS,
    ADVERT_COLUMNS,
    CATEGORICAL,
    MATCHED_SALES,
    MSE,
    NUMERIC,
    PREPARED_CARS,
    PRICE_MODEL,
    R2,
    TEST_ROWS,
    deduplicate_sql,
    preparation,
    ridge,
    score_rows_sql,
    solve_equations_sql,
    training_rows,
)

_SOUND_ROWS = training_rows(deduplicate_sql("cars_train"))
_ALPHAS = "SELECT alpha::BIGINT AS f, alpha, NULL::VARCHAR AS left_out FROM unnest([{}]) alphas(alpha)"
_CANDIDATES = "1, 10, 100, 506, 1000, 10000, 100000"
_FOLD = "(row_id % 5 + 5) % 5"

CROSS_VALIDATE_ALPHA = f"""
WITH RECURSIVE {preparation(f"SELECT * FROM range(5) folds(g), {_SOUND_ROWS} WHERE {_FOLD} <> g")},
{ridge(_ALPHAS.format(_CANDIDATES))}, {score_rows_sql(f"SELECT {_FOLD} AS g, * FROM {deduplicate_sql('cars_train')}")},
folds AS (
    SELECT f AS alpha, g::INT AS fold, count(prediction) AS evaluated_rows, {MSE} AS mse, {R2} AS r2_score
    FROM (SELECT g, f FROM range(5) folds(g), fits) LEFT JOIN evaluated USING (g, f) GROUP BY f, g)
SELECT *, alpha = first(alpha) OVER (ORDER BY mean_r2 DESC, alpha) AS is_best
FROM (SELECT *, avg(r2_score) OVER (PARTITION BY alpha) AS mean_r2 FROM folds)"""

RIDGE_PATH = f"""{PREPARED_CARS}, {ridge(_ALPHAS.format(f"{_CANDIDATES}, 1000000, 10000000"))}
SELECT f AS alpha, term, weight, mse FROM weights JOIN quality USING (f)"""

_DROPS = f"SELECT f, 506 AS alpha, f AS left_out FROM unnest({[*NUMERIC, *CATEGORICAL, 'none']}) dropped(f)"

DROP_COLUMN_IMPORTANCE = f"""{PREPARED_CARS}, {ridge(_DROPS)}, {score_rows_sql(TEST_ROWS)}
SELECT f AS dropped_column, features, mse AS train_mse, {MSE} AS test_mse, {R2} AS test_r2
FROM quality JOIN (SELECT f, count(*) - 1 AS features FROM weights GROUP BY f) USING (f) LEFT JOIN evaluated USING (f)
GROUP BY f, features, mse"""

_PERCENTS = "unnest([5, 10, 25, 50, 100]) percents(g)"
_FIRST_ROWS = f"""
    SELECT * FROM {_PERCENTS}, {_SOUND_ROWS}
    QUALIFY row_number() OVER (PARTITION BY g ORDER BY row_id) <= (count(*) OVER (PARTITION BY g) * g + 99) // 100"""

LEARNING_CURVE = f"""
WITH RECURSIVE {preparation(_FIRST_ROWS)}, {ridge()}, {score_rows_sql(f"SELECT * FROM {_PERCENTS}, cars_test")}
SELECT g AS train_percent, size AS training_rows, count(prediction) AS evaluated_rows, mse AS train_mse,
       {MSE} AS test_mse, {R2} AS test_r2
FROM (SELECT g, count(*) AS size FROM train GROUP BY g) LEFT JOIN quality USING (g) LEFT JOIN evaluated USING (g)
GROUP BY g, size, mse"""

MONTHLY_BACKTEST = f"""
WITH RECURSIVE sold AS MATERIALIZED (
    SELECT DISTINCT date_trunc('month', sold_at)::DATE AS sale_month, report_id AS row_id, selling_price,
           {ADVERT_COLUMNS}, seats
    FROM {MATCHED_SALES} JOIN listing_feed USING (event_id) WHERE selling_price IS NOT NULL),
months AS (SELECT DISTINCT sale_month AS g FROM sold WHERE sale_month > (SELECT min(sale_month) FROM sold)),
{preparation(training_rows(deduplicate_sql("months JOIN sold ON sale_month < g", f"g, {ADVERT_DEDUP_KEYS}")))}, {ridge()},
{score_rows_sql("SELECT sale_month AS g, * FROM sold")}
SELECT g AS sale_month, coalesce(size, 0) AS training_rows, count(prediction) AS evaluated_rows, avg(error) AS bias,
       {MSE} AS mse, {R2} AS r2_score
FROM months LEFT JOIN (SELECT g, count(*) AS size FROM train GROUP BY g) USING (g) LEFT JOIN evaluated USING (g)
GROUP BY g, size"""

_WITH_IDENTITY = """(SELECT g, f, i, j, v FROM equations WHERE j >= 0
                     UNION ALL SELECT g, f, i, -1 - j, (i = j)::DOUBLE FROM equations WHERE j >= 0)"""

LEAVE_ONE_OUT_PRICES = f"""{PRICE_MODEL}, {solve_equations_sql("inverse", _WITH_IDENTITY)},
pairs AS MATERIALIZED (SELECT row_id, a.i AS i, -1 - b.i AS j, a.x * b.x AS x
                       FROM design a JOIN design b USING (row_id) WHERE a.i >= 0 AND b.i >= 0),
leverages AS (SELECT row_id, sum(x * v) AS leverage FROM pairs JOIN inverse USING (i, j) GROUP BY row_id)
SELECT row_id, selling_price, prediction,
       if(count(*) OVER () > 1, selling_price - (selling_price - prediction) / (1 - leverage), NULL) AS loo_prediction,
       leverage
FROM fitted JOIN leverages USING (row_id)"""
