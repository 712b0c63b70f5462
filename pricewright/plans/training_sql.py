"""DuckDB reference SQL for the training queries."""

from pricewright.plans.shared_sql import (
    ADVERT_DEDUP_KEYS,
    CATEGORICAL,
    LISTING_COLUMNS,
    MSE,
    PREPARED_CARS,
    PRICE_MODEL,
    SCORED_TEST_ROWS,
    STOCK_NUMERIC,
    finite_or_null_sql,
    deduplicate_sql,
    preparation,
    ridge,
    score_rows_sql,
    training_rows,
)

TRAIN_PRICE_MODEL = f"""{PRICE_MODEL}
SELECT term, nullif(i, 0) - 1 AS feature_index, median, mean, scale, weight
FROM weights LEFT JOIN moments USING (column_name)"""

SCORE_LISTINGS = f"{SCORED_TEST_ROWS} SELECT row_id, prediction, reason FROM scored"

_LOGGED_RUNS = """(
    SELECT DISTINCT *, [entry FOR entry IN params IF entry.name = 'alpha'][1].value AS alpha FROM training_runs)"""

RECORD_TRAINING_RUN = f"""{PRICE_MODEL}
SELECT run_id, experiment, commit_id, alpha, if(isnan(r2_score), NULL, r2_score) AS r2_score,
       if(isnan(mse), NULL, mse) AS mse
FROM {_LOGGED_RUNS} WHERE run_id <> 'current'
UNION ALL SELECT 'current', 'Ridge best params', 'abc123', '506', r2_score, mse FROM quality"""

BEST_RUN_PER_EXPERIMENT = f"""
SELECT experiment, runs, finished_runs, best.run_id, best.commit_id, best.r2_score, best.alpha
FROM (SELECT experiment, count(*) AS runs, count(*) FILTER (isfinite(r2_score)) AS finished_runs,
             first(run ORDER BY r2_score DESC, started_at DESC, run_id) FILTER (isfinite(r2_score)) AS best
      FROM {_LOGGED_RUNS} run GROUP BY experiment)"""

_VALID_CONFIGS = """
    SELECT config_id AS f, if(regressor = 'ridge', coalesce(alpha, 506), 0) AS alpha,
           if(coalesce(fit_intercept, true), NULL, 'intercept') AS left_out
    FROM model_configs
    WHERE regressor = 'least_squares' OR (regressor = 'ridge' AND coalesce(isfinite(alpha) AND alpha >= 0, true))"""

TRAIN_CONFIGURED_RUNS = f"""{PREPARED_CARS}, {ridge(_VALID_CONFIGS)}
SELECT config_id, if(f IS NULL, 'invalid', 'ok') AS status, fits.alpha AS penalty, mse, r2_score
FROM model_configs LEFT JOIN (fits JOIN quality USING (f)) ON config_id = f"""

_STOCK_KEYS = f"""{ADVERT_DEDUP_KEYS}, dealer, town, colour, boot_space, {finite_or_null_sql("kerb_weight")},
                  accident_free, wheels, stocked_epoch"""
_STOCK_ROLES = (STOCK_NUMERIC, (*CATEGORICAL, "colour"))
_STOCK_ROWS = f"SELECT 0 AS g, * FROM {training_rows(deduplicate_sql('dealer_stock', _STOCK_KEYS), *_STOCK_ROLES)}"

TRAIN_CUSTOM_LAYOUT = f"""
WITH RECURSIVE {preparation(_STOCK_ROWS, *_STOCK_ROLES)}, {ridge(categorical=_STOCK_ROLES[1])}
SELECT term, weight, training_rows FROM weights, quality"""

_PARTS = (
    "SELECT 0 AS g, p_partkey AS row_id, p_retailprice AS selling_price, * FROM part"
)
_PART_ROLES = (("p_size",), ("p_brand", "p_type"))
_PART_ROWS = training_rows(
    deduplicate_sql(f"({_PARTS})", "p_name, p_brand, p_type, p_size"), *_PART_ROLES
)

TRAIN_AND_SCORE_ANY_TABLE = f"""
WITH RECURSIVE {preparation(_PART_ROWS, *_PART_ROLES)}, {ridge(categorical=_PART_ROLES[1])},
{score_rows_sql(_PARTS, *_PART_ROLES)}
SELECT p_partkey, row_id IN (SELECT row_id FROM train) AS trained_on, prediction FROM scored"""

_DEALERS = "SELECT dealer AS g, * FROM dealer_stock"
_DEALER_MODELS = f"""
WITH RECURSIVE sound AS {training_rows(deduplicate_sql(f"({_DEALERS} WHERE dealer IS NOT NULL)", f"g, {ADVERT_DEDUP_KEYS}"))},
{preparation("SELECT * FROM sound QUALIFY count(*) OVER (PARTITION BY g) >= 10")}, {ridge()}"""

MODEL_PER_DEALER = f"""{_DEALER_MODELS}
SELECT g AS dealer, (SELECT count(*) FROM sound WHERE sound.g = dealers.g) AS training_rows,
       features, intercept, year_weight, mse, r2_score
FROM (SELECT DISTINCT dealer AS g FROM dealer_stock WHERE dealer IS NOT NULL) dealers
LEFT JOIN quality USING (g)
LEFT JOIN (SELECT g, max(i) AS features, max(weight) FILTER (i = 0) AS intercept,
                  max(weight) FILTER (i = 1) AS year_weight
           FROM weights GROUP BY g) USING (g)"""

SCORE_PER_DEALER = f"""{_DEALER_MODELS}, {score_rows_sql(_DEALERS)}
SELECT row_id, prediction,
       if(batch.g IN (SELECT g FROM weights), reason, coalesce(batch.fault, 'no_group_model')) AS reason
FROM batch LEFT JOIN scored USING (row_id)"""

_VERSIONS = f"""(
    SELECT unnest([part, 3]) AS g, * REPLACE (row_number() OVER (ORDER BY part, row_id) AS row_id)
    FROM (SELECT 1 AS part, {LISTING_COLUMNS} FROM cars_train
          UNION ALL SELECT 2, {LISTING_COLUMNS} FROM dealer_stock))"""

_SCORED_BY_VERSION = f"""
WITH RECURSIVE {preparation(training_rows(deduplicate_sql(_VERSIONS, f"g, {ADVERT_DEDUP_KEYS}")))}, {ridge()},
{score_rows_sql("SELECT unnest([1, 2, 3]) AS g, * FROM cars_test")}"""

PREVIEW_PRICE_CHANGES = f"""{_SCORED_BY_VERSION}
SELECT fuel, count(*) AS row_count, count(candidate) FILTER (live IS NULL) AS newly_priced,
       count(live) FILTER (candidate IS NULL) AS newly_refused, avg(candidate - live) AS mean_change,
       max(abs(candidate - live)) AS largest_change,
       count(*) FILTER (abs(candidate - live) > 0.1 * abs(live)) AS large_changes
FROM (SELECT fuel, max(prediction) FILTER (g = 1) AS live, max(prediction) FILTER (g = 2) AS candidate
      FROM scored GROUP BY row_id, fuel)
GROUP BY fuel"""

RETRAIN_AND_PROMOTE = f"""{_SCORED_BY_VERSION},
common AS (SELECT * FROM evaluated QUALIFY count(*) OVER (PARTITION BY row_id) = 3),
tested AS (SELECT g, training_rows, count(prediction) AS evaluated_rows, {MSE} AS mse
           FROM quality LEFT JOIN common USING (g) GROUP BY ALL),
decided AS (
    SELECT *, g = 1 OR coalesce(mse < min(mse) OVER earlier, false) AS promoted
    FROM tested WINDOW earlier AS (ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT g AS version, * EXCLUDE (g), g = (SELECT max(g) FROM decided WHERE promoted) AS is_live FROM decided"""
