"""DuckDB SQL reference implementations of the cleaning queries."""

from pricewright.plans.shared_sql import (
    ADVERT_DEDUP_KEYS,
    CATEGORICAL,
    MEASUREMENTS,
    PREPARED_CARS,
    unpivot_sql,
    finite_or_null_sql,
    deduplicate_sql,
    parse_rows_sql,
)

_PROFILE = """
SELECT '{table}' AS table_name, column_name,
       CASE WHEN column_name = 'selling_price' THEN 'target' WHEN column_name IN ('name', 'torque') THEN 'dropped'
            WHEN column_name IN ('mileage', 'engine', 'max_power') THEN 'measurement'
            WHEN column_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS role,
       count(row_id) AS table_rows, (count(*) OVER ())::INT AS table_columns,
       count(row_id) FILTER (value IS NULL OR (column_type = 'DOUBLE' AND value IN ('nan', '-nan', 'inf', '-inf')))
           AS missing_rows,
       missing_rows > 0 AS has_missing
FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
     UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
RIGHT JOIN (DESCRIBE {table}) USING (column_name)
WHERE column_name <> 'row_id'
GROUP BY column_name, column_type"""

COLUMN_PROFILE = " UNION ALL ".join(
    _PROFILE.format(table=name) for name in ("cars_train", "cars_test", "dealer_stock")
)

DEDUP_EXACT = f"""
SELECT min(row_id) AS row_id, name, selling_price, count(*) AS copies
FROM cars_train GROUP BY selling_price, {ADVERT_DEDUP_KEYS}"""

DEDUP_KEEP_FIRST = f"""
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS new_row_id,
       * EXCLUDE (row_id) REPLACE ({finite_or_null_sql("seats")} AS seats)
FROM {deduplicate_sql("cars_train")}"""

CLEAN_MEASUREMENTS = f"""
SELECT row_id, mileage, engine, max_power,
       nullif(concat_ws(',', if(bad_mileage, 'mileage', NULL), if(bad_engine, 'engine', NULL),
                        if(bad_max_power, 'max_power', NULL)), '') AS malformed_columns
FROM {parse_rows_sql("cars_train")}"""

PREPARE_TRAINING_ROWS = f"""{PREPARED_CARS}
SELECT row_id, x[1] AS year, x[2] AS km_driven, x[3] AS mileage, x[4]::BIGINT AS engine, x[5] AS max_power,
       x[6]::BIGINT AS seats, fuel, transmission, owner, x[7] AS selling_price
FROM train JOIN (SELECT row_id, list(value ORDER BY place) AS x FROM numbers GROUP BY row_id) USING (row_id)"""

TRACE_TRAINING_ROWS = f"""
SELECT row_id, if(repeat_of IS NULL, coalesce(fault, 'trained'), 'repeat') AS outcome, repeat_of,
       CASE WHEN repeat_of IS NOT NULL THEN NULL
            {" ".join(f"WHEN bad_{name} THEN '{name}'" for name in MEASUREMENTS)}
            {" ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in CATEGORICAL)} END AS column_name
FROM {parse_rows_sql("cars_train")}
JOIN (SELECT row_id, nullif(min(row_id) OVER (PARTITION BY {ADVERT_DEDUP_KEYS}), row_id) AS repeat_of FROM cars_train)
USING (row_id)"""

_BOTH_TABLES = """(SELECT 'cars_train' AS table_name, * FROM cars_train
                   UNION ALL BY NAME SELECT 'cars_test' AS table_name, * FROM cars_test)"""
_READINGS = unpivot_sql(
    MEASUREMENTS, "reading", "{{text: raw_{0}, value: {0}, bad: bad_{0}}}"
)

VALIDATE_LISTINGS = f"""{PREPARED_CARS}
SELECT table_name, row_id, column_name, 'malformed_measurement' AS fault, reading.text AS raw_value
FROM (SELECT table_name, row_id, {_READINGS} FROM {parse_rows_sql(_BOTH_TABLES)}) WHERE reading.bad
UNION ALL
SELECT table_name, row_id, column_name, if(level IS NULL, 'missing_category', 'unseen_level'), level
FROM (SELECT table_name, row_id, {unpivot_sql(CATEGORICAL, "level")} FROM {_BOTH_TABLES})
ANTI JOIN levels USING (column_name, level)
WHERE level IS NULL OR table_name = 'cars_test'"""

UNIT_CENSUS = f"""
SELECT column_name, trim(regexp_extract(reading.text, '[^0-9]*$'), ' ') AS unit, count(*) AS row_count,
       count_if(reading.bad)::BIGINT AS malformed_rows,
       min(reading.value) AS min_value, avg(reading.value) AS mean_value, max(reading.value) AS max_value
FROM (SELECT {_READINGS} FROM {parse_rows_sql("cars_train")}) WHERE reading.text IS NOT NULL GROUP BY ALL"""

CONFLICTING_PRICES = f"""
SELECT min(row_id) AS kept_row_id, first(selling_price ORDER BY row_id) AS kept_price, count(*) AS copies,
       count(DISTINCT selling_price) AS distinct_prices, min(selling_price) AS min_price,
       max(selling_price) AS max_price, median(selling_price::DOUBLE) AS median_price
FROM cars_train GROUP BY {ADVERT_DEDUP_KEYS} HAVING distinct_prices > 1"""

SUGGEST_LEVEL_FIXES = f"""
SELECT *, first(level) OVER variants AS suggested_level, first(train_rows) OVER variants AS suggested_rows
FROM (SELECT column_name, level, count(*) FILTER (table_name = 'cars_train') AS train_rows,
             count(*) FILTER (table_name = 'cars_test') AS test_rows
      FROM (SELECT table_name, {unpivot_sql(CATEGORICAL, "level")} FROM {_BOTH_TABLES}) GROUP BY ALL)
WINDOW variants AS (PARTITION BY column_name, lower(trim(level, ' ')) ORDER BY train_rows DESC, level)
QUALIFY level <> suggested_level AND suggested_rows > 0"""

SUSPECT_PRICES = f"""
SELECT row_id, name, year, selling_price::DOUBLE AS selling_price,
       median(selling_price::DOUBLE) OVER peers AS peer_median, count(*) OVER peers AS peer_rows
FROM {deduplicate_sql("cars_train")} WHERE name IS NOT NULL AND year IS NOT NULL AND selling_price IS NOT NULL
WINDOW peers AS (PARTITION BY name, year)
QUALIFY selling_price > 5 * peer_median OR 5 * selling_price < peer_median"""

MERGE_TRAINING_BATCH = f"""
SELECT row_number() OVER (ORDER BY table_name DESC, row_id) - 1 AS new_row_id, table_name AS source,
       row_id, selling_price
FROM (SELECT * FROM {_BOTH_TABLES} WHERE table_name = 'cars_train' OR selling_price IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY {ADVERT_DEDUP_KEYS} ORDER BY table_name DESC, row_id) = 1)"""
