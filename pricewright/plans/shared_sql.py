"""Shared SQL fragments for the DuckDB reference queries that the tests compare Spark results against.

They implement the definitions directly, row by row, and share no code with the Spark jobs. Every table has a
training set ID column `g`, and fits have a fit ID column `f`, so one statement can compute many models.
"""

from collections.abc import Sequence

NUMERIC = ("year", "km_driven", "mileage", "engine", "max_power", "seats")
CATEGORICAL = ("fuel", "transmission", "owner")
MEASUREMENTS = ("mileage", "engine", "max_power")
STOCK_NUMERIC = (
    *NUMERIC,
    "boot_space",
    "kerb_weight",
    "accident_free",
    "wheels",
    "stocked_epoch",
)
STOCK_CATEGORICAL = (*CATEGORICAL, "dealer", "town", "colour")

# SQL expressions that strip the unit suffix from each measurement.
_STRIPPED_MEASUREMENTS = {
    "mileage": "rtrim(rtrim(mileage, ' kmpl'), ' km/kg')",
    "engine": "rtrim(engine, ' CC')",
    "max_power": "rtrim(max_power, ' bhp')",
    "boot_space": "rtrim(boot_space, ' L')",
}
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def finite_or_null_sql(expr: str) -> str:
    """Build SQL that casts an expression to double, replacing non-finite values with null."""
    return f"CASE WHEN isfinite(({expr})::DOUBLE) THEN ({expr})::DOUBLE END"


ADVERT_COLUMNS = "name, year, km_driven, fuel, transmission, owner, mileage, engine, max_power, torque"
ADVERT_DEDUP_KEYS = f"{ADVERT_COLUMNS}, {finite_or_null_sql('seats')}"
LISTING_COLUMNS = f"row_id, selling_price, {ADVERT_COLUMNS}, seats"


def deduplicate_sql(source: str, keys: str = ADVERT_DEDUP_KEYS) -> str:
    """Build a subquery that deduplicates on `keys`, keeping the row with the lowest row_id."""
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY row_id) = 1)"


def parse_rows_sql(
    source: str,
    numeric: Sequence[str] = NUMERIC,
    categorical: Sequence[str] = CATEGORICAL,
) -> str:
    """Build a subquery that parses numeric columns as doubles and validates each row.

    Adds `raw_` and `bad_` columns for each measurement, and a `fault` column with the validation error, if any.
    """
    measurement_columns = [name for name in numeric if name in _STRIPPED_MEASUREMENTS]
    value_exprs = {name: name for name in numeric}
    validation_exprs = []
    for name in measurement_columns:
        text = f"trim({_STRIPPED_MEASUREMENTS[name]}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
        value_exprs[name] = (
            f"CASE WHEN regexp_full_match({text}, '{DECIMAL_PATTERN}') THEN TRY_CAST({text} AS DOUBLE) END"
        )
        is_present = (
            f"coalesce({text} <> '', false)"
            if name == "max_power"
            else f"{name} IS NOT NULL"
        )
        validation_exprs.append(
            f", {name} AS raw_{name}, ({is_present}) AND {finite_or_null_sql(value_exprs[name])} IS NULL AS bad_{name}"
        )
    return f"""(
        SELECT *, CASE WHEN {" OR ".join(["false", *(f"bad_{name}" for name in measurement_columns)])} THEN 'malformed_measurement'
                       WHEN {" OR ".join(f"{name} IS NULL" for name in categorical)} THEN 'missing_category'
                  END AS fault
        FROM (SELECT * REPLACE ({", ".join(f"{finite_or_null_sql(expr)} AS {name}" for name, expr in value_exprs.items())})
                     {"".join(validation_exprs)}
              FROM {source}))"""


def unpivot_sql(columns: Sequence[str], value_column: str, template: str = "{}") -> str:
    """Build select expressions that unpivot columns into rows of `place`, `column_name` and the given value column."""
    values = ", ".join(template.format(name) for name in columns)
    position_expr = f"unnest(range(1, {len(columns) + 1})) AS place"
    return f"{position_expr}, unnest({list(columns)}) AS column_name, unnest([{values}]) AS {value_column}"


def training_rows(
    source: str,
    numeric: Sequence[str] = NUMERIC,
    categorical: Sequence[str] = CATEGORICAL,
) -> str:
    """Build a subquery that selects the parsed rows that pass validation."""
    return f"(SELECT * FROM {parse_rows_sql(source, numeric, categorical)} WHERE fault IS NULL)"


def preparation(
    train: str,
    numeric: Sequence[str] = NUMERIC,
    categorical: Sequence[str] = CATEGORICAL,
) -> str:
    """Build the preprocessing CTEs: `train`, imputed `numbers`, their `moments` and the category `levels`."""
    return f"""
    train AS MATERIALIZED ({train}),
    unfilled AS (SELECT g, row_id, {unpivot_sql([*numeric, "selling_price"], "value", finite_or_null_sql("{0}"))} FROM train),
    medians AS (SELECT g, place, median(value) AS median FROM unfilled GROUP BY ALL),
    numbers AS MATERIALIZED (
        SELECT g, row_id, place, column_name, median, {_IMPUTED_VALUE} AS value
        FROM unfilled JOIN medians USING (g, place)
        WHERE g NOT IN (SELECT g FROM medians WHERE median IS NULL)),
    moments AS MATERIALIZED (
        SELECT g, place, column_name, median,
               if(min(value) = max(value), min(value), avg(value)) AS mean,
               if(min(value) = max(value), 1, stddev_pop(value)) AS scale
        FROM numbers WHERE column_name <> 'selling_price' GROUP BY ALL),
    levels AS MATERIALIZED (
        SELECT *, {len(numeric)} + row_number() OVER w AS i, lead(1) OVER w IS NOT NULL AS has_indicator
        FROM (SELECT DISTINCT * FROM (SELECT g, {unpivot_sql(categorical, "level")} FROM train))
        WHERE g IN (SELECT g FROM moments)
        WINDOW w AS (PARTITION BY g ORDER BY place, level))"""


_IMPUTED_VALUE = "if(column_name IN ('engine', 'seats'), trunc(coalesce(value, median)), coalesce(value, median))"

STANDARD_FIT = "SELECT 0 AS f, 506 AS alpha, NULL::VARCHAR AS left_out"


def ridge(fits: str = STANDARD_FIT, categorical: Sequence[str] = CATEGORICAL) -> str:
    """Build the ridge `weights` and `quality` CTEs, solving the normal equations by Gauss-Jordan elimination.

    Index 0 is the intercept and -1 is the target. A fit can exclude one column, or 'intercept', by naming it in
    `left_out`. A near-zero pivot indicates a collinear feature, which gets weight 0.
    """
    return f"""
    fits AS ({fits}),
    terms AS MATERIALIZED (
        SELECT DISTINCT g, 0 AS i, 'intercept' AS column_name, 'intercept' AS term FROM moments
        UNION ALL SELECT g, place, column_name, column_name FROM moments
        UNION ALL SELECT g, i, column_name, column_name || '_' || level FROM levels WHERE has_indicator),
    design AS MATERIALIZED (
        SELECT g, row_id, 0 AS i, 1::DOUBLE AS x FROM train
        UNION ALL SELECT g, row_id, place, (value - mean) / scale FROM numbers JOIN moments USING (g, place)
        UNION ALL SELECT g, row_id, i, 1 FROM (SELECT g, row_id, {unpivot_sql(categorical, "level")} FROM train)
                  JOIN levels USING (g, place, level) WHERE has_indicator
        UNION ALL SELECT g, row_id, -1, value FROM numbers WHERE column_name = 'selling_price'),
    products AS (SELECT g, a.i AS i, b.i AS j, fsum(a.x * b.x) AS v
                 FROM design a JOIN design b USING (g, row_id) GROUP BY ALL),
    kept AS (SELECT g, f, alpha, i FROM terms, fits WHERE column_name IS DISTINCT FROM left_out),
    equations AS MATERIALIZED (
        SELECT g, f, i, j, coalesce(v, 0) + if(i = j AND i > 0, alpha, 0) AS v
        FROM kept JOIN (SELECT g, f, i AS j FROM kept UNION SELECT g, f, -1 FROM kept) USING (g, f)
        LEFT JOIN products USING (g, i, j)),
    {solve_equations_sql("solution", "equations")},
    weights AS MATERIALIZED (
        SELECT g, f, i, column_name, term, v AS weight FROM solution JOIN terms USING (g, i) WHERE j = -1),
    fitted AS MATERIALIZED (
        SELECT g, f, row_id, prediction, x AS selling_price
        FROM (SELECT g, f, row_id, sum(x * weight) AS prediction FROM design JOIN weights USING (g, i) GROUP BY ALL)
        JOIN design USING (g, row_id) WHERE i = -1),
    quality AS (SELECT g, f, count(*) AS training_rows, {MSE} AS mse, {R2} AS r2_score FROM fitted GROUP BY g, f)"""


def solve_equations_sql(cte_name: str, equations: str) -> str:
    """Build a CTE that row-reduces each fit's equations. Columns with a negative `j` are right-hand sides."""
    return f"""
    {cte_name}_steps(g, f, step, i, j, v) AS (
        SELECT g, f, 0, i, j, v FROM {equations}
        UNION ALL
        SELECT g, f, step + 1, i, j,
               CASE WHEN coalesce(pivot_value, 0) < 1e-6 THEN if(i = step, 0, v)
                    WHEN i = step THEN v / pivot_value ELSE v - in_column * in_row / pivot_value END
        FROM (SELECT *, max(if(i = step, v, NULL)) OVER (PARTITION BY g, f, j) AS in_row,
                        max(if(j = step, v, NULL)) OVER (PARTITION BY g, f, i) AS in_column,
                        max(if(i = step AND j = step, v, NULL)) OVER (PARTITION BY g, f) AS pivot_value,
                        max(i) OVER (PARTITION BY g, f) AS last_step
              FROM {cte_name}_steps)
        WHERE step <= last_step),
    {cte_name} AS (SELECT * FROM {cte_name}_steps QUALIFY step = max(step) OVER (PARTITION BY g, f))"""


def score_rows_sql(
    source: str,
    numeric: Sequence[str] = NUMERIC,
    categorical: Sequence[str] = CATEGORICAL,
) -> str:
    """Build the `z_scores`, `effects` and `scored` CTEs for raw rows that have `g` and `row_id` columns."""
    return f"""
    batch AS MATERIALIZED {parse_rows_sql(f"({source})", numeric, categorical)},
    z_scores AS MATERIALIZED (
        SELECT g, row_id, place, column_name, value IS NULL AS is_filled, {_IMPUTED_VALUE} AS filled,
               ({_IMPUTED_VALUE} - mean) / scale AS z
        FROM (SELECT g, row_id, {unpivot_sql(numeric, "value")} FROM batch) JOIN moments USING (g, place, column_name)),
    known AS MATERIALIZED (
        SELECT * FROM (SELECT g, row_id, {unpivot_sql(categorical, "level")} FROM batch)
        JOIN levels USING (g, place, column_name, level)),
    effects AS MATERIALIZED (
        SELECT g, f, row_id, i, inputs.column_name, x * coalesce(weight, 0) AS effect
        FROM (SELECT * FROM fits, (SELECT g, row_id, place AS i, column_name, z AS x FROM z_scores
                                   UNION ALL SELECT g, row_id, i, column_name, 1 FROM known
                                   UNION ALL SELECT g, row_id, 0, 'intercept', 1 FROM batch)) inputs
        LEFT JOIN weights USING (g, f, i)),
    scored AS MATERIALIZED (
        SELECT *, coalesce(fault, if(is_known, NULL, 'unseen_level')) AS reason,
               if(fault IS NULL AND is_known, total, NULL) AS prediction
        FROM batch JOIN (SELECT g, f, row_id, sum(effect ORDER BY i) AS total,
                                count(*) = {len(numeric) + len(categorical) + 1} AS is_known
                         FROM effects GROUP BY g, f, row_id) USING (g, row_id)),
    evaluated AS (SELECT *, prediction - selling_price AS error FROM scored WHERE error IS NOT NULL)"""


MSE = "avg((prediction - selling_price) ** 2)"
R2 = f"""CASE WHEN count(prediction) < 2 THEN NULL
              WHEN min(selling_price) = max(selling_price) THEN ({MSE} < 1e-12)::DOUBLE
              ELSE 1 - {MSE} / var_pop(selling_price) END"""

CAR_TRAINING_ROWS = (
    f"SELECT 0 AS g, * FROM {training_rows(deduplicate_sql('cars_train'))}"
)
PREPARED_CARS = f"WITH RECURSIVE {preparation(CAR_TRAINING_ROWS)}"
PRICE_MODEL = f"{PREPARED_CARS}, {ridge()}"
TEST_ROWS = "SELECT 0 AS g, * FROM cars_test"
SCORED_TEST_ROWS = f"{PRICE_MODEL}, {score_rows_sql(TEST_ROWS)}"
SCORED_EVENTS = f"{PRICE_MODEL}, {score_rows_sql('SELECT DISTINCT 0 AS g, event_id AS row_id, * FROM listing_feed')}"

MATCHED_SALES = """(
    SELECT report_id, sold_at, selling_price, event_id
    FROM (SELECT DISTINCT * FROM sale_reports) sale
    LEFT JOIN listing_feed event
      ON sale.listing_id = event.listing_id AND event_time BETWEEN sold_at - INTERVAL 720 HOUR AND sold_at
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY event_time DESC, event_id DESC) = 1)"""
