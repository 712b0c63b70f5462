"""DuckDB reference SQL that computes the final results of the streaming queries in batch over the full tables."""

from pricewright.plans.shared_sql import (
    ADVERT_DEDUP_KEYS,
    CATEGORICAL,
    MATCHED_SALES,
    PRICE_MODEL,
    SCORED_EVENTS,
    unpivot_sql,
    score_rows_sql,
    solve_equations_sql,
)

STREAM_SCORE_FEED = (
    f"{SCORED_EVENTS} SELECT event_id, listing_id, prediction, reason FROM scored"
)

STREAM_DEDUP_KEEP_FIRST = f"""
SELECT first(event_id ORDER BY event_time, event_id) AS event_id,
       first(listing_id ORDER BY event_time, event_id) AS listing_id, count(DISTINCT event_id) AS event_count
FROM listing_feed GROUP BY {ADVERT_DEDUP_KEYS}"""

STREAM_CURRENT_PRICES = f"""{SCORED_EVENTS}
SELECT listing_id, event_id, prediction, reason FROM scored
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY event_time DESC, event_id DESC) = 1"""

STREAM_INPUT_HEALTH = f"""{SCORED_EVENTS}
SELECT event_time::DATE AS event_day, count(*) AS event_count, count(prediction) AS priced,
       count(*) FILTER (reason = 'malformed_measurement') AS malformed_measurement,
       count(*) FILTER (reason = 'missing_category') AS missing_category,
       count(*) FILTER (reason = 'unseen_level') AS unseen_level,
       count(prediction) FILTER (year + km_driven + mileage + engine + max_power + seats IS NULL) AS imputed,
       count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS late
FROM scored GROUP BY event_day"""

STREAM_FEATURE_DRIFT = f"""{SCORED_EVENTS}
SELECT event_time::DATE - days::INT AS window_start, column_name, count(*) AS event_count, avg(z) AS mean_z,
       sqrt(avg(z * z)) AS rms_z, count(*) FILTER (abs(z) > 3) AS extreme_count
FROM scored JOIN z_scores USING (row_id), range(7) earlier(days) WHERE prediction IS NOT NULL GROUP BY ALL"""

STREAM_NEW_LEVELS = f"""{SCORED_EVENTS}
SELECT column_name, level, count(*) AS event_count, count(DISTINCT listing_id) AS listing_count,
       first(event_id ORDER BY event_time, event_id) AS first_event_id, min(event_time)::DATE AS first_day
FROM (SELECT event_id, listing_id, event_time, {unpivot_sql(CATEGORICAL, "level")} FROM batch)
ANTI JOIN levels USING (column_name, level) WHERE level IS NOT NULL GROUP BY ALL"""

STREAM_MATCH_SALES = f"""{SCORED_EVENTS}
SELECT report_id, event_id, selling_price, prediction FROM {MATCHED_SALES} LEFT JOIN scored USING (event_id)"""

STREAM_REFIT_MODEL = f"""{PRICE_MODEL}, {score_rows_sql("SELECT 0 AS g, * FROM dealer_stock")},
added AS MATERIALIZED (
    SELECT * FROM (SELECT row_id, place AS i, z AS x FROM z_scores
                   UNION ALL SELECT row_id, i, 1 FROM known
                   UNION ALL SELECT row_id, unnest([0, -1]), unnest([1, selling_price]) FROM batch)
    SEMI JOIN evaluated USING (row_id)),
enlarged AS (
    SELECT g, f, i, j, v + coalesce(more, 0) AS v FROM equations
    LEFT JOIN (SELECT a.i AS i, b.i AS j, fsum(a.x * b.x) AS more FROM added a JOIN added b USING (row_id) GROUP BY ALL)
    USING (i, j)),
{solve_equations_sql("refit", "enlarged")}
SELECT term, v AS weight, (SELECT count(*) FROM train) + (SELECT count(*) FROM evaluated) AS training_rows
FROM refit JOIN terms USING (i) WHERE j = -1"""
