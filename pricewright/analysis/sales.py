"""Point-in-time joins between sale reports and listing feed events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.cars import ADVERT_COLUMNS
from pricewright.models.model import Model
from pricewright.operators.asof import AsOfJoinSide, asof_join
from pricewright.operators.medians import compute_group_order_statistic

# Lookback window for matching a sale to a listing event.
QUOTE_TTL = timedelta(days=30)

SALE_COLUMNS = ("report_id", "listing_id", "sold_at", "selling_price")


def quotes(events: DataFrame, model: Model) -> DataFrame:
    """Return the predicted price for each feed event, or null if the event cannot be scored."""
    return model.score(events).select(
        "listing_id", "event_time", "event_id", "prediction"
    )


def match_sales(reports: DataFrame, events: DataFrame) -> DataFrame:
    """Deduplicate sale reports and add `match`, the listing's latest event in the 30 days up to the sale."""
    sales = AsOfJoinSide(
        reports.select(*SALE_COLUMNS).distinct(), "sold_at", "report_id"
    )
    return asof_join(
        sales, AsOfJoinSide(events, "event_time", "event_id"), "listing_id", QUOTE_TTL
    )


def compute_price_index(sales: DataFrame) -> DataFrame:
    """Compute sale-to-quote price ratios per `sale_month` for sales matched to a positive quote from `quotes`.

    Quotes come from one fixed model, which controls for the mix of cars sold, so a trend in the ratios reflects
    the market. `median_ratio` is exact and robust to outlier quotes; `value_ratio` is the ratio of the totals.
    """
    quoted_df = sales.select(
        F.trunc("sold_at", "month").alias("sale_month"),
        "selling_price",
        "match.prediction",
    )
    ratios_df = (
        quoted_df.where(F.col("selling_price").isNotNull() & (F.col("prediction") > 0))
        .groupBy(
            "sale_month", (F.col("selling_price") / F.col("prediction")).alias("ratio")
        )
        .agg(F.count("*").alias("count"), F.sum("prediction").alias("quoted"))
    )
    value_ratio = (F.sum(F.col("ratio") * F.col("quoted")) / F.sum("quoted")).alias(
        "value_ratio"
    )
    monthly_df = compute_group_order_statistic(
        ratios_df, ["sale_month"], "ratio", aggregates=[value_ratio]
    )
    return monthly_df.selectExpr(
        "sale_month", "value_count as sales", "statistic as median_ratio", "value_ratio"
    )


def build_sales_training_rows(reports: DataFrame, events: DataFrame) -> DataFrame:
    """Build training rows with the advert columns as of each sale, the selling price and `sold_at`."""
    adverts_df = events.select("listing_id", "event_time", "event_id", *ADVERT_COLUMNS)
    matched_df = match_sales(
        reports.where(F.col("selling_price").isNotNull()), adverts_df
    )
    return matched_df.where(F.col("match").isNotNull()).select(
        F.col("report_id").alias("row_id"),
        "selling_price",
        "sold_at",
        *[f"match.{name}" for name in ADVERT_COLUMNS],
    )
