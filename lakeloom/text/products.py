"""Product-level review and sales metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if


def product_scorecard(
    catalog_df: DataFrame, scored_reviews_df: DataFrame, sales_df: DataFrame
) -> DataFrame:
    """Return one row per catalog product with its review sentiment, ratings and units sold.

    Reviews and sales are aggregated by product before the join to avoid skew from best-selling products.
    """
    review_stats_df = scored_reviews_df.groupBy("product_id").agg(
        count("*").alias("reviews"),
        count_if(col("score") < 0).alias("negative_reviews"),
        avg("score").alias("avg_score"),
        avg("stars").alias("avg_stars"),
    )
    units_sold_df = sales_df.groupBy("product_id").agg(
        F.sum("units_sold").alias("units_sold")
    )
    scorecard_df = (
        catalog_df.select("product_id")
        .join(review_stats_df, "product_id", "left")
        .join(units_sold_df, "product_id", "left")
    )
    return scorecard_df.fillna(0, ["reviews", "negative_reviews", "units_sold"])
