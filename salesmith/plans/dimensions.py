"""Bring published sales up to date after product or customer rows changed.

Dimension rows give a clean line nothing but its names and its country. So the
published rows are joined to the current dimensions again, without reading or
cleaning any source line, and only months with a changed row are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmith.config import CLEAN_COLUMNS
from salesmith.functions.columns import month_text
from salesmith.operators.enrich import first_products, first_shoppers
from salesmith.sinks import lake
from salesmith.sinks.files import kept

MONTH = "sale_month"
NAMES = {"product_name": "ProductName", "customer_country": "Country", "customer_name": "Name"}


def publish_by_month(clean: DataFrame, lake_root: str) -> lake.Version:
    """Publish clean sales as a lake table that can be refreshed month by month."""
    return lake.publish_parts(clean.withColumn(MONTH, month_text("date")), lake_root, MONTH)


def refresh_dimensions(products: DataFrame, shoppers: DataFrame, lake_root: str) -> DataFrame:
    """Give the published sales their current names and countries; lines and changed_lines of every month.

    Readers keep the old version until all changed months are written. Months
    without a changed line keep their files, and without any there is no new version.
    """
    spark = products.sparkSession
    products = first_products(products).select(F.col("ProductNo").alias("product_id"), "ProductName")
    shoppers = first_shoppers(shoppers).select(F.col("CustomerNo").alias("customer_id"), "Name", "Country")
    joined = lake.read_version(spark, lake_root).join(products, "product_id", "left").join(shoppers, "customer_id", "left")
    same = [F.col(old).eqNullSafe(F.col(new)) for old, new in NAMES.items()]
    refreshed = joined.select(
        *[F.col(NAMES.get(c, c)).alias(c) for c in CLEAN_COLUMNS], month_text("date").alias(MONTH), (~(same[0] & same[1] & same[2])).alias("changed")
    ).transform(kept)
    report = refreshed.groupBy(F.col(MONTH).alias("month")).agg(F.count(F.lit(1)).alias("lines"), F.count_if("changed").alias("changed_lines")).transform(kept)
    months = [r["month"] for r in report.where("changed_lines > 0").collect()]  # one value for each calendar month
    if months:
        lake.publish_parts(refreshed.where(F.col(MONTH).isin(months)).drop("changed"), lake_root, MONTH, months)
    return report
