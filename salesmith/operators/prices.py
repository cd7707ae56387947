"""Price history: from when to when each product was sold at which price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmith.sinks.files import kept


def price_periods(sold: DataFrame) -> DataFrame:
    """Periods of one price per product: product_id, price, valid_from, valid_to and last_sale.

    ``sold`` has the units sold per product, date and price. A day's price is the
    one at which most units were sold, the lower of equals. It stays valid until
    the first day with another price; that day is valid_to, null for the newest
    period. last_sale is the product's last day with a sale.
    """
    best = F.max_by("price", F.struct("units", -F.col("price")))
    days = sold.groupBy("product_id", "date").agg(best.alias("price"))
    product = Window.partitionBy("product_id")
    by_day = product.orderBy("date")
    days = days.withColumn("last_sale", F.max("date").over(product)).withColumn("before", F.lag("price").over(by_day))
    changes = days.where(~F.col("price").eqNullSafe(F.col("before")))
    return changes.select("product_id", "price", F.col("date").alias("valid_from"), F.lead("date").over(by_day).alias("valid_to"), "last_sale")


def product_price_history(clean: DataFrame) -> DataFrame:
    """Every price period of every product with what was sold in it, also at other prices.

    Refunds and lines without a product are left out; every other line falls into
    exactly one period. Lines are folded to one row per product, day and price
    before they meet the periods, and the range join also goes by month, so that
    a product with a long history doesn't pair all its days with all its periods.
    """
    sold = (
        clean.where("quantity > 0 AND product_id IS NOT NULL")
        .groupBy("product_id", "date", "price")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"), F.sum("thb_amount").alias("thb"))
        .transform(kept)
    )
    first_month, last_month = (F.trunc(F.to_date(c), "month") for c in (F.col("valid_from"), F.coalesce("valid_to", "last_sale")))
    periods = price_periods(sold).withColumn("month", F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))))
    sales = sold.withColumnRenamed("price", "paid").withColumn("month", F.trunc(F.to_date("date"), "month"))
    inside = (F.col("date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("date") < F.col("valid_to")))
    met = sales.join(periods, ["product_id", "month"]).where(inside)
    return met.groupBy("product_id", "valid_from", "valid_to", "price").agg(
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.coalesce(F.sum(F.when(F.col("paid") != F.col("price"), F.col("units"))), F.lit(0)).alias("units_at_other_prices"),
        F.sum("thb").alias("revenue_thb"),
    )
