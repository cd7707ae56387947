"""Declared schemas of every source table.

Sources are always read with these schemas, never inferred, so a drifting
file fails loudly instead of silently changing types downstream.
"""

from pyspark.sql import types as T

TXN_LINES = T.StructType(
    [
        T.StructField("LineSeq", T.LongType()),
        T.StructField("TransactionNo", T.StringType()),
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("ProductNo", T.StringType()),
        T.StructField("CustomerNo", T.DoubleType()),
        T.StructField("Price", T.DoubleType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("LoadedAt", T.TimestampNTZType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("ProductNo", T.StringType()),
        T.StructField("ProductName", T.StringType()),
    ]
)

SHOPPERS = T.StructType(
    [
        T.StructField("CustomerNo", T.DoubleType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)

RATE_PAYLOADS = T.StructType(
    [
        T.StructField("FetchId", T.LongType()),
        T.StructField("FetchedAt", T.TimestampNTZType()),
        T.StructField("HttpStatus", T.IntegerType()),
        T.StructField("Body", T.StringType()),
    ]
)

TXN_RESTATEMENTS = T.StructType(
    [
        T.StructField("BatchNo", T.LongType()),
        T.StructField("BatchAt", T.TimestampNTZType()),
        T.StructField("TransactionNo", T.StringType()),
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("ProductNo", T.StringType()),
        T.StructField("CustomerNo", T.DoubleType()),
        T.StructField("Price", T.DoubleType()),
        T.StructField("Quantity", T.LongType()),
    ]
)

RESTATEMENT_LANDINGS = T.StructType(
    [T.StructField("DeliveryNo", T.LongType()), T.StructField("DeliveredAt", T.TimestampNTZType()), *TXN_RESTATEMENTS.fields]
)

FLAT_EXPORT = T.StructType(
    [
        T.StructField("TransactionNo", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("ProductNo", T.StringType()),
        T.StructField("ProductName", T.StringType()),
        T.StructField("Price", T.StringType()),
        T.StructField("Quantity", T.StringType()),
        T.StructField("CustomerNo", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)

SOURCE_SCHEMAS = {
    "txn_lines": TXN_LINES,
    "products": PRODUCTS,
    "shoppers": SHOPPERS,
    "rate_payloads": RATE_PAYLOADS,
    "txn_restatements": TXN_RESTATEMENTS,
    "restatement_landings": RESTATEMENT_LANDINGS,
    "flat_export": FLAT_EXPORT,
}

RATES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("gbp_thb", T.DoubleType()),
    ]
)

CLEAN_SALES = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("customer_country", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("thb_amount", T.DoubleType()),
    ]
)
