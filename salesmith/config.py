"""Constants shared by the whole library.

Defaults here mirror the behaviour of the daily sales job the library
rebuilds; every function that uses one also takes it as a parameter.
"""

# Rate used for a sale whose day has no usable feed rate.
FALLBACK_RATE = 42.0

# Collations for matching product codes: byte for byte, or ignoring case.
EXACT = "UTF8_BINARY"
IGNORING_CASE = "UTF8_LCASE"

# Natural key of a clean sales line: one row per order and product.
DEDUP_KEYS = ("TransactionNo", "ProductNo")

# The 11 published columns, in order.
CLEAN_COLUMNS = (
    "transaction_id",
    "date",
    "product_id",
    "price",
    "quantity",
    "customer_id",
    "product_name",
    "customer_country",
    "customer_name",
    "total_amount",
    "thb_amount",
)

# The staged extract: one row per source line and dimension match.
EXTRACT_COLUMNS = (
    "line_seq",
    "transaction_id",
    "date",
    "product_id",
    "price",
    "quantity",
    "customer_id",
    "product_name",
    "customer_country",
    "customer_name",
    "total_amount",
    "join_date",
)

# Text layout of dates in the published table and in the staged extract.
DAY_FORMAT = "yyyy-MM-dd"

# Date layout of the flat text export.
FLAT_DATE_FORMAT = "M/d/yyyy"
