"""Schemas for the shop's input and stored tables."""

from dataclasses import replace

from tallyworks.functions.dates import CURRENT_UTC_DATE
from tallyworks.functions.numbers import BALANCE, MONEY, QUANTITY, REVENUE
from tallyworks.sources.specs import Check, Field, ForeignKey, TableSpec

STOCK_NOT_NEGATIVE = Check("stock_not_negative", "stock", "stock >= 0")

# Storage layouts match the access patterns: reports filter sales by day, and the till looks up products by name.
BY_DAY = "unix_date(sale_date)"
_BY_NAME = "xxhash64(product_name)"

_PRODUCT_FIELDS = (
    Field("product_id", "bigint", required=True),
    Field("product_name", "string", required=True),
    Field("price", MONEY, required=True),
)
_CATEGORY_TITLE = Field("category", "string", required=True)
_CATEGORY_ID = Field("category_id", "bigint", required=True)
_TILL_STATE_FIELDS = (
    Field("stock", BALANCE, required=True),
    Field("sold", BALANCE, default="0"),
    Field("last_request_id", "bigint"),
)

# The input product catalog.
PRODUCTS = TableSpec(
    "products",
    (*_PRODUCT_FIELDS, _CATEGORY_TITLE, Field("stock", QUANTITY, required=True)),
    key=("product_id",),
    checks=(STOCK_NOT_NEGATIVE,),
)

# The stored catalog of a shop initialized from existing data, whose ids must be preserved.
IMPORTED_PRODUCTS = TableSpec(
    PRODUCTS.name,
    (*_PRODUCT_FIELDS, _CATEGORY_TITLE, *_TILL_STATE_FIELDS),
    key=PRODUCTS.key,
    layout=_BY_NAME,
)

CATEGORIES = TableSpec(
    "categories", (_CATEGORY_ID, _CATEGORY_TITLE), key=("category_id",)
)

# The stored catalog of a new shop, which generates its own product and category ids.
SEEDED_PRODUCTS = TableSpec(
    PRODUCTS.name,
    (*_PRODUCT_FIELDS, _CATEGORY_ID, *_TILL_STATE_FIELDS),
    key=PRODUCTS.key,
    foreign_keys=(ForeignKey("category_id", CATEGORIES.name),),
    checks=PRODUCTS.checks,
    layout=_BY_NAME,
)

RECEIPTS = TableSpec(
    "receipts",
    (
        Field("receipt_id", "bigint", required=True),
        Field("sale_date", "date", default=CURRENT_UTC_DATE),
    ),
    key=("receipt_id",),
    layout=BY_DAY,
)

SALE_ITEMS = TableSpec(
    "sale_items",
    (
        Field("sale_id", "bigint", required=True),
        Field("receipt_id", "bigint", required=True),
        Field("product_id", "bigint", required=True),
        Field("quantity", QUANTITY, required=True),
        Field("unit_price", MONEY, required=True),
    ),
    key=("sale_id",),
    foreign_keys=(
        ForeignKey("receipt_id", RECEIPTS.name),
        ForeignKey("product_id", PRODUCTS.name),
    ),
)

# The receipt date is denormalized onto stored line items so that reports avoid a join to receipts.
DATED_SALE_ITEMS = replace(
    SALE_ITEMS.with_fields(Field("sale_date", "date")), layout=BY_DAY
)

# Raw purchase requests. ``requested_at`` is in UTC, and a request may be delivered twice.
SALE_REQUESTS = TableSpec(
    "sale_requests",
    (
        Field("request_id", "bigint", required=True),
        Field("requested_at", "timestamp_ntz", required=True),
        Field("product_name", "string"),
        Field("quantity_text", "string"),
    ),
    key=("request_id",),
)

# The outcome of every request. A request is late if a higher id was processed in an earlier batch.
LEDGER = TableSpec(
    "ledger",
    (
        Field("request_id", "bigint", required=True),
        Field("sale_date", "date", required=True),
        Field("status", "string", required=True),
        Field("product_id", "bigint"),
        Field("quantity", QUANTITY),
        Field("unit_price", MONEY),
        Field("stock_after", BALANCE),
        Field("receipt_id", "bigint"),
        Field("sale_id", "bigint"),
        Field("delivery", "int"),
        Field("is_late", "boolean"),
    ),
    key=("request_id",),
)

# Daily count and revenue of the sales posted by the till.
DAILY_REVENUE = TableSpec(
    "daily_takings",
    (Field("sale_date", "date"), Field("n_sales", "bigint"), Field("revenue", REVENUE)),
    key=("sale_date",),
    layout=BY_DAY,
)
