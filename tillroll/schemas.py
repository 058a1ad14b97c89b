"""Schemas of the raw tables and of the stored retail tables.

Raw tables are read with explicit schemas so that a file with another column
order or type fails loudly instead of binding silently.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STORES = _struct(("store_id", IntegerType()), ("city", StringType()), ("email", StringType()))

PRODUCTS = _struct(
    ("product_id", LongType()),
    ("description", StringType()),
    ("price", MONEY),
    ("category", StringType()),
    ("max_qty", IntegerType()),
)

RAW_MEMBERS = _struct(
    ("member_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("store_id", IntegerType()),
    ("reg_date", StringType()),
)

MEMBERS = _struct(
    ("member_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("store_id", IntegerType()),
    ("reg_date", DateType()),
)

TRAN_HDR = _struct(
    ("tran_id", StringType()),
    ("store_id", IntegerType()),
    ("member_id", LongType()),
    ("tran_dt", DateType()),
)

TRAN_DTL = _struct(
    ("tran_id", StringType()),
    ("product_id", LongType()),
    ("qty", IntegerType()),
    ("amt", MONEY),
    ("tran_dt", DateType()),
)

DAILY_HDR = _struct(
    ("delivery", StringType()),
    ("tran_id", StringType()),
    ("store_id", StringType()),
    ("member_id", StringType()),
    ("tran_dt", StringType()),
)

DAILY_DTL = _struct(
    ("delivery", StringType()),
    ("tran_id", StringType()),
    ("product_id", StringType()),
    ("qty", StringType()),
    ("amt", StringType()),
    ("tran_dt", StringType()),
)

TYPED_DAILY_HDR = _struct(
    ("delivery", StringType()),
    ("tran_id", StringType()),
    ("store_id", IntegerType()),
    ("member_id", LongType()),
    ("tran_dt", DateType()),
    ("conform_ok", BooleanType()),
)

TYPED_DAILY_DTL = _struct(
    ("delivery", StringType()),
    ("tran_id", StringType()),
    ("product_id", LongType()),
    ("qty", IntegerType()),
    ("amt", MONEY),
    ("tran_dt", DateType()),
    ("conform_ok", BooleanType()),
)

# Raw tables as they arrive, by file name.
RAW = {
    "stores": STORES,
    "products": PRODUCTS,
    "members": RAW_MEMBERS,
    "tran_hdr": TRAN_HDR,
    "tran_dtl": TRAN_DTL,
    "daily_hdr": DAILY_HDR,
    "daily_dtl": DAILY_DTL,
}

# Primary key of each raw table that has one.
PRIMARY_KEYS = {
    "stores": "store_id",
    "products": "product_id",
    "members": "member_id",
    "tran_hdr": "tran_id",
}

# Longest text a stored string column may hold, in characters.
MAX_TEXT = 255
