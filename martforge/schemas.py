"""Table schemas of the warehouse: stage inputs, prod snapshots and mart outputs.

Money stays decimal end to end; times are timestamps without zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(14, 2)
MONEY_SUM = DecimalType(24, 2)
LIST_PRICE = DecimalType(10, 2)

# Maximum length of stored text columns in the stage tables.
MAX_TEXT_LENGTH = 100


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


USER_ORDER_LOG = _struct(
    ("id", LongType(), False),
    ("uniq_id", StringType(), True),
    ("date_time", TimestampNTZType(), True),
    ("city_id", IntegerType(), True),
    ("city_name", StringType(), True),
    ("customer_id", LongType(), True),
    ("first_name", StringType(), True),
    ("item_id", IntegerType(), True),
    ("item_name", StringType(), True),
    ("last_name", StringType(), True),
    ("payment_amount", MONEY, True),
    ("quantity", LongType(), True),
)

USER_ACTIVITY_LOG = _struct(
    ("id", LongType(), False),
    ("uniq_id", StringType(), True),
    ("date_time", TimestampNTZType(), True),
    ("action_id", LongType(), True),
    ("customer_id", LongType(), True),
    ("quantity", LongType(), True),
)

CUSTOMER_RESEARCH = _struct(
    ("date_id", TimestampNTZType(), True),
    ("category_id", IntegerType(), True),
    ("geo_id", IntegerType(), True),
    ("sales_qty", IntegerType(), True),
    ("sales_amt", MONEY, True),
)

PRICE_LOG = _struct(
    ("datetime", TimestampNTZType(), True),
    ("category_id", IntegerType(), True),
    ("category_name", StringType(), True),
    ("item_id", IntegerType(), True),
    ("price", LIST_PRICE, True),
)

REPORT_LINES = _struct(
    ("report_id", StringType(), False),
    ("file_name", StringType(), False),
    ("line_no", IntegerType(), False),
    ("line", StringType(), False),
)

# The stage tables by name, as the delivered CSV files are named after them.
STAGE_TABLES = {
    "user_order_log": USER_ORDER_LOG,
    "user_activity_log": USER_ACTIVITY_LOG,
    "customer_research": CUSTOMER_RESEARCH,
}

# Columns kept by the prod snapshots.
PROD_COLUMNS = {
    "customer_research": ["date_id", "category_id", "geo_id", "sales_qty", "sales_amt"],
    "user_activity_log": ["date_time", "customer_id"],
    "user_order_log": ["date_time", "customer_id", "quantity", "payment_amount"],
}

D_CALENDAR = _struct(
    ("date_id", IntegerType(), True),
    ("fact_date", DateType(), True),
    ("day_num", IntegerType(), True),
    ("month_num", IntegerType(), True),
    ("month_name", StringType(), True),
    ("year_num", IntegerType(), True),
)

D_CUSTOMER = _struct(
    ("customer_id", LongType(), True),
    ("first_name", StringType(), True),
    ("last_name", StringType(), True),
    ("city_id", IntegerType(), True),
)

D_ITEM = _struct(("item_id", IntegerType(), True), ("item_name", StringType(), True))
D_CITY = _struct(("city_id", IntegerType(), True), ("city_name", StringType(), True))
D_CATEGORY = _struct(("category_id", IntegerType(), True), ("category_name", StringType(), True))

F_ACTIVITY = _struct(
    ("activity_id", LongType(), True),
    ("date_id", IntegerType(), True),
    ("click_number", LongType(), True),
)

F_DAILY_SALES = _struct(
    ("date_id", IntegerType(), True),
    ("item_id", IntegerType(), True),
    ("customer_id", LongType(), True),
    ("price", MONEY, True),
    ("quantity", LongType(), True),
    ("payment_amount", MONEY_SUM, True),
)

F_RESEARCH = _struct(
    ("date_id", IntegerType(), True),
    ("category_id", IntegerType(), True),
    ("geo_id", IntegerType(), True),
    ("quantity", LongType(), True),
    ("amount", MONEY_SUM, True),
)

TABLE_ROW_COUNT = _struct(("table_name", StringType(), False), ("row_count", LongType(), False))
