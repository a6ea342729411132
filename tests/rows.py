"""Small hand-made tables for edge cases. All names and values are made up for the tests."""

from __future__ import annotations

import csv
import io
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType, DecimalType, IntegerType, LongType, StructType, TimestampNTZType,
)


def _value(text: str, dtype):
    if text == "":
        return None
    if isinstance(dtype, (IntegerType, LongType)):
        return int(text)
    if isinstance(dtype, DecimalType):
        return Decimal(text)
    if isinstance(dtype, TimestampNTZType):
        return datetime.fromisoformat(text)
    if isinstance(dtype, DateType):
        return date.fromisoformat(text)
    return text


def table(spark: SparkSession, text: str, schema: StructType) -> DataFrame:
    """A DataFrame from CSV text with a header; an empty field is NULL; columns bound by name."""
    reader = csv.DictReader(io.StringIO(text.strip()))
    rows = []
    for i, rec in enumerate(reader, start=1):
        row = []
        for f in schema.fields:
            if f.name in rec:
                row.append(_value(rec[f.name], f.dataType))
            elif f.name == "id":
                row.append(i)
            else:
                row.append(None)
        rows.append(tuple(row))
    return spark.createDataFrame(rows, schema)


ORDERS = '''
id,date_time,city_id,city_name,customer_id,first_name,last_name,item_id,item_name,quantity,payment_amount
1,2021-05-01 09:00:00,1,Alpha,10,Ann,Lee,100,Tea,2,10.00
2,2021-05-01 23:59:59,2,Beta,10,Ann,Lee,100,Tea,1,8.00
3,2021-05-01 12:00:00,1,Alpha,10,Ann,Lee,100,Tea,0,3.00
4,2021-05-03 00:00:00,1,Alpha,10,Ann,O'Neil,101,"Mug, ""XL""",0,4.00
5,2021-09-30 08:00:00,,Gamma,11,Иван,Ким,100,Green tea,3,10.00
6,2021-09-30 09:00:00,3,,,No,Id,102,Pot,1,7.50
7,,2,Beta,12,Bo,Wu,102,Pot,1,7.50
8,2021-09-30 10:00:00,,Gamma,11,Иван,Ким,100,Green tea,-1,-4.00
'''

ACTIVITY = """
id,date_time,action_id,customer_id,quantity
1,2021-05-01 10:00:00,1,10,5
2,2021-05-01 11:00:00,1,11,7
3,2021-05-02 10:00:00,1,10,1
4,2021-05-03 10:00:00,,10,2
5,,2,10,1
6,2021-09-30 23:59:59,2,12,
"""

RESEARCH = """
date_id,category_id,geo_id,sales_qty,sales_amt
2021-05-01 00:00:00,1,1,3,30.00
2021-05-01 00:00:00,1,1,2,25.50
2021-05-02 00:00:00,2,1,1,9.99
"""

PRICES = """
datetime,category_id,category_name,item_id,price
2021-04-01 00:00:00,1,Drinks,100,5.00
2021-05-01 12:00:00,1,Drinks,100,6.00
2021-06-01 00:00:00,2,Ware,101,4.00
"""
