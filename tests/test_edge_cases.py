"""Dimensions and facts on hand-made rows whose expected results were worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from martforge import schemas
from martforge.operators import calendar, dimensions, facts, prices
from tests import rows as hand


@pytest.fixture(scope="module")
def orders(spark):
    return hand.table(spark, hand.ORDERS, schemas.USER_ORDER_LOG)


@pytest.fixture(scope="module")
def activity(spark):
    return hand.table(spark, hand.ACTIVITY, schemas.USER_ACTIVITY_LOG)


def _set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_calendar_numbers_days_with_null_last(orders):
    got = _set(calendar.d_calendar_observed(orders))
    assert got == sorted([
        (1, date(2021, 5, 1), 1, 5, "May      ", 2021),
        (2, date(2021, 5, 3), 3, 5, "May      ", 2021),
        (3, date(2021, 9, 30), 30, 9, "September", 2021),
        (4, None, None, None, None, None),
    ], key=repr)


def test_customer_takes_highest_city_and_null_customer_none(orders):
    got = _set(dimensions.d_customer(orders))
    assert got == sorted([(10, "Ann", "Lee", 2), (10, "Ann", "O'Neil", 2), (11, "Иван", "Ким", None),
                          (12, "Bo", "Wu", 2), (None, "No", "Id", None)], key=repr)


def test_item_keeps_quoted_names_and_two_names_per_id(orders):
    got = _set(dimensions.d_item(orders))
    assert got == sorted([(100, "Tea"), (100, "Green tea"), (101, 'Mug, "XL"'), (102, "Pot")], key=repr)


def test_city_drops_pairs_with_a_missing_side(orders):
    assert _set(dimensions.d_city(orders)) == [(1, "Alpha"), (2, "Beta")]


def test_activity_fact_counts_rows_on_calendar_days(orders, activity):
    got = _set(facts.f_activity(activity, calendar.d_calendar_observed(orders)))
    assert got == sorted([(1, 1, 2), (None, 2, 1), (2, 3, 1)], key=repr)


def test_activity_clicks_sum_quantity(orders, activity):
    got = _set(facts.f_activity(activity, calendar.d_calendar_observed(orders), clicks=True))
    assert got == sorted([(1, 1, 12), (None, 2, 2), (2, 3, None)], key=repr)


def test_daily_sales_price_is_mean_of_ratios(orders):
    got = _set(facts.f_daily_sales(orders))
    assert got == sorted([
        (1, 100, 10, Decimal("6.50"), 3, Decimal("21.00")),
        (2, 101, 10, None, 0, Decimal("4.00")),
        (3, 100, 11, Decimal("3.67"), 2, Decimal("6.00")),
        (3, 102, None, Decimal("7.50"), 1, Decimal("7.50")),
    ], key=repr)


def test_research_fact_keys_by_yyyymmdd(spark):
    research = hand.table(spark, hand.RESEARCH, schemas.CUSTOMER_RESEARCH)
    assert _set(facts.f_research(research)) == [
        (20210501, 1, 1, 5, Decimal("55.50")), (20210502, 2, 1, 1, Decimal("9.99"))]


def test_list_price_asof_applies_change_at_its_exact_time(spark, orders):
    price_log = hand.table(spark, hand.PRICES, schemas.PRICE_LOG)
    got = dict((r.id, r.list_price) for r in prices.list_price_asof(orders, price_log).collect())
    assert got == {1: Decimal("5.00"), 2: Decimal("6.00"), 3: Decimal("6.00"), 4: None,
                   5: Decimal("6.00"), 6: None, 7: None, 8: Decimal("6.00")}


def test_price_rounds_true_half_cent_tie_up(spark):
    # One sales group whose exact mean price is 6267.505 (a true tie).
    text = """
date_time,item_id,customer_id,quantity,payment_amount
2021-01-01 10:00:00,1,1,6,49163.24
2021-01-01 11:00:00,1,1,3,18957.07
2021-01-01 12:00:00,1,1,18,77213.13
"""
    df = hand.table(spark, text, schemas.USER_ORDER_LOG)
    assert facts.f_daily_sales(df).first().price == Decimal("6267.51")


def test_price_of_the_largest_payment(spark):
    text = """
date_time,item_id,customer_id,quantity,payment_amount
2021-01-01 10:00:00,1,1,1,999999999999.99
2021-01-01 11:00:00,1,1,1,999999999999.99
"""
    df = hand.table(spark, text, schemas.USER_ORDER_LOG)
    assert facts.f_daily_sales(df).first().price == Decimal("999999999999.99")
    assert facts.group_avg_ratio(df).first().avg_price == Decimal("999999999999.99")


def test_calendar_range_2020_2021_has_732_days():
    cal = calendar.d_calendar_range("2020-01-01", "2022-01-01")
    rows = cal.collect()
    assert len(rows) == 732
    assert rows[0].date_id == 1 and rows[-1].date_id == 732
    assert {r.month_name for r in rows if r.month_num == 9} == {"Sep"}
    assert calendar.d_calendar_range("2022-01-01", "2020-01-01").count() == 0


def test_date_series_exposes_days_without_orders(orders):
    got = calendar.date_series(orders).collect()
    assert len(got) == (date(2021, 9, 30) - date(2021, 5, 1)).days + 1
    assert sum(r.has_orders for r in got) == 3


def test_line_unit_price_never_fails_on_zero(orders):
    got = dict((r.id, r.unit_price) for r in facts.line_unit_price(orders).collect())
    assert got[3] is None and got[1] == Decimal("5.000000") and got[8] == Decimal("4.000000")


def test_calendar_join_keys_dated_rows_and_drops_missing_times(orders):
    cal = calendar.d_calendar_observed(orders)
    keys = {r.fact_date: r.date_id for r in cal.collect() if r.fact_date is not None}
    got = sorted((r.id, r.date_id) for r in calendar.calendar_join(orders.select("id", "date_time"), cal).collect())
    expected = sorted((r.id, keys[r.date_time.date()]) for r in orders.collect() if r.date_time is not None)
    assert got == expected
