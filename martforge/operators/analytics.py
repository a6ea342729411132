"""Business reports over the order, activity and research data.

Every report aggregates the log at the finest grain it needs before any
join, so joins see per-day or per-customer rows instead of log rows and a
hot customer or item never lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import dates
from martforge.operators.calendar import d_calendar_observed
from martforge.operators.dimensions import group_max, latest_category, most_frequent
from martforge.operators.facts import daily_sales_by_day
from martforge.operators.joins import lookup_join, materialize
from martforge.operators.ordered import latest_before, next_in_order, previous_in_order, totals_before
from martforge.operators.prices import price_changes
from martforge.schemas import MONEY_SUM


def _dated(log: DataFrame) -> DataFrame:
    d = dates.day_of("date_time")
    return (log.where(F.col("date_time").isNotNull())
            .withColumn("year_num", dates.year_num(d)).withColumn("month_num", dates.month_num(d)))


def monthly_sales_by_item(order_log: DataFrame) -> DataFrame:
    """Lines, quantity, revenue and distinct buyers per month and item."""
    return (_dated(order_log).groupBy("year_num", "month_num", "item_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
                 F.sum("payment_amount").cast(MONEY_SUM).alias("payment_amount"),
                 F.count_distinct("customer_id").alias("customers")))


def top_items_by_month(order_log: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` items by revenue in each month (ties by item id); items with no payment left out.

    The ranking window sees one row per month and item, not the log.
    """
    per_item = (_dated(order_log).where(F.col("item_id").isNotNull())
                .groupBy("year_num", "month_num", "item_id")
                .agg(F.sum("payment_amount").cast(MONEY_SUM).alias("payment_amount"))
                .where(F.col("payment_amount").isNotNull()))
    order = Window.partitionBy("year_num", "month_num").orderBy(F.col("payment_amount").desc(), "item_id")
    return (per_item.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("year_num", "month_num", "rank", "item_id", "payment_amount"))


def sales_by_city_month(order_log: DataFrame) -> DataFrame:
    """Monthly revenue and buyers per customer city (a customer's highest city id).

    Each order line counts once whatever the number of name spellings: the
    log is first reduced to one row per month and customer, then joined to
    one city per customer.
    """
    cities = materialize(order_log.where(F.col("customer_id").isNotNull())
                         .groupBy("customer_id").agg(F.max("city_id").alias("city_id"))
                         .withColumnRenamed("customer_id", "_cid"))
    monthly = (_dated(order_log).groupBy("year_num", "month_num", "customer_id")
               .agg(F.count(F.lit(1)).alias("_lines"), F.sum("payment_amount").alias("_pay")))
    keyed = lookup_join(monthly, cities, F.col("customer_id") == F.col("_cid"), "left")
    return (keyed.groupBy("year_num", "month_num", "city_id")
            .agg(F.sum("_lines").alias("lines"), F.sum("_pay").cast(MONEY_SUM).alias("payment_amount"),
                 F.count("customer_id").alias("customers")))


def activity_vs_sales_daily(order_log: DataFrame, activity_log: DataFrame) -> DataFrame:
    """Per calendar day: order lines and revenue next to actions, clicks and active customers."""
    cal = materialize(d_calendar_observed(order_log).where(F.col("fact_date").isNotNull())
                      .select("date_id", "fact_date"))
    orders = (order_log.where(F.col("date_time").isNotNull())
              .groupBy(dates.day_of("date_time").alias("fact_date"))
              .agg(F.count(F.lit(1)).alias("order_lines"),
                   F.sum("payment_amount").cast(MONEY_SUM).alias("payment_amount")))
    actions = (activity_log.where(F.col("date_time").isNotNull())
               .groupBy(dates.day_of("date_time").alias("fact_date"))
               .agg(F.count(F.lit(1)).alias("actions"), F.sum("quantity").alias("clicks"),
                    F.count_distinct("customer_id").alias("active_customers")))
    joined = cal.join(orders, "fact_date", "left").join(actions, "fact_date", "left")
    return joined.select(
        "date_id", "fact_date", F.coalesce("order_lines", F.lit(0)).alias("order_lines"), "payment_amount",
        F.coalesce("actions", F.lit(0)).alias("actions"), "clicks",
        F.coalesce("active_customers", F.lit(0)).alias("active_customers"))


def research_vs_sales_by_category(order_log: DataFrame, price_log: DataFrame, research: DataFrame) -> DataFrame:
    """Own monthly revenue per item category next to the market amount from research."""
    cats = materialize(latest_category(price_log).withColumnRenamed("item_id", "_item"))
    per_item = (_dated(order_log).groupBy("year_num", "month_num", "item_id")
                .agg(F.sum("payment_amount").alias("_pay")))
    own = (lookup_join(per_item, cats, F.col("item_id") == F.col("_item"), "left")
           .groupBy("year_num", "month_num", "category_id")
           .agg(F.sum("_pay").cast(MONEY_SUM).alias("own_amount")))
    d = dates.day_of("date_id")
    market = (research.where(F.col("date_id").isNotNull())
              .groupBy(dates.year_num(d).alias("year_num"), dates.month_num(d).alias("month_num"), "category_id")
              .agg(F.sum("sales_amt").cast(MONEY_SUM).alias("market_amount")))
    o, m = own.alias("o"), market.alias("m")
    cond = ((F.col("o.year_num") == F.col("m.year_num")) & (F.col("o.month_num") == F.col("m.month_num"))
            & F.col("o.category_id").eqNullSafe(F.col("m.category_id")))
    both = o.join(m, cond, "full_outer")
    share = F.when(F.col("m.market_amount") != 0,
                   F.col("o.own_amount").cast("double") / F.col("m.market_amount").cast("double"))
    return both.select(
        F.coalesce("o.year_num", "m.year_num").alias("year_num"),
        F.coalesce("o.month_num", "m.month_num").alias("month_num"),
        F.when(F.col("o.year_num").isNotNull(), F.col("o.category_id")).otherwise(F.col("m.category_id"))
        .alias("category_id"),
        F.col("o.own_amount").alias("own_amount"), F.col("m.market_amount").alias("market_amount"),
        share.alias("share"))


def customer_city_moves(order_log: DataFrame, buckets: int | None = None) -> DataFrame:
    """Order lines on which a customer appears in another city than on their previous line.

    A customer's lines are taken in time order (then id, then city, so equal
    times still have one order); lines without a customer, time or city are
    left out and repeated lines count once. Each move gives the customer, the
    time and day of the first line in the new city, and the cities left and
    entered. The previous city comes from an ordered scan over segments, so a
    customer holding a third of all orders is still spread over many tasks.
    """
    lines = (order_log.where(F.col("customer_id").isNotNull() & F.col("date_time").isNotNull()
                             & F.col("city_id").isNotNull())
             .select("customer_id", "date_time", "id", "city_id").distinct())
    scanned = previous_in_order(lines, "customer_id", ["date_time", "id", "city_id"], "city_id",
                                "from_city_id", buckets)
    return (scanned.where(F.col("from_city_id") != F.col("city_id"))
            .select("customer_id", F.col("date_time").alias("moved_at"),
                    dates.day_of("date_time").alias("move_day"), "from_city_id",
                    F.col("city_id").alias("to_city_id")))


def repeat_buyers_by_month(order_log: DataFrame, within_days: int = 30, buckets: int | None = None) -> DataFrame:
    """Per month, the customers who ordered and how many of them ordered again within ``within_days``.

    A buyer of a month repeats when, after one of their order days in that
    month, their next order day follows within ``within_days`` days (the next
    day may fall in a later month). Each customer's next order day comes from
    an ordered scan over segments of (customer, day), so a customer holding a
    third of all orders is still spread over many tasks.
    """
    days = (order_log.where(F.col("customer_id").isNotNull() & F.col("date_time").isNotNull())
            .select("customer_id", dates.day_of("date_time").alias("day")).distinct())
    scanned = next_in_order(days, "customer_id", "day", "next_day", buckets)
    again = (F.col("next_day").isNotNull() & (F.datediff("next_day", "day") <= within_days)).cast("int")
    per_buyer = (scanned.groupBy(dates.year_num("day").alias("year_num"), dates.month_num("day").alias("month_num"),
                                 "customer_id")
                 .agg(F.max(again).alias("_again")))
    return (per_buyer.groupBy("year_num", "month_num")
            .agg(F.count(F.lit(1)).alias("buyers"), F.sum("_again").cast("bigint").alias("repeat_buyers")))


def revenue_by_last_action(order_log: DataFrame, activity_log: DataFrame) -> DataFrame:
    """Monthly order lines and revenue by the kind of site action that the customer took last before ordering.

    ``activity_id`` is NULL where a customer is unknown, took no action before, or took one of unknown
    kind. Of several actions at once the one with the highest kind counts. Both logs are reduced to one
    row per customer and time before they are put in order.
    """
    dated = F.col("date_time").isNotNull()
    actions = activity_log.where(dated).groupBy("customer_id", "date_time").agg(F.max("action_id").alias("action_id"))
    orders = (order_log.where(dated).groupBy("customer_id", "date_time")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("payment_amount").alias("payment_amount")))
    credited = latest_before(orders, actions, "customer_id", "date_time", "action_id", "activity_id")
    return (credited.groupBy(dates.year_num("date_time").alias("year_num"), dates.month_num("date_time").alias("month_num"), "activity_id")
            .agg(F.sum("lines").alias("lines"), F.sum("payment_amount").cast(MONEY_SUM).alias("payment_amount")))


def sales_with_names(order_log: DataFrame, price_log: DataFrame) -> DataFrame:
    """The daily sales fact with the day and one name for each item, category, customer and city.

    The dimensions may hold several spellings of a name, which would multiply rows in a join; here every id
    has its most frequent one. The fact meets two lookup tables with unique keys, items and customers.
    """
    categories = most_frequent(price_log, "category_id", ["category_name"])
    items = (most_frequent(order_log, "item_id", ["item_name"]).join(latest_category(price_log), "item_id", "full")
             .join(categories, "category_id", "left").withColumnRenamed("item_id", "_item"))
    known = order_log.where(F.col("customer_id").isNotNull())
    customers = (group_max(known, "customer_id", "city_id", "city_id")
                 .join(most_frequent(order_log, "customer_id", ["first_name", "last_name"]), "customer_id", "left")
                 .join(most_frequent(order_log, "city_id", ["city_name"]), "city_id", "left").withColumnRenamed("customer_id", "_customer"))
    named = lookup_join(daily_sales_by_day(order_log), materialize(items), F.col("item_id") == F.col("_item"), "left")
    named = lookup_join(named, materialize(customers), F.col("customer_id") == F.col("_customer"), "left")
    return named.select(F.col("_day").alias("fact_date"), "item_id", "item_name", "category_id", "category_name", "customer_id",
                        "first_name", "last_name", "city_id", "city_name", "price", "quantity", "payment_amount")


# A larger basket is cut into parts of this many items, and each two parts are paired apart.
BASKET_PART = 500
# About how many pairs of items one task counts, which bounds its memory.
TASK_PAIRS = 5_000_000


def also_bought(order_log: DataFrame, top: int = 10) -> DataFrame:
    """For each item, the ``top`` other items that share most customers with it (ties: smaller item id).

    Each item meets the baskets that it lies in, and the other items in them are counted there. So pairs are
    neither shuffled nor sorted as rows. Someone who ordered nearly everything would make most of all pairs, so
    large baskets are cut up and their parts dealt over all tasks.
    """
    bought = order_log.select("customer_id", "item_id").dropna().distinct()
    baskets = materialize(bought.groupBy("customer_id").agg(F.collect_list("item_id").alias("items")).where(F.size("items") > 1)
                          .withColumn("parts", F.ceil(F.size("items") / BASKET_PART).cast("int")))
    pairs = baskets.agg(F.sum(F.size("items").cast("long") * F.size("items"))).first()[0] or 0

    def part(n: str) -> Column:
        return F.slice("items", F.col(n) * BASKET_PART + 1, F.lit(BASKET_PART))

    numbers = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    large = (baskets.where("parts > 1").withColumn("a", numbers).withColumn("b", numbers)
             .select("customer_id", "a", "b", part("a").alias("items"), part("b").alias("others")).repartition("customer_id", "a", "b"))
    sides = baskets.where("parts = 1").select("items", F.col("items").alias("others")).union(large.select("items", "others"))

    def count_numbers(numbers: np.ndarray, counts: np.ndarray, more: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Distinct numbers in order with their counts, after more occurrences."""
        found, times = np.unique(np.concatenate(more), return_counts=True)
        if not len(numbers):
            return found, times
        found, times = np.concatenate([numbers, found]), np.concatenate([counts, times])
        order = np.argsort(found, kind="stable")
        found, times = found[order], times[order]
        starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        return found[starts], np.add.reduceat(times, starts)

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A pair is one number: the item in its upper half, the other item in its lower half.
        pairs, customers, more, waiting = np.zeros(0, np.int64), np.zeros(0, np.int64), [np.zeros(0, np.int64)], 0
        for batch in batches:
            item = np.repeat(batch.column("item_id").to_numpy(), pc.list_value_length(batch.column("others")).to_numpy()).astype(np.int64)
            other = batch.column("others").flatten().to_numpy().astype(np.int64)
            more.append(((item << 32) + other + 2 ** 31)[item != other])
            waiting += len(other)
            if waiting > TASK_PAIRS:
                pairs, customers = count_numbers(pairs, customers, more)
                more, waiting = [np.zeros(0, np.int64)], 0
        pairs, customers = count_numbers(pairs, customers, more)
        order = np.lexsort((-customers, pairs >> 32))  # stable, so that ties stay in order of the other item
        item = pairs[order] >> 32
        starts = np.flatnonzero(np.append(True, item[1:] != item[:-1])) if len(item) else np.zeros(0, np.int64)
        rank = np.arange(len(item)) - np.repeat(starts, np.diff(np.append(starts, len(item)))) + 1
        best = rank <= top
        yield pa.record_batch([pa.array(item[best], pa.int32()), pa.array(rank[best], pa.int32()),
                               pa.array((pairs[order[best]] & (2 ** 32 - 1)) - 2 ** 31, pa.int32()), pa.array(customers[order[best]], pa.int64())],
                              ["item_id", "rank", "other_item_id", "customers"])

    return (sides.select(F.explode("items").alias("item_id"), "others").repartition(pairs // TASK_PAIRS + 1, "item_id")
            .mapInArrow(closest, "item_id int, rank int, other_item_id int, customers long"))


def fifths(df: DataFrame, value: str) -> Column:
    """Score from 1 to 5 by the share of rows of ``df`` with a strictly smaller ``value``.

    Equal values are counted together and the counts added up in order. That gives the four smallest values
    that reach each next score, so the rows themselves are neither sorted nor joined.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    ranked = totals_before(counts, [value], ["n"])
    rows = df.count()
    cuts = ranked.agg(*[F.min(F.when(5 * F.col("before_n") >= step * rows, F.col(value))) for step in range(1, 5)]).first()
    return sum((F.when(F.col(value) >= F.lit(cut), 1).otherwise(0) for cut in cuts if cut is not None), F.lit(1)).cast("int")


def customer_rfm(order_log: DataFrame) -> DataFrame:
    """Every customer's latest order day, number of order days and payments, each with a score from 1 to 5."""
    dated = order_log.where(F.col("customer_id").isNotNull() & F.col("date_time").isNotNull())
    # One row per customer and day first: a customer with a third of all rows is spread until then.
    days = dated.groupBy("customer_id", dates.day_of("date_time").alias("day")).agg(F.sum("payment_amount").alias("paid"))
    customers = materialize(days.groupBy("customer_id").agg(
        F.max("day").alias("last_day"), F.count(F.lit(1)).alias("order_days"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY_SUM).alias("payment_amount")))
    return customers.withColumns({"r_score": fifths(customers, "last_day"), "f_score": fifths(customers, "order_days"),
                                  "m_score": fifths(customers, "payment_amount")})


def item_sales_around_price_changes(order_log: DataFrame, price_log: DataFrame, days: int = 7) -> DataFrame:
    """Quantity and revenue of an item in the ``days`` before and after each change of its list price.

    Spans of close changes overlap. Sales are therefore added up once, in order of item and time, and the
    running totals are read at the borders of each span.
    """
    changes = (previous_in_order(price_changes(price_log), "item_id", ["datetime"], "price", "old_price")
               .where(F.col("price") != F.col("old_price"))
               .select("item_id", F.col("datetime").alias("changed_at"), "old_price", F.col("price").alias("new_price")))
    span = F.expr(f"INTERVAL {24 * days} HOURS")
    borders = changes.select("*", F.explode(F.array(*[
        F.struct(F.lit(side).alias("side"), time.alias("date_time"))
        for side, time in ((-1, F.col("changed_at") - span), (0, F.col("changed_at")), (1, F.col("changed_at") + span))])).alias("at"))
    sales = (order_log.dropna(subset=["item_id", "date_time"]).groupBy("item_id", "date_time")
             .agg(F.sum("quantity").alias("quantity"), F.sum("payment_amount").alias("payment_amount")))
    # Borders come before the sales of the same moment; those of several changes may fall together.
    stacked = borders.select("item_id", "at.date_time", "at.side", "changed_at", "old_price", "new_price").unionByName(
        sales.withColumns({"side": F.lit(2), "changed_at": F.col("date_time")}), allowMissingColumns=True)
    stacked = stacked.withColumn("is_sale", F.col("side") == 2)
    totals = totals_before(stacked, ["item_id", "date_time", "is_sale", "changed_at", "side"], ["quantity", "payment_amount"])

    def between(value: str, first: int, last: int) -> Column:
        def at(side: int) -> Column:
            return F.max(F.when(F.col("side") == side, F.col(f"before_{value}")))
        return at(last) - at(first)

    return (totals.where("not is_sale").groupBy("item_id", "changed_at", "old_price", "new_price").agg(
        between("quantity", -1, 0).cast("bigint").alias("quantity_before"), between("payment_amount", -1, 0).cast(MONEY_SUM).alias("payment_before"),
        between("quantity", 0, 1).cast("bigint").alias("quantity_after"), between("payment_amount", 0, 1).cast(MONEY_SUM).alias("payment_after")))


def site_visits(activity_log: DataFrame, order_log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each customer's actions and orders joined into visits that end after a pause of more than ``gap_minutes``.

    Both logs are reduced to one row per customer and moment. A visit is known by its first moment: the last
    one before which the customer paused, carried along the ordered segments, so neither a busy customer nor a
    very long visit has to be held together.
    """
    def moments(log: DataFrame, **values: Column) -> DataFrame:
        return log.dropna(subset=["customer_id", "date_time"]).groupBy("customer_id", "date_time").agg(*[v.alias(k) for k, v in values.items()])

    actions = moments(activity_log, actions=F.count(F.lit(1)), clicks=F.sum("quantity"))
    orders = moments(order_log, order_lines=F.count(F.lit(1)), payment_amount=F.sum("payment_amount"))
    sums = ["actions", "clicks", "order_lines", "payment_amount"]
    events = (actions.unionByName(orders, allowMissingColumns=True).groupBy("customer_id", "date_time")
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]))
    # Carry each event's own time to the next one of the same customer.
    spaced = materialize(previous_in_order(events.withColumn("moment", F.col("date_time")), "customer_id", ["date_time"], "moment", "last"))
    begins = spaced.where(F.col("last").isNull() | (F.col("date_time") > F.col("last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")))
    visits = latest_before(spaced.select("customer_id", "date_time", *sums), begins.select("customer_id", "date_time", F.col("date_time").alias("begun")),
                           "customer_id", "date_time", "begun", "started_at")
    return (visits.groupBy("customer_id", "started_at")
            .agg(F.max("date_time").alias("ended_at"), F.sum("actions").alias("actions"), F.sum("clicks").alias("clicks"),
                 F.sum("order_lines").alias("order_lines"), F.sum("payment_amount").cast(MONEY_SUM).alias("payment_amount")))
