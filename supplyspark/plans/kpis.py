"""Business KPIs over the loaded star schema and the cleaned tables.

``star`` is a dict of the warehouse tables by name (``fact_orders``,
``dim_customer`` ...). Dimensions of a fixed, small size (calendar,
warehouses, carriers) are broadcast after a bounded size check; customers
and products grow with the data and are left to the optimizer, which
broadcasts them only when their measured size is under the broadcast
threshold and otherwise joins by shuffle, splitting skewed keys at run time.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from supplyspark.functions.dates import date_from_key, year_month
from supplyspark.functions.measures import percent, sla_days
from supplyspark.operators.dedup import keep_first, latest_per_key
from supplyspark.operators.periods import day_spine, month_index, month_label, month_spine, trailing_sums
from supplyspark.rules import DEFAULT_RULES, Rules

MONEY_SUM = "decimal(38,2)"
REPORT_START = dt.date(2022, 1, 1)
REPORT_END = dt.date(2024, 12, 31)


def _money(col) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


# ---------------------------------------------------------------- fact views

def orders_view(star: dict[str, DataFrame], customer: bool = True, product: bool = True) -> DataFrame:
    """Order fact rows with the order day and, as asked, customer and product attributes.

    Every fact row has both keys (the load joins them in), so leaving a
    dimension out changes no row, only saves its join.
    """
    view = _with_attributes(star["fact_orders"], star, customer, product)
    return (view.withColumn("OrderDate", date_from_key(F.col("OrderDateKey")))
            .withColumn("YearMonth", year_month(F.col("OrderDate"))))


def _with_attributes(df: DataFrame, star: dict[str, DataFrame], customer: bool, product: bool) -> DataFrame:
    if customer:
        df = df.join(star["dim_customer"].select("CustomerKey", "CustomerID", "Segment", "Region"), "CustomerKey")
    if product:
        df = df.join(star["dim_product"].select("ProductKey", "ProductID", "Category"), "ProductKey")
    return df


def _order_totals(star: dict[str, DataFrame], customer: bool = False, product: bool = False,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Orders, units, revenue and first and last day per dimension key and order column ``by``, with attributes.

    Orders are summed before the join, so one row per key crosses it, however
    many orders a customer or product has.
    """
    keys = ["CustomerKey"] * customer + ["ProductKey"] * product
    totals = orders_view(star, customer=False, product=False).groupBy(*keys, *by).agg(
        F.count(F.lit(1)).alias("Orders"), F.sum("Quantity").cast("long").alias("Units"),
        F.sum("Revenue").alias("Revenue"), F.min("OrderDate").alias("FirstOrderDate"),
        F.max("OrderDate").alias("LastOrderDate"))
    return _with_attributes(totals, star, customer, product)


def _orders(col: str = "Orders") -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


def shipments_view(star: dict[str, DataFrame]) -> DataFrame:
    """Shipment fact rows with carrier and warehouse attributes and the ship day."""
    car = star["dim_carrier"].select("CarrierKey", "CarrierName")
    wh = star["dim_warehouse"].select("WarehouseKey", "WarehouseID", "WarehouseName",
                                      F.col("Region").alias("WarehouseRegion"))
    return (star["fact_shipments"].join(car, "CarrierKey").join(wh, "WarehouseKey")
            .withColumn("ShipDate", date_from_key(F.col("ShipDateKey")))
            .withColumn("YearMonth", year_month(F.col("ShipDate"))))


def _in_period(key_col: str, start: dt.date, end: dt.date) -> F.Column:
    """Filter on a yyyyMMdd key column that Parquet can use for min/max skipping."""
    return F.col(key_col).between(int(start.strftime("%Y%m%d")), int(end.strftime("%Y%m%d")))


# ------------------------------------------------------------ generic KPIs
# Each takes the grouping columns ``by`` (any columns of the fact view) and
# returns one row per group present; an empty ``by`` gives company totals.

def total_revenue(star, by: list[str], rollup: bool = False) -> DataFrame:
    """Orders, units and revenue per ``by``; with ``rollup``, subtotals and a total too."""
    need_c = any(c in ("CustomerID", "Segment", "Region") for c in by)
    need_p = any(c in ("ProductID", "Category") for c in by)
    attributes = ("CustomerID", "Segment", "Region", "ProductID", "Category")
    o = _order_totals(star, need_c, need_p, tuple(c for c in by if c not in attributes))
    grouped = o.rollup(*by) if rollup else o.groupBy(*by)
    aggs = [_orders().alias("Orders"), F.sum("Units").cast("long").alias("Units"), _money("Revenue").alias("Revenue")]
    return grouped.agg(*aggs, F.grouping_id().alias("GroupingLevel")) if rollup else grouped.agg(*aggs)


def on_time_delivery(star, by: list[str]) -> DataFrame:
    """Shipments, on-time shipments, on-time percentage and mean transit days per ``by``."""
    g = shipments_view(star).groupBy(*by).agg(
        F.count(F.lit(1)).alias("Shipments"), F.sum("OnTimeFlag").cast("long").alias("OnTime"),
        F.avg("DeliveryDays").alias("AvgDeliveryDays"))
    return g.select(*by, "Shipments", "OnTime", percent(F.col("OnTime"), F.col("Shipments")).alias("OnTimePct"),
                    "AvgDeliveryDays")


def shipment_performance(star, by: list[str]) -> DataFrame:
    """Shipments, late shipments, mean and nearest-rank 90th-percentile transit days and
    mean days from order to shipping, per ``by``.

    The percentile is exact: Spark keeps one count per distinct transit time,
    a handful of values whatever the number of shipments.
    """
    s = shipments_view(star)
    to_ship = F.datediff(F.col("ShipDate"), date_from_key(F.col("OrderDateKey")))
    return s.groupBy(*by).agg(
        F.count(F.lit(1)).alias("Shipments"), F.count_if(F.col("OnTimeFlag") == 0).alias("Late"),
        F.avg("DeliveryDays").alias("AvgDeliveryDays"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY DeliveryDays)").cast("int").alias("P90DeliveryDays"),
        F.avg(to_ship).alias("AvgDaysToShip"))


def supplier_lead_time(dim_sup: DataFrame, by: list[str]) -> DataFrame:
    """Suppliers, rows, mean, exact median and longest lead time per ``by``."""
    return dim_sup.groupBy(*by).agg(
        F.count_distinct("SupplierID").alias("Suppliers"), F.count(F.lit(1)).alias("Rows"),
        F.avg("LeadTimeDays").alias("AvgLeadTime"), F.median("LeadTimeDays").cast("double").alias("MedianLeadTime"),
        F.max("LeadTimeDays").alias("MaxLeadTime"))


def inventory_turnover(star, inventory: DataFrame, start: dt.date, end: dt.date, by: list[str]) -> DataFrame:
    """Units sold, average stock, turnover and days of inventory per ``by`` over [start, end].

    ``by`` is a subset of (WarehouseID, ProductID). Average stock is the mean
    level of each (warehouse, product) over the period's snapshots, summed;
    units sold are order-fact quantities in the period (per product when
    ``by`` has ProductID; per warehouse, through the shipments of each order,
    counted once per warehouse).
    """
    stock = pair_average_stock(inventory, start, end).groupBy(*by).agg(F.sum("_avg").alias("AvgStock"))
    orders = star["fact_orders"].filter(_in_period("OrderDateKey", start, end))
    if "WarehouseID" in by:
        wh = star["dim_warehouse"].select("WarehouseKey", "WarehouseID")
        moved = star["fact_shipments"].filter(_in_period("ShipDateKey", start, end)) \
            .join(wh, "WarehouseKey") \
            .select("WarehouseID", "OrderKey", "ProductKey", "Quantity").distinct()
    else:
        moved = orders
    if "ProductID" in by:
        moved = moved.join(star["dim_product"].select("ProductKey", "ProductID"), "ProductKey")
    units = moved.groupBy(*by).agg(F.sum("Quantity").alias("_units"))
    if by:
        j = stock.join(units, by, "left")
    else:
        both = stock.select("AvgStock", F.lit(None).cast("long").alias("_units")).unionByName(
            units.select(F.lit(None).cast("double").alias("AvgStock"), "_units"))
        j = both.agg(F.max("AvgStock").alias("AvgStock"), F.max("_units").alias("_units"))
    j = j.withColumn("Units", F.coalesce("_units", F.lit(0)).cast("long"))
    return j.select(*by, "Units", "AvgStock", *_turnover("Units", "AvgStock", (end - start).days + 1))


def period_to_date(daily: DataFrame, day: str, measure: str, periods: dict[str, list], by: list[str] = ()) -> DataFrame:
    """Running totals of ``measure`` from the start of each period through each day.

    ``periods`` maps an output name to the columns that identify the period
    (such as year and month); windows are partitioned by ``by`` and the period,
    so none holds more than one period of days.
    """
    out = [F.col(c) for c in daily.columns]
    for name, cols in periods.items():
        w = Window.partitionBy(*by, *cols).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
        out.append(F.sum(measure).over(w).alias(name))
    return daily.select(*out)


def period_over_period(monthly: DataFrame, measure: str, offsets: dict[str, int], by: list[str] = (),
                       base: DataFrame | None = None) -> DataFrame:
    """Adds ``measure`` of earlier months: ``offsets`` maps a column name to months back.

    Rows are those of ``base`` (default ``monthly``), such as a spine of every
    month in a report range, each with the measure ``months`` months earlier.

    ``monthly`` has a MonthIndex column (see
    :func:`supplyspark.operators.periods.month_index`). The lookup is a join on
    the shifted month, so a month without rows reads as missing rather than
    shifting the comparison, as a row-based lag would.
    """
    out = base if base is not None else monthly
    for name, months in offsets.items():
        prior = monthly.select(*by, (F.col("MonthIndex") + months).alias("MonthIndex"), F.col(measure).alias(name))
        out = out.join(prior, [*by, "MonthIndex"], "left")
    return out


def rolling_total(daily: DataFrame, day: str, measures: list[str], days: int, by: list[str] = ()) -> DataFrame:
    """Totals of ``measures`` over the trailing ``days`` calendar days, per ``by`` and day."""
    return trailing_sums(daily, list(by), day, measures, days)


# ------------------------------------------------------------ revenue KPIs

def revenue_by_month_category(star) -> DataFrame:
    return total_revenue(star, ["YearMonth", "Category"])


def revenue_rollup_region_segment(star) -> DataFrame:
    g = total_revenue(star, ["Region", "Segment"], rollup=True)
    level = (F.when(F.col("GroupingLevel") == 0, "region_segment").when(F.col("GroupingLevel") == 1, "region")
             .otherwise("all"))
    return g.select(level.alias("Level"), "Region", "Segment", "Orders", "Revenue")


def revenue_by_weekday(star) -> DataFrame:
    cal = star["dim_date"].select(F.col("DateKey").alias("OrderDateKey"), "DayOfWeek", "DayName", "IsWeekend")
    g = star["fact_orders"].join(cal, "OrderDateKey").groupBy("DayOfWeek", "DayName", "IsWeekend") \
        .agg(F.count(F.lit(1)).alias("Orders"), _money("Revenue").alias("Revenue"))
    return g.select("DayOfWeek", "DayName", "IsWeekend", "Orders", "Revenue",
                    (F.col("Revenue").cast("double") / F.col("Orders")).alias("AvgOrderRevenue"))


def revenue_by_customer(star) -> DataFrame:
    """Per customer totals with the first and last order day."""
    return _order_totals(star, customer=True).groupBy("CustomerID").agg(
        _orders().alias("Orders"), F.sum("Units").cast("long").alias("Units"),
        _money("Revenue").alias("Revenue"), F.min("FirstOrderDate").alias("FirstOrderDate"),
        F.max("LastOrderDate").alias("LastOrderDate"))


def customer_segment_mix(star) -> DataFrame:
    per_customer = star["fact_orders"].groupBy("CustomerKey").agg(F.sum("Revenue").alias("_rev"))
    c = star["dim_customer"].join(per_customer, "CustomerKey", "left")
    return c.groupBy("Region", "Segment").agg(
        F.count(F.lit(1)).alias("Customers"), F.count("_rev").alias("OrderingCustomers"),
        _money("_rev").alias("Revenue"))


def _top_n(df: DataFrame, part: str, order: list, n: int) -> DataFrame:
    """Top ``n`` rows per ``part``; Spark limits each partition before the shuffle."""
    w = Window.partitionBy(part).orderBy(*order)
    return df.withColumn("Rank", F.row_number().over(w)).filter(F.col("Rank") <= n)


def top_customers_by_revenue(star, n: int = 10) -> DataFrame:
    per = _order_totals(star, customer=True).groupBy("Region", "CustomerID").agg(
        _money("Revenue").alias("Revenue"), _orders().alias("Orders"))
    top = _top_n(per, "Region", [F.col("Revenue").desc(), F.col("CustomerID").asc()], n)
    return top.select("Region", F.col("Rank").cast("int"), "CustomerID", "Revenue", "Orders")


def top_products_per_category(star, n: int = 5) -> DataFrame:
    per = _order_totals(star, product=True).groupBy("Category", "ProductID").agg(
        F.sum("Units").cast("long").alias("Units"), _money("Revenue").alias("Revenue"))
    top = _top_n(per, "Category", [F.col("Units").desc(), F.col("Revenue").desc(), F.col("ProductID").asc()], n)
    return top.select("Category", F.col("Rank").cast("int"), "ProductID", "Units", "Revenue")


def _daily_revenue(star) -> DataFrame:
    return star["fact_orders"].groupBy(date_from_key(F.col("OrderDateKey")).alias("FullDate")).agg(
        F.sum("Revenue").alias("DayRevenue"), F.count(F.lit(1)).alias("DayOrders"))


def revenue_period_to_date(spark: SparkSession, star, start: dt.date = REPORT_START,
                           end: dt.date = REPORT_END) -> DataFrame:
    """Daily revenue with month-, quarter- and year-to-date totals.

    The running sums are windows over the daily series partitioned by
    period, so each window holds at most a year of days.
    """
    daily = _daily_revenue(star).filter(F.col("FullDate").between(F.lit(start), F.lit(end)))
    days = day_spine(spark, start, end).join(daily, "FullDate", "left") \
        .select("FullDate", F.coalesce("DayRevenue", F.lit(0)).cast(MONEY_SUM).alias("DayRevenue"))

    y, q, m = F.year("FullDate"), F.quarter("FullDate"), F.month("FullDate")
    totals = period_to_date(days, "FullDate", "DayRevenue", {"MTD": [y, m], "QTD": [y, q], "YTD": [y]})
    return totals.select("FullDate", "DayRevenue", *[F.col(c).cast(MONEY_SUM).alias(c) for c in ("MTD", "QTD", "YTD")])


def revenue_period_over_period(spark: SparkSession, star, start: dt.date = REPORT_START,
                               end: dt.date = REPORT_END) -> DataFrame:
    """Monthly revenue against the previous month and the same month a year earlier.

    Offsets are joins on a month number, so an empty month reads as zero
    instead of shifting the comparison as a row-based lag would.
    """
    monthly = star["fact_orders"].groupBy(month_index(date_from_key(F.col("OrderDateKey"))).alias("MonthIndex")) \
        .agg(F.sum("Revenue").alias("_rev"))
    spine = month_spine(spark, start, end)

    j = period_over_period(monthly, "_rev", {"_cur": 0, "_pm": 1, "_py": 12}, base=spine)
    cur, pm, py = (F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM) for c in ("_cur", "_pm", "_py"))
    out = j.select("YearMonth", cur.alias("Revenue"), pm.alias("PrevMonthRevenue"), py.alias("PrevYearRevenue"))

    def growth(prev: str) -> F.Column:
        return percent(F.col("Revenue") - F.col(prev), F.col(prev))

    def nonzero(prev: str) -> F.Column:
        return F.when(F.col(prev) != 0, growth(prev))

    return out.select("*", nonzero("PrevMonthRevenue").alias("MoMPct"), nonzero("PrevYearRevenue").alias("YoYPct"))


def rolling_30_day_revenue(spark: SparkSession, star, start: dt.date = REPORT_START,
                           end: dt.date = REPORT_END, days: int = 30) -> DataFrame:
    daily = _daily_revenue(star).filter(
        F.col("FullDate").between(F.lit(start - dt.timedelta(days=days - 1)), F.lit(end)))
    rolled = rolling_total(daily, "FullDate", ["DayRevenue", "DayOrders"], days)
    return day_spine(spark, start, end).join(rolled, "FullDate", "left").select(
        "FullDate", F.coalesce("DayRevenue", F.lit(0)).cast(MONEY_SUM).alias("Revenue30"),
        F.coalesce("DayOrders", F.lit(0)).cast("long").alias("Orders30"))


def executive_overview_monthly(spark: SparkSession, star, start: dt.date = REPORT_START,
                               end: dt.date = REPORT_END) -> DataFrame:
    orders = star["fact_orders"].filter(_in_period("OrderDateKey", start, end)).groupBy(
        month_index(date_from_key(F.col("OrderDateKey"))).alias("MonthIndex")).agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("Quantity").alias("_units"), F.sum("Revenue").alias("_rev"))
    ships = star["fact_shipments"].filter(_in_period("ShipDateKey", start, end)).groupBy(
        month_index(date_from_key(F.col("ShipDateKey"))).alias("MonthIndex")).agg(
        F.count(F.lit(1)).alias("_ships"), F.sum("OnTimeFlag").alias("_ontime"))
    j = month_spine(spark, start, end).join(orders, "MonthIndex", "left").join(ships, "MonthIndex", "left")
    return j.select(
        "YearMonth", F.coalesce("_orders", F.lit(0)).cast("long").alias("Orders"),
        F.coalesce("_units", F.lit(0)).cast("long").alias("Units"),
        F.coalesce("_rev", F.lit(0)).cast(MONEY_SUM).alias("Revenue"),
        F.coalesce("_ships", F.lit(0)).cast("long").alias("Shipments"),
        percent(F.col("_ontime"), F.col("_ships")).alias("OnTimePct"))


def approx_distinct_customers_by_month(star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per month."""
    o = orders_view(star, customer=False, product=False)
    return o.groupBy(year_month(F.col("OrderDate")).alias("YearMonth")).agg(
        F.approx_count_distinct("CustomerKey", rsd).cast("double").alias("EstimatedCustomers"))


def approx_order_value_quantiles_by_category(star, accuracy: int = 10000) -> DataFrame:
    """Quartiles of order revenue per category from mergeable quantile sketches."""
    o = orders_view(star, customer=False)
    q = F.percentile_approx("Revenue", [0.25, 0.5, 0.75], accuracy)
    g = o.groupBy("Category").agg(F.count(F.lit(1)).alias("Orders"), q.alias("_q"))
    return g.select("Category", "Orders", *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                                           for i, n in enumerate(["Q1", "Q2", "Q3"])])


# ----------------------------------------------------------- delivery KPIs

def on_time_delivery_by_month(star) -> DataFrame:
    return on_time_delivery(star, ["YearMonth"]).select("YearMonth", "Shipments", "OnTime", "OnTimePct")


def on_time_delivery_by_warehouse(star) -> DataFrame:
    return on_time_delivery(star, ["WarehouseID", "WarehouseName", "WarehouseRegion"])


def shipment_performance_by_carrier(star) -> DataFrame:
    return shipment_performance(star, ["CarrierName"])


def approx_transit_percentiles_by_carrier(star, accuracy: int = 10000) -> DataFrame:
    s = shipments_view(star).filter(F.col("DeliveryDays").isNotNull())
    g = s.groupBy("CarrierName").agg(F.count(F.lit(1)).alias("Shipments"),
                                     F.percentile_approx("DeliveryDays", [0.5, 0.9, 0.99], accuracy).alias("_p"))
    return g.select("CarrierName", "Shipments", *[F.col("_p")[i].cast("int").alias(n)
                                                  for i, n in enumerate(["P50", "P90", "P99"])])


def carrier_on_time_month_over_month(star) -> DataFrame:
    s = shipments_view(star)
    m = s.groupBy("CarrierName", month_index(F.col("ShipDate")).alias("MonthIndex")).agg(
        F.count(F.lit(1)).alias("Shipments"), F.sum("OnTimeFlag").alias("_on"))
    m = m.select("CarrierName", "MonthIndex", "Shipments", percent(F.col("_on"), F.col("Shipments")).alias("OnTimePct"))
    prev = m.select("CarrierName", (F.col("MonthIndex") + 1).alias("MonthIndex"), F.col("OnTimePct").alias("PrevOnTimePct"))
    j = m.join(prev, ["CarrierName", "MonthIndex"], "left")
    return j.select("CarrierName", month_label(F.col("MonthIndex")).alias("YearMonth"), "Shipments", "OnTimePct",
                    "PrevOnTimePct", F.round(F.col("OnTimePct") - F.col("PrevOnTimePct"), 2).alias("ChangePts"))


def rolling_28_day_on_time_by_carrier(star, days: int = 28) -> DataFrame:
    s = shipments_view(star)
    daily = s.groupBy("CarrierName", "ShipDate").agg(F.count(F.lit(1)).alias("Shipments28"),
                                                     F.sum("OnTimeFlag").alias("OnTime28"))
    rolled = rolling_total(daily, "ShipDate", ["Shipments28", "OnTime28"], days, by=["CarrierName"])
    present = daily.select("CarrierName", "ShipDate")
    out = present.join(rolled, ["CarrierName", "ShipDate"])
    return out.select("CarrierName", F.col("ShipDate").alias("FullDate"), F.col("Shipments28").cast("long"),
                      F.col("OnTime28").cast("long"),
                      percent(F.col("OnTime28"), F.col("Shipments28")).alias("OnTimePct28"))


def warehouse_throughput_by_month(star) -> DataFrame:
    s = shipments_view(star)
    return s.groupBy("WarehouseID", year_month(F.col("ShipDate")).alias("YearMonth")).agg(
        F.count(F.lit(1)).alias("Shipments"), F.count_distinct("OrderKey").alias("Orders"),
        F.sum("Quantity").cast("long").alias("Units"), F.sum("OnTimeFlag").cast("long").alias("OnTime"))


# ------------------------------------------------- cleaned-shipment reports

def late_shipment_detail(shipments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    late = shipments.filter(F.col("OnTimeFlag") == 0)
    sla = sla_days(F.col("Region"), rules)
    return late.select("ShipmentID", "OrderID", "CustomerID", "Region", "Carrier", "ShipDate", "DeliveryDate",
                       "DeliveryDays", sla.alias("SlaDays"), (F.col("DeliveryDays") - sla).alias("DaysOver"))


def cross_region_shipments(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    wh = warehouses.select("WarehouseID", F.col("Region").alias("WarehouseRegion"))
    j = shipments.join(wh, "WarehouseID")
    g = j.groupBy(F.col("Region").alias("CustomerRegion"), "WarehouseRegion").agg(
        F.count(F.lit(1)).alias("Shipments"), F.sum("OnTimeFlag").cast("long").alias("OnTime"),
        F.avg("DeliveryDays").alias("AvgDeliveryDays"))
    same = F.coalesce((F.col("CustomerRegion") == F.col("WarehouseRegion")).cast("int"), F.lit(0))
    return g.select("CustomerRegion", "WarehouseRegion", same.alias("SameRegion"), "Shipments", "OnTime",
                    "AvgDeliveryDays")


def order_to_delivery_by_region(pairs: DataFrame) -> DataFrame:
    """``pairs`` are cleaned shipments that still carry their order's OrderDate."""
    p = pairs.filter(F.col("OrderDate").isNotNull() & F.col("DeliveryDate").isNotNull())
    to_delivery = F.datediff("DeliveryDate", "OrderDate")
    return p.groupBy("Region").agg(
        F.count(F.lit(1)).alias("Shipments"), F.avg(F.datediff("ShipDate", "OrderDate")).alias("AvgOrderToShip"),
        F.avg(to_delivery).alias("AvgOrderToDelivery"), F.max(to_delivery).cast("int").alias("MaxOrderToDelivery"))


def order_fulfillment_status(raw_orders: DataFrame, raw_shipments: DataFrame) -> DataFrame:
    """Per order: distinct shipments, delivered ones, split/unshipped status, first ship day.

    Shipment rows are first reduced to one row per (OrderID, ShipmentID), so
    the join with orders moves shipments, not their repeated rows.
    """
    per_shipment = raw_shipments.filter(F.col("OrderID").isNotNull()).groupBy("OrderID", "ShipmentID").agg(
        F.max(F.col("DeliveryDate").isNotNull().cast("int")).alias("_delivered"), F.min("ShipDate").alias("_ship"))
    per_order = per_shipment.groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_delivered").alias("_d"), F.min("_ship").alias("FirstShipDate"))
    ids = raw_orders.select("OrderID").distinct()
    j = ids.join(per_order, "OrderID", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    status = F.when(n == 0, "unshipped").when(n == 1, "shipped").otherwise("split")
    return j.select("OrderID", n.alias("Shipments"), F.coalesce(F.col("_d"), F.lit(0)).cast("long").alias("Delivered"),
                    status.alias("Status"), "FirstShipDate")


# -------------------------------------------------------------- stock KPIs

def stock_risk_as_of(inventory: DataFrame, as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Latest snapshot per (warehouse, product) up to the end of ``as_of``, with status."""
    cutoff = F.lit((as_of + dt.timedelta(days=1)).isoformat() + " 00:00:00").cast("timestamp_ntz")
    inv = inventory.filter(F.col("InventoryDate") < cutoff)
    latest = latest_per_key(inv.select("WarehouseID", "ProductID", "InventoryDate", "IngestedAt", "StockLevel",
                                       "ReorderPoint"), ["WarehouseID", "ProductID"], ["InventoryDate", "IngestedAt"])
    sl, rp = F.col("StockLevel"), F.col("ReorderPoint")
    status = (F.when(sl == 0, "out").when(sl.isNull() | rp.isNull(), "unknown").when(sl <= rp, "low")
              .otherwise("ok"))
    shortfall = F.when(rp.isNotNull() & sl.isNotNull(), F.greatest(rp - sl, F.lit(0)))
    return latest.select("WarehouseID", "ProductID", "InventoryDate", "StockLevel", "ReorderPoint",
                         status.alias("Status"), shortfall.cast("int").alias("Shortfall"))


def stock_risk_summary_by_warehouse(risk: DataFrame, warehouses: DataFrame) -> DataFrame:
    g = risk.groupBy("WarehouseID").agg(
        F.count(F.lit(1)).alias("Pairs"), F.count_if(F.col("Status") == "out").alias("OutCount"),
        F.count_if(F.col("Status") == "low").alias("LowCount"), F.count_if(F.col("Status") == "ok").alias("OkCount"),
        F.count_if(F.col("Status") == "unknown").alias("UnknownCount"),
        F.coalesce(F.sum("Shortfall"), F.lit(0)).cast("long").alias("TotalShortfall"))
    wh = warehouses.select("WarehouseID", "WarehouseName", "Region")
    return g.join(wh, "WarehouseID", "left").select(
        "WarehouseID", "WarehouseName", "Region", "Pairs", "OutCount", "LowCount", "OkCount", "UnknownCount",
        "TotalShortfall")


def reorder_candidates(risk: DataFrame, dim_sup: DataFrame, as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    need = risk.filter(F.col("Status").isin("out", "low"))
    sup = dim_sup.filter(F.col("LeadTimeDays").isNotNull() & F.col("ProductID").isNotNull())
    fastest = keep_first(sup.select("ProductID", "LeadTimeDays", "SupplierID"), ["ProductID"], "LeadTimeDays",
                         drop_order=False)
    j = need.join(fastest, "ProductID", "left")
    return j.select("WarehouseID", "ProductID", "Status", "Shortfall", "SupplierID", "LeadTimeDays",
                    F.date_add(F.lit(as_of), F.col("LeadTimeDays")).alias("ExpectedArrival"))


def _stock_rows(inventory: DataFrame) -> DataFrame:
    """Snapshots with a stock level, exact repeats once, with the snapshot day."""
    return inventory.filter(F.col("StockLevel").isNotNull()).distinct() \
        .withColumn("_day", F.to_date("InventoryDate"))


def pair_average_stock(inventory: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Mean stock level per (warehouse, product) over snapshots in [start, end]."""
    rows = _stock_rows(inventory).filter(F.col("_day").between(F.lit(start), F.lit(end)))
    return rows.groupBy("WarehouseID", "ProductID").agg(F.avg("StockLevel").alias("_avg"))


def _turnover(units: str, stock: str, days_in_period: int | F.Column) -> list:
    turnover = F.when(F.col(stock) != 0, F.col(units).cast("double") / F.col(stock))
    days = F.lit(days_in_period) if isinstance(days_in_period, int) else days_in_period
    doi = F.when(turnover.isNotNull() & (turnover != 0), days.cast("double") / turnover)
    return [turnover.alias("Turnover"), doi.alias("DaysOfInventory")]


def inventory_turnover_by_product(star, inventory: DataFrame, year: int = 2024) -> DataFrame:
    t = inventory_turnover(star, inventory, dt.date(year, 1, 1), dt.date(year, 12, 31), ["ProductID"])
    return t.withColumnRenamed("Units", "UnitsSold")


def inventory_turnover_by_year(spark: SparkSession, star, inventory: DataFrame, first: int = 2022,
                               last: int = 2024) -> DataFrame:
    rows = _stock_rows(inventory).filter(F.year("_day").between(first, last))
    stock = rows.groupBy(F.year("_day").alias("Year"), "WarehouseID", "ProductID").agg(F.avg("StockLevel").alias("_a")) \
        .groupBy("Year").agg(F.sum("_a").alias("AvgStock"))
    sold = star["fact_orders"].filter(_in_period("OrderDateKey", dt.date(first, 1, 1), dt.date(last, 12, 31))) \
        .groupBy((F.col("OrderDateKey") / 10000).cast("int").alias("Year")).agg(F.sum("Quantity").alias("_u"))
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("Year"))
    j = years.join(stock, "Year", "left").join(sold, "Year", "left")
    days_in_year = F.dayofyear(F.make_date(F.col("Year"), F.lit(12), F.lit(31)))
    return j.select("Year", F.coalesce("_u", F.lit(0)).cast("long").alias("UnitsSold"),
                    F.coalesce("AvgStock", F.lit(0.0)).alias("AvgStock")) \
        .select("Year", "UnitsSold", "AvgStock", *_turnover("UnitsSold", "AvgStock", days_in_year))


def inventory_turnover_by_warehouse(star, inventory: DataFrame, year: int = 2024) -> DataFrame:
    t = inventory_turnover(star, inventory, dt.date(year, 1, 1), dt.date(year, 12, 31), ["WarehouseID"])
    return t.withColumnRenamed("Units", "UnitsShipped")


def average_stock_by_warehouse_month(inventory: DataFrame) -> DataFrame:
    rows = _stock_rows(inventory).withColumn("YearMonth", year_month(F.col("_day")))
    per_pair = rows.groupBy("WarehouseID", "YearMonth", "ProductID").agg(F.avg("StockLevel").alias("_a"))
    return per_pair.groupBy("WarehouseID", "YearMonth").agg(F.count(F.lit(1)).alias("Products"),
                                                           F.sum("_a").alias("AvgStock"))


def negative_stock_report(raw_inventory: DataFrame) -> DataFrame:
    neg = raw_inventory.filter(F.col("StockLevel") < 0)
    return neg.groupBy("WarehouseID").agg(
        F.count(F.lit(1)).alias("NegativeRows"), F.count_distinct("ProductID").alias("Products"),
        F.min("StockLevel").alias("MinStock"), F.sum(-F.col("StockLevel")).cast("long").alias("DeficitUnits"))


def supplier_fanout_report(inventory: DataFrame, dim_sup: DataFrame) -> DataFrame:
    per_product = dim_sup.filter(F.col("ProductID").isNotNull()).groupBy("ProductID") \
        .agg(F.count(F.lit(1)).alias("_s"))
    inv = inventory.groupBy("ProductID").agg(F.count(F.lit(1)).alias("_rows"), F.sum("StockLevel").alias("_stock"))
    j = inv.join(per_product, "ProductID", "left").withColumn("SupplierRows", F.coalesce("_s", F.lit(0)).cast("int"))
    g = j.groupBy("SupplierRows").agg(F.count("ProductID").alias("Products"),
                                      F.sum("_rows").cast("long").alias("InventoryRows"),
                                      F.coalesce(F.sum("_stock"), F.lit(0)).cast("long").alias("StockUnits"))
    return g.select("SupplierRows", "Products", "InventoryRows", "StockUnits",
                    (F.col("InventoryRows") * F.col("SupplierRows")).alias("FannedRows"),
                    (F.col("StockUnits") * F.col("SupplierRows")).alias("FannedStock"))


# ------------------------------------------------------------ supplier KPIs

def supplier_lead_time_by_country(dim_sup: DataFrame) -> DataFrame:
    return supplier_lead_time(dim_sup, ["Country"])


def supplier_risk_score(star, inventory: DataFrame, weights: tuple[float, float, float] = (0.5, 0.3, 0.2)) -> DataFrame:
    """Risk per (supplier, product) from lead time, low-stock share and late share.

    The longest lead time is one scalar; the stock and lateness shares are
    aggregated to one row per product before they meet the suppliers.
    """
    sup = star["dim_supplier"]
    longest = sup.agg(F.max("LeadTimeDays")).first()[0]
    lead = sup.groupBy("SupplierID", "ProductID").agg(F.max("LeadTimeDays").alias("_lead"))
    inv = inventory.filter(F.col("StockLevel").isNotNull() & F.col("ReorderPoint").isNotNull())
    stock = inv.groupBy("ProductID").agg(F.avg((F.col("StockLevel") <= F.col("ReorderPoint")).cast("double"))
                                         .alias("_stock"))
    late = star["fact_shipments"].select("ProductKey", "OnTimeFlag") \
        .join(star["dim_product"].select("ProductKey", "ProductID"), "ProductKey") \
        .groupBy("ProductID").agg(F.avg((F.col("OnTimeFlag") == 0).cast("double")).alias("_late"))
    j = lead.join(stock, "ProductID", "left").join(late, "ProductID", "left")
    lead_part = F.coalesce(F.col("_lead") / F.lit(longest).cast("double"), F.lit(0.0)) if longest else F.lit(0.0)
    w_lead, w_stock, w_late = weights
    out = j.select("SupplierID", "ProductID", lead_part.alias("LeadPart"),
                   F.coalesce("_stock", F.lit(0.0)).alias("StockPart"), F.coalesce("_late", F.lit(0.0)).alias("LatePart"))
    return out.withColumn("RiskScore", F.lit(100.0) * (F.lit(w_lead) * F.col("LeadPart") + F.lit(w_stock) *
                                                       F.col("StockPart") + F.lit(w_late) * F.col("LatePart")))


def price_band_violations(raw_orders: DataFrame, raw_products: DataFrame, low: str = "0.9",
                          high: str = "1.1") -> DataFrame:
    o = raw_orders.filter(F.col("UnitPrice").isNotNull()).select("ProductID", "UnitPrice")
    p = raw_products.filter(F.col("BasePrice").isNotNull()).select("ProductID", "Category", "BasePrice")
    j = o.join(p, "ProductID")
    lo, hi = F.lit(Decimal(low)) * F.col("BasePrice"), F.lit(Decimal(high)) * F.col("BasePrice")
    return j.groupBy("Category").agg(
        F.count(F.lit(1)).alias("Pairs"), F.count_if(F.col("UnitPrice") < lo).alias("Below"),
        F.count_if(F.col("UnitPrice") > hi).alias("Above"),
        F.max(F.try_divide(F.col("UnitPrice").cast("double"), F.col("BasePrice").cast("double"))).alias("MaxRatio"))



def shipped_units(star, start: dt.date, end: dt.date) -> DataFrame:
    """Units of the orders shipped from each warehouse in [start, end] per product, as ``_units``.

    An order counts once per warehouse, however many shipments it took.
    """
    return (star["fact_shipments"].filter(_in_period("ShipDateKey", start, end))
            .join(star["dim_warehouse"].select("WarehouseKey", "WarehouseID"), "WarehouseKey")
            .select("WarehouseID", "OrderKey", "ProductKey", "Quantity").distinct()
            .join(star["dim_product"].select("ProductKey", "ProductID"), "ProductKey")
            .groupBy("WarehouseID", "ProductID").agg(F.sum("Quantity").alias("_units")))


def stock_cover_as_of(star, inventory: DataFrame, as_of: dt.date = dt.date(2024, 6, 30),
                      window_days: int = 90) -> DataFrame:
    """Days of stock cover per (warehouse, product) on ``as_of``.

    Stock is the latest snapshot up to the end of ``as_of`` (as in
    :func:`stock_risk_as_of`). Demand is the units shipped from that warehouse
    for that product over the ``window_days`` days ending on ``as_of``, each
    (warehouse, order) counted once with its order quantity. CoverDays =
    StockLevel / (units / window_days); null without shipments or stock.
    """
    risk = stock_risk_as_of(inventory, as_of)
    shipped = shipped_units(star, as_of - dt.timedelta(days=window_days - 1), as_of)
    j = risk.join(shipped, ["WarehouseID", "ProductID"], "left")
    units = F.coalesce(F.col("_units"), F.lit(0)).cast("long")
    daily = units.cast("double") / F.lit(float(window_days))
    cover = F.when(daily > 0, F.col("StockLevel").cast("double") / daily)
    return j.select("WarehouseID", "ProductID", "StockLevel", "Status", units.alias("UnitsShipped"),
                    daily.alias("DailyUnits"), cover.alias("CoverDays"))
