"""Reference SQL (DuckDB dialect) for the star schema and the KPIs.

The star is expressed with natural ids instead of surrogate keys (whose
values are arbitrary), which is enough to state every count, sum and
grouping the Spark jobs report. ``STAR_CTES`` extends the cleaning CTEs.
"""

from supplyspark.plans.cleaning_sql import CLEANED_CTES

CAL = "DATE '2019-01-01' AND DATE '2025-12-31'"

STAR_CTES = CLEANED_CTES + f""",
dim_customer AS (SELECT DISTINCT CustomerID, Segment, Country, Region FROM clean_customers),
dim_product AS (SELECT DISTINCT ProductID, Category, BasePrice FROM raw_products),
dim_supplier AS (SELECT DISTINCT SupplierID, ProductID, Country, LeadTimeDays FROM clean_suppliers),
dim_warehouse AS (SELECT DISTINCT WarehouseID, WarehouseName, Region FROM raw_warehouses),
carrier_groups AS (
  SELECT lower(rtrim(Carrier)) AS ck, min(Carrier) AS CarrierName FROM raw_shipments
  WHERE Carrier IS NOT NULL GROUP BY 1
),
orders_flagged AS (
  SELECT o.*,
    CASE WHEN NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.CustomerID = o.CustomerID) THEN 'unknown customer'
         WHEN NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.ProductID = o.ProductID) THEN 'unknown product'
         WHEN o.OrderDate IS NULL OR o.OrderDate NOT BETWEEN {CAL} THEN 'date outside calendar'
         WHEN o.Quantity IS NULL OR o.UnitPrice IS NULL OR o.Revenue IS NULL THEN 'missing measure'
    END AS Reason
  FROM clean_orders o
),
fo AS MATERIALIZED (
  SELECT row_number() OVER () AS OrderKey, o.OrderID, o.OrderDate,
         CAST(strftime(o.OrderDate, '%Y%m%d') AS INTEGER) AS OrderDateKey, o.Quantity, o.UnitPrice, o.Revenue,
         c.CustomerID, c.Segment, c.Region, p.ProductID, p.Category
  FROM orders_flagged o JOIN dim_customer c ON o.CustomerID = c.CustomerID
       JOIN dim_product p ON o.ProductID = p.ProductID
  WHERE o.Reason IS NULL
),
shipments_flagged AS (
  SELECT s.*,
    CASE WHEN NOT EXISTS (SELECT 1 FROM fo WHERE fo.OrderID = s.OrderID) THEN 'unknown order'
         WHEN NOT EXISTS (SELECT 1 FROM dim_warehouse w WHERE w.WarehouseID = s.WarehouseID) THEN 'unknown warehouse'
         WHEN NOT EXISTS (SELECT 1 FROM carrier_groups g WHERE g.ck = lower(rtrim(s.Carrier))) THEN 'unknown carrier'
         WHEN s.ShipDate IS NULL OR s.DeliveryDate IS NULL OR s.ShipDate NOT BETWEEN {CAL}
              OR s.DeliveryDate NOT BETWEEN {CAL} THEN 'date outside calendar'
    END AS Reason
  FROM clean_shipments s
),
fs AS (
  SELECT s.ShipmentID, s.ShipDate, s.DeliveryDate, s.DeliveryDays, s.OnTimeFlag, fo.OrderKey, fo.OrderDate,
         fo.Quantity, w.WarehouseID, w.WarehouseName, w.Region AS WarehouseRegion, g.CarrierName
  FROM shipments_flagged s JOIN fo ON s.OrderID = fo.OrderID
       JOIN dim_warehouse w ON s.WarehouseID = w.WarehouseID
       JOIN carrier_groups g ON g.ck = lower(rtrim(s.Carrier))
  WHERE s.Reason IS NULL
),
inventory_flagged AS (
  SELECT i.*,
    CASE WHEN NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.ProductID = i.ProductID) THEN 'unknown product'
         WHEN NOT EXISTS (SELECT 1 FROM dim_warehouse w WHERE w.WarehouseID = i.WarehouseID) THEN 'unknown warehouse'
         WHEN NOT EXISTS (SELECT 1 FROM dim_supplier d WHERE d.ProductID = i.ProductID) THEN 'no supplier'
         WHEN CAST(i.InventoryDate AS DATE) NOT BETWEEN {CAL} THEN 'date outside calendar'
         WHEN i.StockLevel IS NULL THEN 'missing measure'
    END AS Reason
  FROM clean_inventory i
),
fi AS (
  SELECT i.WarehouseID, i.ProductID, CAST(i.InventoryDate AS DATE) AS InventoryDay, i.StockLevel, i.ReorderPoint,
         d.SupplierID
  FROM inventory_flagged i JOIN dim_product p ON p.ProductID = i.ProductID
       JOIN dim_warehouse w ON w.WarehouseID = i.WarehouseID
       JOIN dim_supplier d ON d.ProductID = i.ProductID
  WHERE i.Reason IS NULL
),
stock_rows AS (
  SELECT DISTINCT * FROM clean_inventory WHERE StockLevel IS NOT NULL
),
stock_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY WarehouseID, ProductID ORDER BY InventoryDate DESC, IngestedAt DESC,
                                 StockLevel DESC NULLS LAST, ReorderPoint DESC NULLS LAST) AS rn
    FROM clean_inventory WHERE InventoryDate < TIMESTAMP '2024-07-01 00:00:00') t
  WHERE rn = 1
),
stock_risk AS (
  SELECT WarehouseID, ProductID, InventoryDate, StockLevel, ReorderPoint,
    CASE WHEN StockLevel = 0 THEN 'out' WHEN StockLevel IS NULL OR ReorderPoint IS NULL THEN 'unknown'
         WHEN StockLevel <= ReorderPoint THEN 'low' ELSE 'ok' END AS Status,
    CASE WHEN StockLevel IS NULL OR ReorderPoint IS NULL THEN NULL
         ELSE CAST(greatest(ReorderPoint - StockLevel, 0) AS INTEGER) END AS Shortfall
  FROM stock_latest
),
months AS (
  SELECT strftime(d, '%Y-%m') AS YearMonth, year(d) * 12 + month(d) - 1 AS MonthIndex
  FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) t(d)
),
days AS (
  SELECT CAST(d AS DATE) AS FullDate FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) t(d)
)"""


def with_star(select: str, extra_ctes: str = "") -> str:
    extra = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {STAR_CTES}{extra}\n{select}"


def _pct(num: str, den: str) -> str:
    return f"round(100.0::DOUBLE * ({num}) / NULLIF({den}, 0), 2)"


FACT_REJECTS_SQL = with_star("""
SELECT 'orders' AS FactTable, Reason, count(*) AS Rows FROM orders_flagged WHERE Reason IS NOT NULL GROUP BY Reason
UNION ALL
SELECT 'shipments', Reason, count(*) FROM shipments_flagged WHERE Reason IS NOT NULL GROUP BY Reason
UNION ALL
SELECT 'inventory', Reason, count(*) FROM inventory_flagged WHERE Reason IS NOT NULL GROUP BY Reason""")

_DIM_COUNTS = """
SELECT 'dim_customer' AS TableName, (SELECT count(*) FROM dim_customer) AS Rows
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'dim_supplier', (SELECT count(*) FROM dim_supplier)
UNION ALL SELECT 'dim_warehouse', (SELECT count(*) FROM dim_warehouse)
UNION ALL SELECT 'dim_carrier', (SELECT count(*) + max(CASE WHEN EXISTS (SELECT 1 FROM raw_shipments WHERE Carrier IS NULL)
                                               THEN 1 ELSE 0 END) FROM carrier_groups)
UNION ALL SELECT 'dim_date', 2557"""

_FACT_COUNTS = """
SELECT 'fact_orders' AS TableName, (SELECT count(*) FROM fo) AS Rows,
       (SELECT count(*) FROM orders_flagged WHERE Reason IS NOT NULL) AS Rejected
UNION ALL SELECT 'fact_shipments', (SELECT count(*) FROM fs),
       (SELECT count(*) FROM shipments_flagged WHERE Reason IS NOT NULL)
UNION ALL SELECT 'fact_inventory', (SELECT count(*) FROM fi),
       (SELECT count(*) FROM inventory_flagged WHERE Reason IS NOT NULL)"""

LOAD_DIMENSIONS_SQL = with_star(_DIM_COUNTS)
LOAD_FACTS_SQL = with_star(_FACT_COUNTS)
BUILD_WAREHOUSE_SQL = with_star(f"SELECT TableName, Rows, 0 AS Rejected FROM ({_DIM_COUNTS}) d UNION ALL {_FACT_COUNTS}")

CLEAN_ALL_TABLES_SQL = with_star("""
SELECT 'customers' AS "Table", (SELECT count(*) FROM raw_customers) AS RowsIn, (SELECT count(*) FROM clean_customers) AS RowsOut
UNION ALL SELECT 'products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM raw_products)
UNION ALL SELECT 'suppliers', (SELECT count(*) FROM raw_suppliers), (SELECT count(*) FROM clean_suppliers)
UNION ALL SELECT 'warehouses', (SELECT count(*) FROM raw_warehouses), (SELECT count(*) FROM raw_warehouses)
UNION ALL SELECT 'orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM clean_orders)
UNION ALL SELECT 'shipments', (SELECT count(*) FROM raw_shipments), (SELECT count(*) FROM clean_shipments)
UNION ALL SELECT 'inventory', (SELECT count(*) FROM raw_inventory), (SELECT count(*) FROM clean_inventory)""")

EXECUTIVE_OVERVIEW_MONTHLY_SQL = with_star(f"""
SELECT m.YearMonth, COALESCE(o.Orders, 0)::BIGINT AS Orders, COALESCE(o.Units, 0)::BIGINT AS Units,
       COALESCE(o.Revenue, 0)::DECIMAL(38,2) AS Revenue, COALESCE(s.Shipments, 0)::BIGINT AS Shipments,
       {_pct('s.OnTime', 's.Shipments')} AS OnTimePct
FROM months m
LEFT JOIN (SELECT strftime(OrderDate, '%Y-%m') AS ym, count(*) AS Orders, sum(Quantity) AS Units,
                  sum(Revenue) AS Revenue FROM fo GROUP BY 1) o ON o.ym = m.YearMonth
LEFT JOIN (SELECT strftime(ShipDate, '%Y-%m') AS ym, count(*) AS Shipments, sum(OnTimeFlag) AS OnTime
           FROM fs GROUP BY 1) s ON s.ym = m.YearMonth""")

REVENUE_BY_WEEKDAY_SQL = with_star("""
SELECT dayofweek(OrderDate) + 1 AS DayOfWeek, dayname(OrderDate) AS DayName,
       CASE WHEN dayofweek(OrderDate) IN (0, 6) THEN 1 ELSE 0 END AS IsWeekend, count(*) AS Orders,
       sum(Revenue)::DECIMAL(38,2) AS Revenue, sum(Revenue)::DOUBLE / count(*) AS AvgOrderRevenue
FROM fo GROUP BY 1, 2, 3""")

AVERAGE_STOCK_BY_WAREHOUSE_MONTH_SQL = with_star("""
SELECT WarehouseID, YearMonth, count(*) AS Products, sum(a) AS AvgStock FROM (
  SELECT WarehouseID, strftime(CAST(InventoryDate AS DATE), '%Y-%m') AS YearMonth, ProductID, avg(StockLevel) AS a
  FROM stock_rows GROUP BY 1, 2, 3) t
GROUP BY 1, 2""")

STOCK_RISK_AS_OF_SQL = with_star("SELECT * FROM stock_risk")

STOCK_RISK_SUMMARY_BY_WAREHOUSE_SQL = with_star("""
SELECT r.WarehouseID, w.WarehouseName, w.Region, count(*) AS Pairs,
       count(*) FILTER (WHERE Status = 'out') AS OutCount, count(*) FILTER (WHERE Status = 'low') AS LowCount,
       count(*) FILTER (WHERE Status = 'ok') AS OkCount, count(*) FILTER (WHERE Status = 'unknown') AS UnknownCount,
       COALESCE(sum(Shortfall), 0) AS TotalShortfall
FROM stock_risk r LEFT JOIN raw_warehouses w ON r.WarehouseID = w.WarehouseID
GROUP BY r.WarehouseID, w.WarehouseName, w.Region""")

REORDER_CANDIDATES_SQL = with_star("""
SELECT r.WarehouseID, r.ProductID, r.Status, r.Shortfall, f.SupplierID, f.LeadTimeDays,
       CAST(DATE '2024-06-30' + f.LeadTimeDays AS DATE) AS ExpectedArrival
FROM stock_risk r LEFT JOIN (
  SELECT ProductID, SupplierID, LeadTimeDays FROM (
    SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY LeadTimeDays, SupplierID) AS rn
    FROM dim_supplier WHERE LeadTimeDays IS NOT NULL AND ProductID IS NOT NULL) t WHERE rn = 1) f
  ON f.ProductID = r.ProductID
WHERE r.Status IN ('out', 'low')""")

NEGATIVE_STOCK_REPORT_SQL = """
SELECT WarehouseID, count(*) AS NegativeRows, count(DISTINCT ProductID) AS Products, min(StockLevel) AS MinStock,
       sum(-StockLevel) AS DeficitUnits
FROM raw_inventory WHERE StockLevel < 0 GROUP BY WarehouseID"""

SUPPLIER_FANOUT_REPORT_SQL = with_star("""
SELECT SupplierRows, count(DISTINCT ProductID) AS Products, count(*) AS InventoryRows,
       COALESCE(sum(StockLevel), 0) AS StockUnits, count(*) * SupplierRows AS FannedRows,
       COALESCE(sum(StockLevel), 0) * SupplierRows AS FannedStock
FROM (SELECT i.*, CAST((SELECT count(*) FROM dim_supplier d WHERE d.ProductID = i.ProductID) AS INTEGER) AS SupplierRows
      FROM clean_inventory i) t
GROUP BY SupplierRows""")

REVENUE_BY_MONTH_CATEGORY_SQL = with_star("""
SELECT strftime(OrderDate, '%Y-%m') AS YearMonth, Category, count(*) AS Orders, sum(Quantity) AS Units,
       sum(Revenue)::DECIMAL(38,2) AS Revenue
FROM fo GROUP BY 1, 2""")

REVENUE_ROLLUP_REGION_SEGMENT_SQL = with_star("""
SELECT CASE grouping(Region, Segment) WHEN 0 THEN 'region_segment' WHEN 1 THEN 'region' ELSE 'all' END AS Level,
       Region, Segment, count(*) AS Orders, sum(Revenue)::DECIMAL(38,2) AS Revenue
FROM fo GROUP BY ROLLUP (Region, Segment)""")

ON_TIME_DELIVERY_BY_MONTH_SQL = with_star(f"""
SELECT strftime(ShipDate, '%Y-%m') AS YearMonth, count(*) AS Shipments, sum(OnTimeFlag) AS OnTime,
       {_pct('sum(OnTimeFlag)', 'count(*)')} AS OnTimePct
FROM fs GROUP BY 1""")

ON_TIME_DELIVERY_BY_WAREHOUSE_SQL = with_star(f"""
SELECT WarehouseID, WarehouseName, WarehouseRegion, count(*) AS Shipments, sum(OnTimeFlag) AS OnTime,
       {_pct('sum(OnTimeFlag)', 'count(*)')} AS OnTimePct, avg(DeliveryDays) AS AvgDeliveryDays
FROM fs GROUP BY 1, 2, 3""")

SHIPMENT_PERFORMANCE_BY_CARRIER_SQL = with_star("""
SELECT a.CarrierName, a.Shipments, a.Late, a.AvgDeliveryDays, p.P90DeliveryDays, a.AvgDaysToShip
FROM (SELECT CarrierName, count(*) AS Shipments, count(*) FILTER (WHERE OnTimeFlag = 0) AS Late,
             avg(DeliveryDays) AS AvgDeliveryDays, avg(ShipDate - OrderDate) AS AvgDaysToShip
      FROM fs GROUP BY 1) a
LEFT JOIN (SELECT CarrierName, CAST(min(DeliveryDays) FILTER (WHERE cd >= 0.9) AS INTEGER) AS P90DeliveryDays
           FROM (SELECT CarrierName, DeliveryDays,
                        cume_dist() OVER (PARTITION BY CarrierName ORDER BY DeliveryDays) AS cd
                 FROM fs WHERE DeliveryDays IS NOT NULL) t GROUP BY 1) p
  ON a.CarrierName = p.CarrierName""")

_STOCK_BY_YEAR = """
SELECT year(CAST(InventoryDate AS DATE)) AS Year, WarehouseID, ProductID, avg(StockLevel) AS a
FROM stock_rows GROUP BY 1, 2, 3"""

INVENTORY_TURNOVER_BY_PRODUCT_SQL = with_star(f"""
SELECT s.ProductID, COALESCE(u.units, 0)::BIGINT AS UnitsSold, s.AvgStock,
       CASE WHEN s.AvgStock <> 0 THEN COALESCE(u.units, 0)::DOUBLE / s.AvgStock END AS Turnover,
       CASE WHEN s.AvgStock <> 0 AND COALESCE(u.units, 0) <> 0
            THEN 366.0::DOUBLE / (COALESCE(u.units, 0)::DOUBLE / s.AvgStock) END AS DaysOfInventory
FROM (SELECT ProductID, sum(a) AS AvgStock FROM ({_STOCK_BY_YEAR}) t WHERE Year = 2024 GROUP BY 1) s
LEFT JOIN (SELECT ProductID, sum(Quantity) AS units FROM fo WHERE year(OrderDate) = 2024 GROUP BY 1) u
  ON u.ProductID = s.ProductID""")

INVENTORY_TURNOVER_BY_YEAR_SQL = with_star(f"""
SELECT y.Year, COALESCE(u.units, 0)::BIGINT AS UnitsSold, COALESCE(s.AvgStock, 0)::DOUBLE AS AvgStock,
       CASE WHEN COALESCE(s.AvgStock, 0) <> 0 THEN COALESCE(u.units, 0)::DOUBLE / s.AvgStock END AS Turnover,
       CASE WHEN COALESCE(s.AvgStock, 0) <> 0 AND COALESCE(u.units, 0) <> 0
            THEN dayofyear(make_date(y.Year, 12, 31))::DOUBLE / (COALESCE(u.units, 0)::DOUBLE / s.AvgStock) END
         AS DaysOfInventory
FROM (SELECT 2022 AS Year UNION ALL SELECT 2023 UNION ALL SELECT 2024) y
LEFT JOIN (SELECT Year, sum(a) AS AvgStock FROM ({_STOCK_BY_YEAR}) t GROUP BY 1) s ON s.Year = y.Year
LEFT JOIN (SELECT year(OrderDate) AS Year, sum(Quantity) AS units FROM fo GROUP BY 1) u ON u.Year = y.Year""")

INVENTORY_TURNOVER_BY_WAREHOUSE_SQL = with_star(f"""
SELECT s.WarehouseID, COALESCE(u.units, 0)::BIGINT AS UnitsShipped, s.AvgStock,
       CASE WHEN s.AvgStock <> 0 THEN COALESCE(u.units, 0)::DOUBLE / s.AvgStock END AS Turnover,
       CASE WHEN s.AvgStock <> 0 AND COALESCE(u.units, 0) <> 0
            THEN 366.0::DOUBLE / (COALESCE(u.units, 0)::DOUBLE / s.AvgStock) END AS DaysOfInventory
FROM (SELECT WarehouseID, sum(a) AS AvgStock FROM ({_STOCK_BY_YEAR}) t WHERE Year = 2024 GROUP BY 1) s
LEFT JOIN (SELECT WarehouseID, sum(Quantity) AS units FROM (
             SELECT DISTINCT WarehouseID, OrderKey, Quantity FROM fs WHERE year(ShipDate) = 2024) d GROUP BY 1) u
  ON u.WarehouseID = s.WarehouseID""")

SUPPLIER_LEAD_TIME_BY_COUNTRY_SQL = with_star("""
SELECT Country, count(DISTINCT SupplierID) AS Suppliers, count(*) AS Rows, avg(LeadTimeDays) AS AvgLeadTime,
       quantile_cont(LeadTimeDays, 0.5)::DOUBLE AS MedianLeadTime, max(LeadTimeDays) AS MaxLeadTime
FROM dim_supplier GROUP BY Country""")

SUPPLIER_RISK_SCORE_SQL = with_star("""
SELECT l.SupplierID, l.ProductID, COALESCE(l.lead / (SELECT max(LeadTimeDays) FROM dim_supplier)::DOUBLE, 0) AS LeadPart,
       COALESCE(s.part, 0) AS StockPart, COALESCE(t.part, 0) AS LatePart,
       100.0::DOUBLE * (0.5 * COALESCE(l.lead / (SELECT max(LeadTimeDays) FROM dim_supplier)::DOUBLE, 0)
                        + 0.3 * COALESCE(s.part, 0) + 0.2 * COALESCE(t.part, 0)) AS RiskScore
FROM (SELECT SupplierID, ProductID, max(LeadTimeDays) AS lead FROM dim_supplier GROUP BY 1, 2) l
LEFT JOIN (SELECT ProductID, avg(CASE WHEN StockLevel <= ReorderPoint THEN 1.0 ELSE 0.0 END)::DOUBLE AS part
           FROM clean_inventory WHERE StockLevel IS NOT NULL AND ReorderPoint IS NOT NULL GROUP BY 1) s
  ON s.ProductID = l.ProductID
LEFT JOIN (SELECT fo.ProductID, avg(CASE WHEN fs.OnTimeFlag = 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS part
           FROM fs JOIN fo ON fs.OrderKey = fo.OrderKey GROUP BY 1) t
  ON t.ProductID = l.ProductID""")

REVENUE_PERIOD_TO_DATE_SQL = with_star("""
SELECT FullDate, DayRevenue,
  sum(DayRevenue) OVER (PARTITION BY year(FullDate), month(FullDate) ORDER BY FullDate)::DECIMAL(38,2) AS MTD,
  sum(DayRevenue) OVER (PARTITION BY year(FullDate), quarter(FullDate) ORDER BY FullDate)::DECIMAL(38,2) AS QTD,
  sum(DayRevenue) OVER (PARTITION BY year(FullDate) ORDER BY FullDate)::DECIMAL(38,2) AS YTD
FROM (SELECT d.FullDate, COALESCE(sum(fo.Revenue), 0)::DECIMAL(38,2) AS DayRevenue
      FROM days d LEFT JOIN fo ON fo.OrderDate = d.FullDate GROUP BY d.FullDate) t""")

REVENUE_PERIOD_OVER_PERIOD_SQL = with_star("""
SELECT m.YearMonth, COALESCE(c.r, 0)::DECIMAL(38,2) AS Revenue, COALESCE(p.r, 0)::DECIMAL(38,2) AS PrevMonthRevenue,
       COALESCE(y.r, 0)::DECIMAL(38,2) AS PrevYearRevenue,
       CASE WHEN COALESCE(p.r, 0) <> 0 THEN round(100.0::DOUBLE * (COALESCE(c.r, 0) - p.r)::DOUBLE / p.r::DOUBLE, 2) END
         AS MoMPct,
       CASE WHEN COALESCE(y.r, 0) <> 0 THEN round(100.0::DOUBLE * (COALESCE(c.r, 0) - y.r)::DOUBLE / y.r::DOUBLE, 2) END
         AS YoYPct
FROM months m
LEFT JOIN (SELECT year(OrderDate) * 12 + month(OrderDate) - 1 AS mi, sum(Revenue) AS r FROM fo GROUP BY 1) c
  ON c.mi = m.MonthIndex
LEFT JOIN (SELECT year(OrderDate) * 12 + month(OrderDate) AS mi, sum(Revenue) AS r FROM fo GROUP BY 1) p
  ON p.mi = m.MonthIndex
LEFT JOIN (SELECT year(OrderDate) * 12 + month(OrderDate) + 11 AS mi, sum(Revenue) AS r FROM fo GROUP BY 1) y
  ON y.mi = m.MonthIndex""")

ROLLING_30_DAY_REVENUE_SQL = with_star("""
SELECT d.FullDate, COALESCE(sum(fo.Revenue), 0)::DECIMAL(38,2) AS Revenue30, count(fo.OrderKey) AS Orders30
FROM days d LEFT JOIN fo ON fo.OrderDate BETWEEN d.FullDate - 29 AND d.FullDate
GROUP BY d.FullDate""")

TOP_CUSTOMERS_BY_REVENUE_SQL = with_star("""
SELECT Region, CAST(Rank AS INTEGER) AS Rank, CustomerID, Revenue, Orders FROM (
  SELECT Region, CustomerID, sum(Revenue)::DECIMAL(38,2) AS Revenue, count(*) AS Orders,
         row_number() OVER (PARTITION BY Region ORDER BY sum(Revenue) DESC, CustomerID) AS Rank
  FROM fo GROUP BY Region, CustomerID) t
WHERE Rank <= 10""")

TOP_PRODUCTS_PER_CATEGORY_SQL = with_star("""
SELECT Category, CAST(Rank AS INTEGER) AS Rank, ProductID, Units, Revenue FROM (
  SELECT Category, ProductID, sum(Quantity)::BIGINT AS Units, sum(Revenue)::DECIMAL(38,2) AS Revenue,
         row_number() OVER (PARTITION BY Category ORDER BY sum(Quantity) DESC, sum(Revenue) DESC, ProductID) AS Rank
  FROM fo GROUP BY Category, ProductID) t
WHERE Rank <= 5""")

REVENUE_BY_CUSTOMER_SQL = with_star("""
SELECT CustomerID, count(*) AS Orders, sum(Quantity)::BIGINT AS Units, sum(Revenue)::DECIMAL(38,2) AS Revenue,
       min(OrderDate) AS FirstOrderDate, max(OrderDate) AS LastOrderDate
FROM fo GROUP BY CustomerID""")

LATE_SHIPMENT_DETAIL_SQL = with_star("""
SELECT ShipmentID, OrderID, CustomerID, Region, Carrier, ShipDate, DeliveryDate, DeliveryDays,
       CASE Region WHEN 'North America' THEN 7 WHEN 'APAC' THEN 12 END AS SlaDays,
       DeliveryDays - CASE Region WHEN 'North America' THEN 7 WHEN 'APAC' THEN 12 END AS DaysOver
FROM clean_shipments WHERE OnTimeFlag = 0""")

ORDER_FULFILLMENT_STATUS_SQL = """
WITH per_shipment AS (
  SELECT OrderID, ShipmentID, max(CASE WHEN DeliveryDate IS NOT NULL THEN 1 ELSE 0 END) AS delivered,
         min(ShipDate) AS ship
  FROM raw_shipments WHERE OrderID IS NOT NULL GROUP BY 1, 2),
per_order AS (SELECT OrderID, count(*) AS n, sum(delivered) AS d, min(ship) AS FirstShipDate FROM per_shipment GROUP BY 1)
SELECT o.OrderID, COALESCE(p.n, 0) AS Shipments, COALESCE(p.d, 0) AS Delivered,
       CASE WHEN COALESCE(p.n, 0) = 0 THEN 'unshipped' WHEN p.n = 1 THEN 'shipped' ELSE 'split' END AS Status,
       p.FirstShipDate
FROM (SELECT DISTINCT OrderID FROM raw_orders) o LEFT JOIN per_order p ON p.OrderID = o.OrderID"""

CROSS_REGION_SHIPMENTS_SQL = with_star("""
SELECT s.Region AS CustomerRegion, w.Region AS WarehouseRegion,
       CASE WHEN s.Region = w.Region THEN 1 ELSE 0 END AS SameRegion, count(*) AS Shipments,
       sum(OnTimeFlag) AS OnTime, avg(DeliveryDays) AS AvgDeliveryDays
FROM clean_shipments s JOIN raw_warehouses w ON s.WarehouseID = w.WarehouseID
GROUP BY 1, 2, 3""")

ORDER_TO_DELIVERY_BY_REGION_SQL = with_star("""
SELECT c.Region, count(*) AS Shipments, avg(f.Ship1 - f.OrderDate) AS AvgOrderToShip,
       avg(f.Delivery2 - f.OrderDate) AS AvgOrderToDelivery, CAST(max(f.Delivery2 - f.OrderDate) AS INTEGER)
         AS MaxOrderToDelivery
FROM ship_fixed f LEFT JOIN clean_customers c ON f.CustomerID = c.CustomerID
WHERE f.OrderDate IS NOT NULL AND f.Delivery2 IS NOT NULL
GROUP BY c.Region""")

CARRIER_ON_TIME_MONTH_OVER_MONTH_SQL = with_star(extra_ctes=f"""
m AS (
  SELECT CarrierName, year(ShipDate) * 12 + month(ShipDate) - 1 AS mi, strftime(ShipDate, '%Y-%m') AS YearMonth,
         count(*) AS Shipments, {_pct('sum(OnTimeFlag)', 'count(*)')} AS OnTimePct
  FROM fs GROUP BY 1, 2, 3)""", select="""
SELECT a.CarrierName, a.YearMonth, a.Shipments, a.OnTimePct, b.OnTimePct AS PrevOnTimePct,
       round(a.OnTimePct - b.OnTimePct, 2) AS ChangePts
FROM m a LEFT JOIN m b ON a.CarrierName = b.CarrierName AND b.mi = a.mi - 1""")

ROLLING_28_DAY_ON_TIME_BY_CARRIER_SQL = with_star(
    extra_ctes="daily AS (SELECT CarrierName, ShipDate, count(*) AS n, sum(OnTimeFlag) AS o FROM fs GROUP BY 1, 2)",
    select=f"""
SELECT a.CarrierName, a.ShipDate AS FullDate, sum(b.n) AS Shipments28, sum(b.o) AS OnTime28,
       {_pct('sum(b.o)', 'sum(b.n)')} AS OnTimePct28
FROM daily a JOIN daily b ON a.CarrierName = b.CarrierName AND b.ShipDate BETWEEN a.ShipDate - 27 AND a.ShipDate
GROUP BY 1, 2""")

WAREHOUSE_THROUGHPUT_BY_MONTH_SQL = with_star("""
SELECT WarehouseID, strftime(ShipDate, '%Y-%m') AS YearMonth, count(*) AS Shipments,
       count(DISTINCT OrderKey) AS Orders, sum(Quantity) AS Units, sum(OnTimeFlag) AS OnTime
FROM fs GROUP BY 1, 2""")

PRICE_BAND_VIOLATIONS_SQL = """
SELECT p.Category, count(*) AS Pairs, count(*) FILTER (WHERE o.UnitPrice < 0.9 * p.BasePrice) AS Below,
       count(*) FILTER (WHERE o.UnitPrice > 1.1 * p.BasePrice) AS Above,
       max(o.UnitPrice::DOUBLE / NULLIF(p.BasePrice::DOUBLE, 0)) AS MaxRatio
FROM raw_orders o JOIN raw_products p ON o.ProductID = p.ProductID
WHERE o.UnitPrice IS NOT NULL AND p.BasePrice IS NOT NULL
GROUP BY p.Category"""

CUSTOMER_SEGMENT_MIX_SQL = with_star("""
SELECT c.Region, c.Segment, count(*) AS Customers, count(r.rev) AS OrderingCustomers,
       COALESCE(sum(r.rev), 0)::DECIMAL(38,2) AS Revenue
FROM dim_customer c LEFT JOIN (SELECT CustomerID, sum(Revenue) AS rev FROM fo GROUP BY 1) r
  ON r.CustomerID = c.CustomerID
GROUP BY 1, 2""")

WRITE_PARTITIONED_FACTS_SQL = with_star("""
SELECT 'fact_orders' AS TableName, CAST(year(OrderDate) AS INTEGER) AS Year, count(*) AS Rows FROM fo GROUP BY 2
UNION ALL SELECT 'fact_shipments', CAST(year(ShipDate) AS INTEGER), count(*) FROM fs GROUP BY 2
UNION ALL SELECT 'fact_inventory', CAST(year(InventoryDay) AS INTEGER), count(*) FROM fi GROUP BY 2""")

EXPORT_CLEANED_CSV_SQL = with_star("""
SELECT "Table", RowsOut AS RowsWritten, RowsOut AS RowsReadBack, 0 AS RowsDiffering FROM (
  SELECT 'customers' AS "Table", (SELECT count(*) FROM clean_customers) AS RowsOut
  UNION ALL SELECT 'products', (SELECT count(*) FROM raw_products)
  UNION ALL SELECT 'suppliers', (SELECT count(*) FROM clean_suppliers)
  UNION ALL SELECT 'warehouses', (SELECT count(*) FROM raw_warehouses)
  UNION ALL SELECT 'orders', (SELECT count(*) FROM clean_orders)
  UNION ALL SELECT 'shipments', (SELECT count(*) FROM clean_shipments)
  UNION ALL SELECT 'inventory', (SELECT count(*) FROM clean_inventory)
  UNION ALL SELECT 'quality_report', 5) t""")


def _not_null_rows() -> str:
    from supplyspark.plans.checks import required_columns
    from supplyspark.schemas import STAR_KEYS, STAR_TABLES

    natural = {  # star table -> (CTE, mapping from star column to an expression over the CTE)
        "dim_customer": ("dim_customer", {"CustomerID": "CustomerID"}),
        "dim_product": ("dim_product", {"ProductID": "ProductID"}),
        "dim_supplier": ("dim_supplier", {"SupplierID": "SupplierID", "ProductID": "ProductID"}),
        "dim_warehouse": ("dim_warehouse", {"WarehouseID": "WarehouseID"}),
        "dim_carrier": ("carrier_groups", {}),
    }
    rows = []
    for table in STAR_TABLES:
        for col in required_columns(table):
            cte, exprs = natural.get(table, (None, {}))
            if col in exprs:
                rows.append(f"SELECT '{table}' AS TableName, '{col}' AS ColumnName, "
                            f"(SELECT count(*) FROM {cte} WHERE {exprs[col]} IS NULL) AS Violations")
            else:
                # Keys, calendar attributes and fact columns are filled by the load itself.
                rows.append(f"SELECT '{table}' AS TableName, '{col}' AS ColumnName, 0 AS Violations")
    return "\nUNION ALL\n".join(rows)


CHECK_NOT_NULL_SQL = with_star(_not_null_rows())


def _repeats(table: str, col: str, source: str) -> str:
    return f"""SELECT '{table}' AS TableName, '{col}' AS KeyColumn, count(*) FILTER (WHERE v IS NULL) AS NullKeys,
  count(*) FILTER (WHERE v IS NOT NULL AND n > 1) AS RepeatedValues,
  COALESCE(sum(n) FILTER (WHERE v IS NOT NULL AND n > 1), 0) AS RepeatedRows
FROM (SELECT {col} AS v, count(*) AS n FROM {source} GROUP BY 1) g"""


CHECK_PRIMARY_KEY_SQL = with_star("\nUNION ALL\n".join(
    [f"SELECT '{t}' AS TableName, '{k}' AS KeyColumn, 0 AS NullKeys, 0 AS RepeatedValues, 0 AS RepeatedRows"
     for t, k in [("dim_customer", "CustomerKey"), ("dim_product", "ProductKey"), ("dim_supplier", "SupplierKey"),
                  ("dim_warehouse", "WarehouseKey"), ("dim_carrier", "CarrierKey"), ("dim_date", "DateKey"),
                  ("fact_orders", "OrderKey"), ("fact_shipments", "ShipmentKey"), ("fact_inventory", "InventoryKey")]]
    + [_repeats("dim_customer", "CustomerID", "dim_customer"), _repeats("dim_product", "ProductID", "dim_product"),
       _repeats("dim_supplier", "SupplierID", "dim_supplier"),
       _repeats("dim_warehouse", "WarehouseID", "dim_warehouse"),
       _repeats("fact_orders", "OrderID", "fo"), _repeats("fact_shipments", "ShipmentID", "fs")]))

STOCK_COVER_AS_OF_SQL = with_star("""
SELECT r.WarehouseID, r.ProductID, r.StockLevel, r.Status, COALESCE(u.units, 0) AS UnitsShipped,
       COALESCE(u.units, 0) / 90.0::DOUBLE AS DailyUnits,
       CASE WHEN COALESCE(u.units, 0) > 0 THEN r.StockLevel::DOUBLE / (u.units / 90.0::DOUBLE) END AS CoverDays
FROM stock_risk r LEFT JOIN (
  SELECT d.WarehouseID, fo.ProductID, sum(d.Quantity) AS units
  FROM (SELECT DISTINCT WarehouseID, OrderKey, Quantity FROM fs
        WHERE ShipDate BETWEEN DATE '2024-04-02' AND DATE '2024-06-30') d
  JOIN fo ON fo.OrderKey = d.OrderKey
  GROUP BY 1, 2) u ON u.WarehouseID = r.WarehouseID AND u.ProductID = r.ProductID""")
