"""Reference SQL (DuckDB dialect) for restatements, stock movements and product classes."""

from supplyspark.plans.star_sql import CAL, with_star

_ROW = "OrderDate {0}, CustomerID {0}, ProductID {0}, Quantity {0}, UnitPrice {0}, Revenue {0}".format("DESC NULLS LAST")

# The orders known at every closing are worked out anew for each month.
REVENUE_RESTATEMENT_BY_MONTH_SQL = with_star(f"""
SELECT YearMonth, COALESCE(max(n) FILTER (WHERE closed), 0) AS ClosedOrders, COALESCE(max(r) FILTER (WHERE closed), 0) AS ClosedRevenue,
       COALESCE(max(n) FILTER (WHERE NOT closed), 0) AS Orders, COALESCE(max(r) FILTER (WHERE NOT closed), 0) AS Revenue,
       COALESCE(max(late) FILTER (WHERE NOT closed), 0) AS LateRevenue
FROM (
  SELECT YearMonth, TRUE AS closed, count(*) AS n, COALESCE(sum(Revenue), 0) AS r, 0 AS late FROM (
    SELECT m.YearMonth, o.*, row_number() OVER (PARTITION BY m.YearMonth, o.OrderID ORDER BY o.IngestedAt DESC, {_ROW}) AS rn
    FROM closings m JOIN clean_orders o ON o.IngestedAt < m.Closing) t
  WHERE rn = 1 AND strftime(OrderDate, '%Y-%m') = YearMonth GROUP BY 1
  UNION ALL
  SELECT m.YearMonth, FALSE, count(*), COALESCE(sum(Revenue), 0), COALESCE(sum(Revenue) FILTER (WHERE FirstSeen >= m.Closing), 0) FROM (
    SELECT *, min(IngestedAt) OVER (PARTITION BY OrderID) AS FirstSeen,
           row_number() OVER (PARTITION BY OrderID ORDER BY IngestedAt DESC, {_ROW}) AS rn FROM clean_orders) o
  JOIN closings m ON m.YearMonth = strftime(o.OrderDate, '%Y-%m')
  WHERE rn = 1 GROUP BY 1) t
GROUP BY 1""", f"""closings AS (
  SELECT DISTINCT strftime(OrderDate, '%Y-%m') AS YearMonth, date_trunc('month', OrderDate) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS Closing
  FROM raw_orders WHERE OrderDate BETWEEN {CAL}
)""")

STOCK_MOVEMENT_RECONCILIATION_SQL = with_star("""
SELECT s.WarehouseID, s.ProductID, s.InventoryDate, s.PreviousDate, s.StockBefore, s.StockLevel,
       CAST(COALESCE(sum(l.Quantity), 0) AS BIGINT) AS UnitsShipped,
       CAST(s.StockLevel - s.StockBefore + COALESCE(sum(l.Quantity), 0) AS BIGINT) AS Difference
FROM (SELECT *, lag(InventoryDate) OVER w AS PreviousDate, lag(StockLevel) OVER w AS StockBefore FROM (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY WarehouseID, ProductID, InventoryDate
                              ORDER BY IngestedAt DESC, StockLevel DESC) AS rn FROM clean_inventory WHERE StockLevel IS NOT NULL) t
        WHERE rn = 1) u WINDOW w AS (PARTITION BY WarehouseID, ProductID ORDER BY InventoryDate)) s
LEFT JOIN gone l ON l.WarehouseID = s.WarehouseID AND l.ProductID = s.ProductID
  AND l.Day > CAST(s.PreviousDate AS DATE) AND l.Day <= CAST(s.InventoryDate AS DATE)
WHERE s.PreviousDate IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6""", """
last_orders AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY IngestedAt DESC, OrderDate DESC NULLS LAST,
  CustomerID DESC NULLS LAST, ProductID DESC NULLS LAST, Quantity DESC NULLS LAST, UnitPrice DESC NULLS LAST) AS rn FROM raw_orders) t WHERE rn = 1),
last_shipments AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ShipmentID ORDER BY IngestedAt DESC, OrderID DESC NULLS LAST,
  WarehouseID DESC NULLS LAST, ShipDate DESC NULLS LAST, DeliveryDate DESC NULLS LAST, Carrier DESC NULLS LAST) AS rn FROM raw_shipments) t WHERE rn = 1),
gone AS (SELECT o.OrderID, s.WarehouseID, any_value(o.ProductID) AS ProductID, any_value(o.Quantity) AS Quantity,
                min(COALESCE(s.ShipDate, o.OrderDate + 2)) AS Day
         FROM last_shipments s JOIN last_orders o ON o.OrderID = s.OrderID GROUP BY 1, 2)""")

PRODUCT_ABC_CLASSES_SQL = with_star("""
SELECT ProductID, Revenue, Rank, 100.0::DOUBLE * (Better + Revenue) / NULLIF(Total, 0) AS CumulativePct,
       CASE WHEN Total <= 0 THEN 'C' WHEN 100 * Better < 80 * Total THEN 'A' WHEN 100 * Better < 95 * Total THEN 'B' ELSE 'C' END AS Class
FROM (SELECT ProductID, Revenue, row_number() OVER w AS Rank, sum(Revenue) OVER () AS Total, COALESCE(sum(Revenue) OVER (
        ORDER BY Revenue DESC, ProductID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS Better
      FROM (SELECT ProductID, sum(Revenue) AS Revenue FROM fo WHERE year(OrderDate) = 2024 GROUP BY 1) t
      WINDOW w AS (ORDER BY Revenue DESC, ProductID)) u""")
