"""Reference SQL (DuckDB dialect) for the reports on purchases and freight."""

from supplyspark.plans.star_sql import CAL, with_star

_CURRENT = """
purchases AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY PurchaseID ORDER BY IngestedAt DESC, SupplierID DESC NULLS LAST,
      ProductID DESC NULLS LAST, PurchaseDate DESC NULLS LAST, PromisedDate DESC NULLS LAST, ReceivedDate DESC NULLS LAST,
      Quantity DESC NULLS LAST, UnitCost DESC NULLS LAST) AS rn FROM raw_purchases) t WHERE rn = 1
),
charges AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ChargeID ORDER BY IngestedAt DESC, ShipmentID DESC NULLS LAST,
      ChargeType DESC NULLS LAST, Amount DESC NULLS LAST) AS rn FROM raw_freight) t WHERE rn = 1
),
lead_times AS (
  SELECT *, CASE WHEN ReceivedDate >= PurchaseDate THEN ReceivedDate - PurchaseDate END AS Days FROM purchases
)"""

GROSS_MARGIN_BY_MONTH_CATEGORY_SQL = with_star("""
SELECT YearMonth, Category, count(*) AS Orders, sum(Revenue) AS Revenue, count(UnitCost) AS CostedOrders,
       COALESCE(sum(Revenue) FILTER (WHERE UnitCost IS NOT NULL), 0) AS CostedRevenue, COALESCE(sum(Quantity * UnitCost), 0) AS Cost,
       100.0::DOUBLE * (sum(Revenue) FILTER (WHERE UnitCost IS NOT NULL) - sum(Quantity * UnitCost))
         / NULLIF(sum(Revenue) FILTER (WHERE UnitCost IS NOT NULL), 0) AS GrossMarginPct
FROM (SELECT strftime(fo.OrderDate, '%Y-%m') AS YearMonth, fo.Category, fo.Revenue, fo.Quantity,
             (SELECT arg_max(p.UnitCost, (p.ReceivedDate, p.PurchaseID)) FROM purchases p
              WHERE p.ProductID = fo.ProductID AND p.ReceivedDate <= fo.OrderDate AND p.UnitCost IS NOT NULL) AS UnitCost
      FROM fo) t
GROUP BY 1, 2""", _CURRENT)

SUPPLIER_ON_TIME_RATE_SQL = with_star("""
SELECT SupplierID, count(*) AS Due, count(*) FILTER (WHERE ReceivedDate <= PromisedDate) AS OnTime,
       count(*) FILTER (WHERE ReceivedDate IS NULL) AS Open,
       100.0::DOUBLE * count(*) FILTER (WHERE ReceivedDate <= PromisedDate) / count(*) AS OnTimePct,
       avg(ReceivedDate - PromisedDate) FILTER (WHERE ReceivedDate > PromisedDate) AS AvgDaysLate
FROM purchases WHERE PromisedDate <= DATE '2024-12-31' GROUP BY 1""", _CURRENT)

SUPPLIER_LEAD_TIME_TREND_SQL = with_star("""
SELECT s.Country, strftime(p.PurchaseDate, '%Y-%m') AS YearMonth, count(*) AS Purchases, count(p.Days) AS Received,
       avg(p.Days) AS MeanLeadTime, CAST(quantile_disc(p.Days, 0.9) AS INTEGER) AS P90LeadTime
FROM lead_times p LEFT JOIN (SELECT SupplierID, min(Country) AS Country FROM raw_suppliers GROUP BY 1) s USING (SupplierID)
GROUP BY 1, 2""", _CURRENT)

REORDER_POINT_REVIEW_SQL = with_star("""
SELECT *, CASE WHEN ReorderPoint IS NULL OR LeadTimeDemand IS NULL THEN 'unknown'
               WHEN ReorderPoint < LeadTimeDemand THEN 'too low' ELSE 'enough' END AS Verdict
FROM (SELECT r.WarehouseID, r.ProductID, r.ReorderPoint, CAST(COALESCE(u.units, 0) AS BIGINT) AS UnitsShipped90, l.LeadTimeDays,
             COALESCE(u.units, 0) * l.LeadTimeDays / 90.0::DOUBLE AS LeadTimeDemand
      FROM stock_risk r LEFT JOIN (
        SELECT d.WarehouseID, fo.ProductID, sum(d.Quantity) AS units
        FROM (SELECT DISTINCT WarehouseID, OrderKey, Quantity FROM fs
              WHERE ShipDate BETWEEN DATE '2024-04-02' AND DATE '2024-06-30') d
        JOIN fo ON fo.OrderKey = d.OrderKey GROUP BY 1, 2) u ON u.WarehouseID = r.WarehouseID AND u.ProductID = r.ProductID
      LEFT JOIN (SELECT ProductID, CAST(quantile_disc(Days, 0.9) AS INTEGER) AS LeadTimeDays FROM lead_times
                 WHERE ReceivedDate <= DATE '2024-06-30' GROUP BY 1) l ON l.ProductID = r.ProductID) t""", _CURRENT)

CARRIER_COST_PER_SHIPMENT_SQL = with_star("""
SELECT CarrierName, Region, count(*) AS Shipments, count(Cost) AS ChargedShipments, COALESCE(sum(Cost), 0) AS FreightCost,
       sum(Cost)::DOUBLE / NULLIF(count(Cost), 0) AS CostPerShipment
FROM (SELECT i.ShipmentID,
             (SELECT min(g.CarrierName) FROM clean_shipments s JOIN carrier_groups g ON g.ck = lower(rtrim(s.Carrier))
              WHERE s.ShipmentID = i.ShipmentID) AS CarrierName,
             (SELECT min(s.Region) FROM clean_shipments s WHERE s.ShipmentID = i.ShipmentID) AS Region,
             (SELECT sum(c.Amount) FROM charges c WHERE c.ShipmentID = i.ShipmentID) AS Cost
      FROM (SELECT ShipmentID FROM raw_shipments UNION SELECT ShipmentID FROM charges) i WHERE i.ShipmentID IS NOT NULL) t
GROUP BY 1, 2""", _CURRENT)

# Every unit in stock is looked up among all units bought, counted from the last one back.
INVENTORY_VALUE_FIFO_SQL = with_star("""
SELECT s.ProductID, s.StockUnits, CAST(COALESCE(sum(l.Used), 0) AS BIGINT) AS CostedUnits, COALESCE(sum(l.Used * l.UnitCost), 0) AS StockValue
FROM (SELECT ProductID, CAST(COALESCE(sum(StockLevel), 0) AS BIGINT) AS StockUnits FROM (
        SELECT *, row_number() OVER (PARTITION BY WarehouseID, ProductID ORDER BY InventoryDate DESC, IngestedAt DESC,
                                     StockLevel DESC NULLS LAST) AS rn
        FROM clean_inventory WHERE InventoryDate < TIMESTAMP '2025-01-01 00:00:00') t WHERE rn = 1 GROUP BY 1) s
LEFT JOIN LATERAL (
  SELECT least(Quantity, greatest(s.StockUnits - Later, 0)) AS Used, UnitCost FROM layers WHERE layers.ProductID = s.ProductID) l ON TRUE
GROUP BY 1, 2""", _CURRENT + """,
layers AS (
  SELECT ProductID, Quantity, UnitCost, COALESCE(sum(Quantity) OVER (
    PARTITION BY ProductID ORDER BY ReceivedDate DESC, PurchaseID DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS Later
  FROM purchases WHERE ReceivedDate <= DATE '2024-12-31' AND Quantity > 0 AND UnitCost IS NOT NULL
)""")

LOAD_COST_FACTS_SQL = with_star(f"""
SELECT FactTable, Outcome, count(*) AS Rows, COALESCE(sum(Amount), 0) AS Amount FROM (
  SELECT 'purchases' AS FactTable, Quantity * UnitCost AS Amount,
    CASE WHEN SupplierID IS NULL OR SupplierID NOT IN (SELECT SupplierID FROM dim_supplier) THEN 'unknown supplier'
         WHEN ProductID IS NULL OR ProductID NOT IN (SELECT ProductID FROM dim_product) THEN 'unknown product'
         WHEN PurchaseDate IS NULL OR PurchaseDate NOT BETWEEN {CAL} THEN 'date outside calendar'
         WHEN Quantity IS NULL OR UnitCost IS NULL THEN 'missing measure' ELSE 'loaded' END AS Outcome
  FROM purchases
  UNION ALL
  SELECT 'freight', Amount, CASE WHEN ShipmentID IS NULL OR ShipmentID NOT IN (SELECT ShipmentID FROM fs) THEN 'unknown shipment'
                                 WHEN Amount IS NULL THEN 'missing measure' ELSE 'loaded' END
  FROM charges) t
GROUP BY 1, 2""", _CURRENT)
