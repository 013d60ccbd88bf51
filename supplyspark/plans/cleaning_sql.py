"""Reference SQL (DuckDB dialect) for the cleaning stage, over the raw tables.

These state the cleaning rules in plain SQL so that tests can compare the
Spark jobs against an independent formulation. ``CLEANED_CTES`` defines the
cleaned tables as common table expressions; the constants below it select
from them.
"""

CLEANED_CTES = """
clean_customers AS (
  SELECT CustomerID, Segment, Country,
         CASE WHEN Country IN ('Canada', 'USA') THEN 'North America' ELSE 'APAC' END AS Region
  FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY SourceLine, Segment, Country) AS rn
        FROM raw_customers) t
  WHERE rn = 1
),
supplier_median AS (
  SELECT quantile_cont(LeadTimeDays, 0.5) AS m FROM raw_suppliers
),
clean_suppliers AS (
  SELECT SupplierID, ProductID, Country,
         CAST(COALESCE(LeadTimeDays, (SELECT CAST(floor(m + 0.5) AS INTEGER) FROM supplier_median)) AS INTEGER)
           AS LeadTimeDays
  FROM raw_suppliers
),
clean_orders AS (
  SELECT o.OrderID, o.OrderDate, o.CustomerID, o.ProductID, o.Quantity,
         CAST(COALESCE(o.UnitPrice, p.BasePrice) AS DECIMAL(18,2)) AS UnitPrice,
         CAST(o.Quantity * COALESCE(o.UnitPrice, p.BasePrice) AS DECIMAL(18,2)) AS Revenue,
         o.IngestedAt
  FROM raw_orders o LEFT JOIN raw_products p ON o.ProductID = p.ProductID
),
ship_paired AS (
  SELECT s.ShipmentID, s.OrderID, s.WarehouseID, s.ShipDate AS RawShipDate, s.DeliveryDate AS RawDeliveryDate,
         s.Carrier, s.IngestedAt, o.OrderDate, o.CustomerID,
         COALESCE(s.ShipDate, o.OrderDate + 2) AS Ship1
  FROM raw_shipments s LEFT JOIN clean_orders o ON s.OrderID = o.OrderID
),
ship_filled AS (
  SELECT *, COALESCE(RawDeliveryDate, Ship1 + 5) AS Delivery1 FROM ship_paired
),
ship_fixed AS (
  SELECT *, CASE WHEN Delivery1 < Ship1 THEN Ship1 + 3 ELSE Delivery1 END AS Delivery2 FROM ship_filled
),
clean_shipments AS (
  SELECT f.ShipmentID, f.OrderID, f.WarehouseID, f.Ship1 AS ShipDate, f.Delivery2 AS DeliveryDate, f.Carrier,
         f.IngestedAt, CAST(f.Delivery2 - f.Ship1 AS INTEGER) AS DeliveryDays, f.CustomerID, c.Region,
         CASE WHEN c.Region = 'North America' AND f.Delivery2 - f.Ship1 <= 7 THEN 1
              WHEN c.Region = 'APAC' AND f.Delivery2 - f.Ship1 <= 12 THEN 1 ELSE 0 END AS OnTimeFlag
  FROM ship_fixed f LEFT JOIN clean_customers c ON f.CustomerID = c.CustomerID
),
clean_inventory AS (
  SELECT WarehouseID, ProductID, CASE WHEN StockLevel < 0 THEN 0 ELSE StockLevel END AS StockLevel,
         ReorderPoint, InventoryDate, IngestedAt
  FROM raw_inventory
)"""


def with_cleaned(select: str) -> str:
    return f"WITH {CLEANED_CTES}\n{select}"


CLEAN_CUSTOMERS_SQL = with_cleaned("SELECT * FROM clean_customers")
CLEAN_SUPPLIERS_SQL = with_cleaned("SELECT * FROM clean_suppliers")
CLEAN_ORDERS_SQL = with_cleaned("SELECT * FROM clean_orders")
CLEAN_SHIPMENTS_SQL = with_cleaned("SELECT * FROM clean_shipments")
CLEAN_INVENTORY_SQL = with_cleaned("SELECT * FROM clean_inventory")


def _profile(table: str, label: str, cols: str) -> str:
    return f"""SELECT '{label}' AS "Table", count(*) AS RowCount,
  COALESCE(SUM({' + '.join(f'CAST({c} IS NULL AS BIGINT)' for c in cols.split(', '))}), 0) AS NullCount,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table}) d) AS DuplicateRows
FROM {table}"""


QUALITY_REPORT_SQL = with_cleaned("\nUNION ALL\n".join([
    _profile("clean_customers", "Customers", "CustomerID, Segment, Country, Region"),
    _profile("clean_suppliers", "Suppliers", "SupplierID, ProductID, Country, LeadTimeDays"),
    _profile("clean_orders", "Orders",
             "OrderID, OrderDate, CustomerID, ProductID, Quantity, UnitPrice, Revenue, IngestedAt"),
    _profile("clean_shipments", "Shipments",
             "ShipmentID, OrderID, WarehouseID, ShipDate, DeliveryDate, Carrier, IngestedAt, DeliveryDays, "
             "CustomerID, Region, OnTimeFlag"),
    _profile("clean_inventory", "Inventory",
             "WarehouseID, ProductID, StockLevel, ReorderPoint, InventoryDate, IngestedAt"),
]))

ON_TIME_BY_REGION_CARRIER_SQL = with_cleaned("""
SELECT Region, Carrier, count(*) AS Shipments, SUM(OnTimeFlag) AS OnTime, SUM(DeliveryDays) AS DeliveryDaysSum,
       round(100.0::DOUBLE * SUM(OnTimeFlag) / count(*), 2) AS OnTimePct
FROM clean_shipments GROUP BY Region, Carrier""")

MEDIAN_LEAD_TIME_SQL = """
SELECT quantile_cont(LeadTimeDays, 0.5)::DOUBLE AS MedianLeadTime,
       CAST(floor(quantile_cont(LeadTimeDays, 0.5) + 0.5) AS INTEGER) AS FillValue,
       count(*) - count(LeadTimeDays) AS NullsFilled, count(LeadTimeDays) AS ValuesUsed
FROM raw_suppliers"""

CARRIER_NAME_MAPPING_SQL = """
WITH spellings AS (SELECT Carrier, count(*) AS n FROM raw_shipments GROUP BY Carrier),
groups AS (SELECT lower(rtrim(Carrier)) AS ck, min(Carrier) AS CarrierName FROM raw_shipments
           WHERE Carrier IS NOT NULL GROUP BY 1)
SELECT s.Carrier AS RawCarrier, g.CarrierName, s.n AS Rows
FROM spellings s LEFT JOIN groups g ON lower(rtrim(s.Carrier)) = g.ck"""

SHIPMENT_REPAIR_SUMMARY_SQL = with_cleaned("""
SELECT Carrier, count(*) AS Rows,
  count(*) FILTER (WHERE RawShipDate IS NULL AND Ship1 IS NOT NULL) AS ShipImputed,
  count(*) FILTER (WHERE RawDeliveryDate IS NULL AND Delivery1 IS NOT NULL) AS DeliveryImputed,
  count(*) FILTER (WHERE Delivery1 < Ship1) AS DeliveryRepaired,
  count(*) FILTER (WHERE Ship1 IS NULL) AS StillMissing,
  count(*) FILTER (WHERE NOT ((RawShipDate IS NULL AND Ship1 IS NOT NULL)
                    OR (RawDeliveryDate IS NULL AND Delivery1 IS NOT NULL)
                    OR COALESCE(Delivery1 < Ship1, false) OR Ship1 IS NULL)) AS Untouched
FROM ship_fixed GROUP BY Carrier""")

REGION_LABEL_MAPPING_SQL = r"""
WITH g AS (SELECT Region AS RawRegion, count(*) AS Rows FROM raw_customers GROUP BY Region),
k AS (SELECT RawRegion, Rows,
             lower(regexp_replace(RawRegion, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS key FROM g)
SELECT RawRegion,
  CASE WHEN RawRegion IS NULL THEN NULL
       WHEN key IN ('na', 'north america') THEN 'North America'
       WHEN key IN ('apac', 'asia pacific') THEN 'APAC'
       ELSE array_to_string(list_transform(regexp_extract_all(key, '(\p{L}+|\P{L}+)', 1),
              lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || x[2:] ELSE x END), '')
  END AS StandardRegion,
  Rows
FROM k"""
