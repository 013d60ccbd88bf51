"""A hand-made set of raw extracts with known cleaning and loading results.

All rows are made up for the tests; they exercise the edge cases of the
rules: country over stated region, keep-first, imputed and repaired dates,
service-level limits, unknown ids, two suppliers of one product and a
snapshot outside the calendar.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from supplyspark.schemas import RAW_SCHEMAS

D = dt.date
T = dt.datetime
LANDED = T(2024, 6, 1, 12, 0, 0)


def fixture_rows() -> dict[str, list[tuple]]:
    return {
        "raw_products": [(10, "Food", Decimal("20.00")), (11, "Electronics", Decimal("100.50")),
                         (12, "Industrial", Decimal("7.25"))],
        "raw_warehouses": [(1, "Warehouse_1", "APAC"), (2, "Warehouse_2", "North America")],
        "raw_suppliers": [(1, 10, "China", 10), (2, 10, "USA", None), (3, 11, "Vietnam", 20), (4, 99, "Germany", 30)],
        "raw_customers": [(1, "Retail", "USA", "NA", 2), (2, "Wholesale", "Japan", "north america", 3),
                          (3, "Retail", "Canada", " Asia Pacific ", 4), (4, "Distributor", None, "apac", 5),
                          (5, "Retail", "usa", "NA", 6), (1, "Wholesale", "Japan", "APAC", 7)],
        "raw_orders": [(100, D(2023, 12, 30), 1, 10, 3, Decimal("19.99"), LANDED),
                       (101, D(2024, 2, 27), 2, 11, 2, None, LANDED),
                       (102, D(2024, 3, 1), 3, 12, 4, Decimal("7.00"), LANDED),
                       (103, D(2024, 3, 5), 999, 10, 1, Decimal("21.00"), LANDED)],
        "raw_shipments": [(1, 100, 1, D(2023, 12, 31), D(2024, 1, 7), "DHL", LANDED),
                          (2, 101, 2, None, None, "UPS", LANDED),
                          (3, 102, 1, D(2024, 3, 2), D(2024, 2, 29), "DHL", LANDED),
                          (4, 102, 2, D(2024, 3, 2), D(2024, 3, 10), "FedEx", LANDED),
                          (5, 101, 1, D(2024, 3, 1), D(2024, 3, 13), "Maersk", LANDED),
                          (6, 101, 1, D(2024, 3, 1), D(2024, 3, 14), "Maersk", LANDED),
                          (7, 103, 1, D(2024, 3, 6), D(2024, 3, 6), "UPS", LANDED),
                          (8, 100, 2, None, D(2023, 12, 31), "DHL", LANDED)],
        "raw_inventory": [(1, 10, -5, 50, T(2024, 1, 15, 23, 59, 59), LANDED),
                          (2, 10, 80, 100, T(2024, 1, 20, 8, 0, 0), LANDED),
                          (1, 11, 200, 60, T(2024, 2, 1, 0, 0, 0), LANDED),
                          (1, 12, 40, 70, T(2024, 2, 1, 12, 0, 0), LANDED),
                          (2, 11, 30, 90, T(2026, 1, 1, 0, 0, 0), LANDED)],
    }


def write_fixture(spark, folder: str) -> str:
    for table, rows in fixture_rows().items():
        spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder
