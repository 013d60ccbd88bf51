"""The demand forecast beats last year's mean, and does not look ahead."""

import pytest
from pyspark.sql import functions as F

from supplyspark.plans.forecast import demand_forecast_by_product
from supplyspark.sources.raw import read_raw
from tests.compare import assert_same_rows

ACTUAL_AND_BASELINE_SQL = """
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY IngestedAt DESC, OrderDate DESC NULLS LAST,
    CustomerID DESC NULLS LAST, ProductID DESC NULLS LAST, Quantity DESC NULLS LAST) AS rn FROM raw_orders) t WHERE rn = 1)
SELECT p.ProductID, m.YearMonth,
  (SELECT COALESCE(sum(Quantity), 0) FROM o WHERE o.ProductID = p.ProductID AND strftime(OrderDate, '%Y-%m') = m.YearMonth) AS ActualUnits,
  (SELECT COALESCE(sum(Quantity), 0) FROM o WHERE o.ProductID = p.ProductID
   AND OrderDate BETWEEN DATE '2023-10-01' AND DATE '2024-09-30') / 12.0::DOUBLE AS BaselineUnits
FROM (SELECT DISTINCT ProductID FROM o WHERE ProductID IS NOT NULL AND OrderDate BETWEEN DATE '2022-01-01' AND DATE '2024-09-30') p,
     (VALUES ('2024-10'), ('2024-11'), ('2024-12')) m(YearMonth)"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_mean_and_does_not_look_ahead(spark, data_root, folder):
    orders = read_raw(spark, f"{data_root}/{folder}", "raw_orders")
    got = demand_forecast_by_product(orders)
    assert_same_rows(got, f"{data_root}/{folder}", ACTUAL_AND_BASELINE_SQL)
    error = [F.sum(F.abs(F.col(c) - F.col("ActualUnits"))) for c in ("ForecastUnits", "BaselineUnits")]
    forecast, baseline = got.agg(*error).first()
    assert forecast <= 0.95 * baseline and got.filter("ForecastUnits IS NULL OR ForecastUnits < 0").isEmpty()
    later = F.when(F.col("OrderDate") > "2024-09-30", 1000).otherwise(F.col("Quantity")).cast("int")
    columns = ["ProductID", "YearMonth", "ForecastUnits"]
    changed = demand_forecast_by_product(orders.withColumn("Quantity", later))
    assert sorted(map(tuple, changed.select(columns).collect())) == sorted(map(tuple, got.select(columns).collect()))
