"""Diagnostics of the raw extracts and of the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from supplyspark.functions.labels import standardize_label
from supplyspark.plans.cleaning import repaired_dates, shipments_with_orders
from supplyspark.rules import DEFAULT_RULES, Rules


def on_time_by_region_carrier(shipments: DataFrame) -> DataFrame:
    """On-time share of cleaned shipments per (Region, Carrier), spellings as they are."""
    g = shipments.groupBy("Region", "Carrier").agg(
        F.count(F.lit(1)).alias("Shipments"),
        F.sum("OnTimeFlag").cast("long").alias("OnTime"),
        F.sum("DeliveryDays").cast("long").alias("DeliveryDaysSum"))
    return g.select("Region", "Carrier", "Shipments", "OnTime", "DeliveryDaysSum",
                    F.round(F.lit(100.0) * F.col("OnTime") / F.col("Shipments"), 2).alias("OnTimePct"))


def median_lead_time(raw_suppliers: DataFrame) -> DataFrame:
    """The exact median lead time used for imputation and how much it fills."""
    agg = raw_suppliers.agg(
        F.median("LeadTimeDays").cast("double").alias("MedianLeadTime"),
        F.count_if(F.col("LeadTimeDays").isNull()).cast("long").alias("NullsFilled"),
        F.count("LeadTimeDays").cast("long").alias("ValuesUsed"))
    return agg.select("MedianLeadTime", F.floor(F.col("MedianLeadTime") + 0.5).cast("int").alias("FillValue"),
                      "NullsFilled", "ValuesUsed")


def region_label_mapping(raw_customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each raw region spelling, its standard label and how many rows carry it."""
    g = raw_customers.groupBy(F.col("Region").alias("RawRegion")).agg(F.count(F.lit(1)).alias("Rows"))
    return g.select("RawRegion", standardize_label(F.col("RawRegion"), rules.region_aliases).alias("StandardRegion"),
                    "Rows")


def carrier_name_mapping(raw_shipments: DataFrame) -> DataFrame:
    """Each raw carrier spelling, the canonical carrier name and its row count."""
    from supplyspark.plans.star import carrier_names

    counts = raw_shipments.groupBy(F.col("Carrier").alias("RawCarrier")).agg(F.count(F.lit(1)).alias("Rows"))
    names = carrier_names(counts, "RawCarrier")
    return counts.join(names, counts["RawCarrier"].eqNullSafe(names["RawCarrier"]), "left").select(
        counts["RawCarrier"], names["CarrierName"], counts["Rows"])


def shipment_repair_summary(raw_shipments: DataFrame, orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How the cleaning rules changed shipment dates, per raw carrier spelling."""
    paired = shipments_with_orders(raw_shipments, orders)
    ship, delivery_filled, _ = repaired_dates(F.col("OrderDate"), F.col("ShipDate"), F.col("DeliveryDate"), rules)
    flags = paired.select(
        "Carrier",
        (F.col("ShipDate").isNull() & ship.isNotNull()).alias("ship_imp"),
        (F.col("DeliveryDate").isNull() & delivery_filled.isNotNull()).alias("del_imp"),
        F.coalesce(delivery_filled < ship, F.lit(False)).alias("del_rep"),
        ship.isNull().alias("missing"))
    touched = F.col("ship_imp") | F.col("del_imp") | F.col("del_rep") | F.col("missing")
    return flags.groupBy("Carrier").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_if("ship_imp").alias("ShipImputed"),
        F.count_if("del_imp").alias("DeliveryImputed"),
        F.count_if("del_rep").alias("DeliveryRepaired"),
        F.count_if("missing").alias("StillMissing"),
        F.count_if(~touched).alias("Untouched"))



# Natural id of each extract that carries one.
NATURAL_IDS = [("raw_customers", "CustomerID"), ("raw_products", "ProductID"), ("raw_suppliers", "SupplierID"),
               ("raw_orders", "OrderID"), ("raw_shipments", "ShipmentID")]
# Columns that record where or when a row landed rather than what it says.
LANDING_COLUMNS = ("SourceLine", "IngestedAt")


def conflicting_natural_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Repeated ids, ids whose rows disagree, and surplus rows per extract."""
    from supplyspark.operators.profile import union_all

    frames = []
    for table, key in NATURAL_IDS:
        df = raw[table]
        others = [c for c in df.columns if c != key and c not in LANDING_COLUMNS]
        per_id = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                                     F.count_distinct(F.struct(*others)).alias("_variants"))
        frames.append(per_id.agg(
            F.count_if(F.col("_n") > 1).alias("RepeatedIds"),
            F.count_if(F.col("_variants") > 1).alias("ConflictingIds"),
            (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(key)).cast("long").alias("ExtraRows"),
        ).select(F.lit(table).alias("TableName"), F.lit(key).alias("KeyColumn"), "RepeatedIds", "ConflictingIds",
                 "ExtraRows"))
    return union_all(frames)


def late_arrival_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Days between the business event and the row landing, bucketed per table.

    Sizes the lateness limits of the streaming jobs.
    """
    from supplyspark.operators.profile import union_all

    events = {
        "raw_orders": F.col("OrderDate"),
        "raw_shipments": F.coalesce(F.col("DeliveryDate"), F.col("ShipDate")),
        "raw_inventory": F.to_date(F.col("InventoryDate")),
    }
    frames = []
    for table, event in events.items():
        lag = F.datediff(F.to_date(F.col("IngestedAt")), event)
        frames.append(raw[table].select(F.lit(table).alias("TableName"), lag.alias("lag")))
    lag = F.col("lag")
    bucket = (F.when(lag.isNull(), "no event date").when(lag < 0, "early").when(lag <= 1, "0-1")
              .when(lag <= 7, "2-7").when(lag <= 30, "8-30").otherwise("31+"))
    return union_all(frames).groupBy("TableName", bucket.alias("Bucket")).agg(
        F.count(F.lit(1)).alias("Rows"), F.max("lag").cast("int").alias("MaxLagDays"))
