"""Reference SQL (DuckDB dialect) for the raw-table checks and profiles."""

from supplyspark.plans.checks import RAW_REFERENCES
from supplyspark.plans.diagnostics import LANDING_COLUMNS, NATURAL_IDS
from supplyspark.rules import DEFAULT_RULES
from supplyspark.schemas import RAW_SCHEMAS, REQUIRED_IDS, TABLE_NAMES, TEXT_COLUMNS


def _cols(table: str) -> list[str]:
    return RAW_SCHEMAS[table].fieldNames()


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS ChildTable, '{col}' AS ChildColumn, '{parent}' AS ParentTable,
  count(*) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {col} FROM {parent} WHERE {col} IS NOT NULL))
    AS OrphanRows,
  count(DISTINCT c.{col}) FILTER (WHERE c.{col} NOT IN (SELECT {col} FROM {parent} WHERE {col} IS NOT NULL))
    AS OrphanValues,
  count(*) FILTER (WHERE c.{col} IS NULL) AS NullRows
FROM {child} c""" for child, col, parent in RAW_REFERENCES)

CHECK_TYPE_BOUNDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS TableName, '{c}' AS ColumnName, {DEFAULT_RULES.limit_for(c)} AS MaxLength,
  count(*) FILTER (WHERE length({c}) > {DEFAULT_RULES.limit_for(c)}) AS Violations,
  CAST(max(length({c})) AS INTEGER) AS Longest
FROM {t}""" for t, cols in TEXT_COLUMNS.items() for c in cols)

RAW_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "Table", count(*) AS RowCount,
  COALESCE(sum({' + '.join(f'CAST({c} IS NULL AS BIGINT)' for c in _cols(t))}), 0) AS NullCount,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS DuplicateRows
FROM {t}""" for t in RAW_SCHEMAS)

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS TableName, '{c}' AS ColumnName, count(*) AS Rows, count(*) - count({c}) AS Nulls,
  round(100.0::DOUBLE * (count(*) - count({c})) / NULLIF(count(*), 0), 2) AS NullPct,
  count(DISTINCT {c}) AS DistinctValues
FROM {t}""" for t in RAW_SCHEMAS for c in _cols(t))


def _conflicts(table: str, key: str) -> str:
    others = [c for c in _cols(table) if c != key and c not in LANDING_COLUMNS]
    return f"""SELECT '{table}' AS TableName, '{key}' AS KeyColumn,
  count(*) FILTER (WHERE n > 1) AS RepeatedIds, count(*) FILTER (WHERE v > 1) AS ConflictingIds,
  COALESCE(sum(n), 0) - count({key}) AS ExtraRows
FROM (SELECT {key}, count(*) AS n, count(DISTINCT ({', '.join(others)})) AS v FROM {table} GROUP BY {key}) g"""


CONFLICTING_NATURAL_KEYS_SQL = "\nUNION ALL\n".join(_conflicts(t, k) for t, k in NATURAL_IDS)

LATE_ARRIVAL_PROFILE_SQL = """
WITH lags AS (
  SELECT 'raw_orders' AS TableName, CAST(CAST(IngestedAt AS DATE) - OrderDate AS INTEGER) AS lag FROM raw_orders
  UNION ALL
  SELECT 'raw_shipments', CAST(CAST(IngestedAt AS DATE) - COALESCE(DeliveryDate, ShipDate) AS INTEGER) FROM raw_shipments
  UNION ALL
  SELECT 'raw_inventory', CAST(CAST(IngestedAt AS DATE) - CAST(InventoryDate AS DATE) AS INTEGER) FROM raw_inventory)
SELECT TableName,
  CASE WHEN lag IS NULL THEN 'no event date' WHEN lag < 0 THEN 'early' WHEN lag <= 1 THEN '0-1'
       WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30' ELSE '31+' END AS Bucket,
  count(*) AS Rows, max(lag) AS MaxLagDays
FROM lags GROUP BY 1, 2"""


def _ingest(short: str, table: str) -> str:
    broken = [f"{c} IS NULL" for c in REQUIRED_IDS[table]]
    broken += [f"COALESCE(length({c}) > {DEFAULT_RULES.limit_for(c)}, false)" for c in TEXT_COLUMNS.get(table, ())]
    cond = " OR ".join(broken)
    return f"""SELECT '{short}' AS "Table", count(*) AS RowsRead, count(*) FILTER (WHERE NOT ({cond})) AS RowsAccepted,
  count(*) FILTER (WHERE {cond}) AS RowsRejected FROM {table}"""


INGEST_RAW_WITH_SCHEMA_SQL = "\nUNION ALL\n".join(_ingest(s, t) for s, t in TABLE_NAMES.items())
