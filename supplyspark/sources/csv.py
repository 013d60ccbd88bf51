"""Header CSV folders: export of tables, and typed reads of exports and extracts.

Written values keep their exact text: leading and trailing spaces are preserved
(Spark's CSV writer trims them unless told otherwise), a null is an empty field
while an empty string is written as ``""``, dates are ``yyyy-MM-dd`` and timestamps
keep microseconds. Columns are read by the names in the header, whatever their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "\"\"",
    "multiLine": "true",
    "escape": "\"",
}


_EMPTY_MARK = "\u0000empty\u0000"

# Fields that stand for a missing value in extracts written by data-frame tools.
MISSING = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
           "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


class HeaderMismatch(ValueError):
    """The header of a CSV file lacks declared columns or has others."""


def write_csv(df: DataFrame, path: str) -> None:
    """Writes ``df`` as a folder of gzipped header CSV part files, replacing what was there.

    Text takes several times the room of Parquet, and a CSV file whose values may hold
    line breaks is read in one piece anyway.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path, compression="gzip")


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Reads a CSV file or folder with header lines as the columns of ``schema``.

    Columns bind by name. A missing or unknown column raises
    :class:`HeaderMismatch`; files of one folder must agree on the order. A field
    that is exactly one of ``null_tokens`` (such as :data:`MISSING`) is null
    whatever the column's type, and so is an unquoted empty field. Other text stays
    as it is. A value that does not fit its column's type, or a row with too few or
    too many fields, fails the read.
    """
    # The reader turns a quoted empty field into null when it equals the null
    # token, so quoted empties are read as a marker and turned back into "".
    options = dict(CSV_OPTIONS, mode="FAILFAST", enforceSchema="false", emptyValue=_EMPTY_MARK)
    header = spark.read.options(**options).csv(path).columns
    missing, unknown = set(schema.names) - set(header), set(header) - set(schema.names)
    if missing or unknown:
        raise HeaderMismatch(f"{path}: missing columns {sorted(missing)}, unknown columns {sorted(unknown)}")
    text = spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in header])).options(**options).csv(path)
    return text.select(*(_typed(field, null_tokens) for field in schema.fields))


def _typed(field: T.StructField, null_tokens: tuple[str, ...]) -> Column:
    raw = F.col(field.name)
    value = F.when(raw == _EMPTY_MARK, F.lit("")).otherwise(raw)
    if null_tokens:
        value = F.when(~value.isin(*null_tokens), value)
    if isinstance(field.dataType, T.StringType):
        return value.alias(field.name)
    typed = value.try_cast(field.dataType)
    problem = F.concat(F.lit(f"{field.name}: not a {field.dataType.simpleString()}: "), value)
    return F.when(value.isNotNull() & typed.isNull(), F.raise_error(problem).cast(field.dataType)).otherwise(typed).alias(field.name)


def with_line_order(extract: DataFrame, name: str) -> DataFrame:
    """A plain read with ``name``, which sorts rows as they stand in the files, files by name."""
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
    return extract.withColumn(name, place)
