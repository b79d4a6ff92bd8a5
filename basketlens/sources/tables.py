"""Expected schemas of the raw input tables and a checked reader.

A folder of tables holds one Parquet dataset per table, named
``<folder>/<table>.parquet``. Every reader checks the schema once, at the
boundary, before any row is read, and returns the columns in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_EXPORT = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("basket", T.DecimalType(18, 2)),
    T.StructField("discount_type", T.IntegerType()),
    T.StructField("discount_cost", T.DecimalType(18, 2)),
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("exported_at", T.TimestampType()),
])

ORDER_FEED = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("basket", T.DecimalType(18, 2)),
    T.StructField("discount_type", T.IntegerType()),
    T.StructField("discount_cost", T.DecimalType(18, 2)),
])

WORKBOOK_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

CUSTOMER_ACCOUNTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("signup_at", T.TimestampType()),
    T.StructField("city", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

DISCOUNT_TYPES = T.StructType([
    T.StructField("discount_type", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

SCHEMAS = {
    "order_export": ORDER_EXPORT,
    "order_feed": ORDER_FEED,
    "workbook_files": WORKBOOK_FILES,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "discount_types": DISCOUNT_TYPES,
}

# Widening casts accepted at the boundary; anything else is a schema error.
_WIDENINGS = {
    (T.IntegerType(), T.LongType()),
    (T.ShortType(), T.LongType()),
    (T.ShortType(), T.IntegerType()),
    (T.ByteType(), T.IntegerType()),
    (T.ByteType(), T.LongType()),
    (T.TimestampNTZType(), T.TimestampType()),
}


class SchemaMismatch(ValueError):
    """Raised when an input table lacks a column or has an incompatible type."""


def check_schema(df: DataFrame, expected: T.StructType, table: str) -> DataFrame:
    """Validate ``df`` against ``expected`` and project it to that schema.

    Extra columns are dropped. Safe widenings (int to bigint and similar) are
    cast; decimals of the same scale and no larger precision are accepted.
    Missing columns and other type differences raise ``SchemaMismatch``.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems, cols = [], []
    for field in expected.fields:
        got = actual.get(field.name)
        want = field.dataType
        if got is None:
            problems.append(f"missing column {field.name} ({want.simpleString()})")
            continue
        if got == want:
            cols.append(df[field.name])
        elif (got, want) in _WIDENINGS or (
            isinstance(got, T.DecimalType) and isinstance(want, T.DecimalType)
            and got.scale == want.scale and got.precision <= want.precision
        ):
            cols.append(df[field.name].cast(want).alias(field.name))
        else:
            problems.append(f"column {field.name} is {got.simpleString()}, expected {want.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*cols)


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` and check it against its schema."""
    return check_schema(spark.read.parquet(table_path(folder, table)), SCHEMAS[table], table)
