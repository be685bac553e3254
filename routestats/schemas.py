"""Declared schemas of the swap records and of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PERCENT = DecimalType(5, 2)

# One swap record: its own columns, then the values of its chain/date/hour folders.
SWAP_RECORD = StructType(
    [
        StructField("orderId", StringType()),
        StructField("inputToken", StringType()),
        StructField("outputToken", StringType()),
        StructField("request", StringType()),
        StructField("BlockTime", StringType()),
        StructField("chain", StringType()),
        StructField("date", DateType()),
        StructField("hour", IntegerType()),
    ]
)
SWAP_COLUMNS = SWAP_RECORD.fieldNames()

# A swap record as stored in a flat table, with the file it came from.
SWAP_STORED = StructType(SWAP_RECORD.fields + [StructField("source_file", StringType())])

SWAP_LINE = StructType(
    [
        StructField("line_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("line", StringType()),
    ]
)

SWAP_FILE = StructType(
    [
        StructField("file_path", StringType()),
        StructField("chain", StringType()),
        StructField("date", DateType()),
        StructField("hour", IntegerType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampType()),
    ]
)

HOURLY = StructType(
    [
        StructField("chain_id", StringType(), False),
        StructField("date", DateType(), False),
        StructField("hour", IntegerType(), False),
        StructField("dex_name", StringType(), False),
        StructField("usage_count", LongType(), False),
        StructField("total_weight", LongType(), False),
        StructField("unique_orders", LongType(), False),
        StructField("created_at", TimestampType()),
    ]
)

DAILY = StructType(
    [
        StructField("chain_id", StringType(), False),
        StructField("date", DateType(), False),
        StructField("dex_name", StringType(), False),
        StructField("usage_count", LongType(), False),
        StructField("total_weight", LongType(), False),
        StructField("unique_orders", LongType(), False),
        StructField("percentage", PERCENT),
        StructField("created_at", TimestampType()),
    ]
)

TOTAL = StructType(
    [
        StructField("chain_id", StringType(), False),
        StructField("dex_name", StringType(), False),
        StructField("usage_count", LongType(), False),
        StructField("total_weight", LongType(), False),
        StructField("unique_orders", LongType(), False),
        StructField("percentage", PERCENT),
        StructField("first_seen", DateType()),
        StructField("last_updated", TimestampType()),
    ]
)

RUN_LOG = StructType(
    [
        StructField("run_id", LongType(), False),
        StructField("chain_id", StringType(), False),
        StructField("run_date", DateType(), False),
        StructField("start_time", TimestampType(), False),
        StructField("end_time", TimestampType()),
        StructField("status", StringType(), False),
        StructField("records_processed", LongType()),
        StructField("error_message", StringType()),
        StructField("created_at", TimestampType()),
    ]
)

CHAIN_CONFIG = StructType(
    [
        StructField("chain_id", StringType(), False),
        StructField("display_name", StringType()),
        StructField("enabled", BooleanType(), False),
        StructField("listed_since", DateType()),
    ]
)

EXCLUDED_TOKENS = StructType(
    [
        StructField("token", StringType(), False),
        StructField("note", StringType()),
        StructField("added_on", DateType()),
    ]
)

# The stored tables: schema, key columns, other required columns, partition columns.
STORED_TABLES = {
    "dex_usage_hourly": (HOURLY, ("chain_id", "date", "hour", "dex_name"),
                         ("usage_count", "total_weight", "unique_orders"), ("chain_id", "date")),
    "dex_usage_daily": (DAILY, ("chain_id", "date", "dex_name"),
                        ("usage_count", "total_weight", "unique_orders"), ("chain_id", "date")),
    "dex_usage_total": (TOTAL, ("chain_id", "dex_name"),
                        ("usage_count", "total_weight", "unique_orders"), ("chain_id",)),
    "etl_run_log": (RUN_LOG, ("run_id",), ("chain_id", "run_date", "start_time", "status"), ()),
}

STORED_TABLE_NAMES = tuple(STORED_TABLES)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df``'s columns to ``schema`` by name, in schema order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
