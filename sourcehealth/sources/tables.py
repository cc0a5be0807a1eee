"""Explicit schemas and readers for every table the jobs use.

Schemas are declared, never inferred. The source is also checked against its
contract before it is read: with a declared schema alone, a renamed or missing
column would silently read as nulls.  Readers take a directory and a table name; the data layout is one
Parquet dataset per table under that directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sourcehealth.contract import Contract, load_contract


def _f(name, dtype):
    return StructField(name, dtype, True)


RECORD_SCHEMA = StructType(
    [
        _f("pkId", StringType()),
        _f("order_sn", StringType()),
        _f("order_status", StringType()),
        _f("shop_id", StringType()),
        _f("item_id", StringType()),
        _f("model_id", StringType()),
        _f("create_time", StringType()),
        _f("synced_at", StringType()),
        _f("buyer_total_amount", DecimalType(18, 2)),
        _f("escrow_amount", DecimalType(18, 2)),
    ]
)

CONTRACT_COLUMNS_SCHEMA = StructType(
    [
        _f("contract_version", ShortType()),
        _f("domain_marker", StringType()),
        _f("ordinal_position", IntegerType()),
        _f("column_name", StringType()),
        _f("data_type", StringType()),
        _f("character_maximum_length", IntegerType()),
        _f("numeric_precision", IntegerType()),
        _f("numeric_scale", IntegerType()),
        _f("datetime_precision", IntegerType()),
        _f("is_nullable", BooleanType()),
        _f("hash_class", StringType()),
        _f("is_watermark", BooleanType()),
    ]
)

COLUMN_METADATA_FIELDS = [
    _f("ordinal_position", IntegerType()),
    _f("column_name", StringType()),
    _f("data_type", StringType()),
    _f("character_maximum_length", IntegerType()),
    _f("numeric_precision", IntegerType()),
    _f("numeric_scale", IntegerType()),
    _f("datetime_precision", IntegerType()),
    _f("is_nullable", BooleanType()),
]

COLUMN_CATALOG_SCHEMA = StructType(
    [
        _f("capture_id", LongType()),
        _f("captured_at", TimestampType()),
        _f("source_name", StringType()),
        _f("source_schema", StringType()),
        _f("source_table", StringType()),
    ]
    + COLUMN_METADATA_FIELDS
)

BATCH_RUNS_SCHEMA = StructType(
    [
        _f("batch_id", StringType()),
        _f("source_name", StringType()),
        _f("hash_contract_version", ShortType()),
        _f("status", StringType()),
        _f("extraction_started_at", TimestampType()),
        _f("extraction_ended_at", TimestampType()),
        _f("overlap_start_synced_at", TimestampType()),
        _f("extraction_end_synced_at", TimestampType()),
        _f("committed_watermark", TimestampType()),
        _f("extracted_count", LongType()),
        _f("loaded_count", LongType()),
        _f("duplicate_count", LongType()),
        _f("rejected_count", LongType()),
        _f("error_summary", StringType()),
        _f("created_at", TimestampType()),
    ]
)

RAW_OBSERVATIONS_SCHEMA = StructType(
    [
        _f("batch_id", StringType()),
        _f("source_row_number", LongType()),
        _f("source_row_hash", StringType()),
        _f("synced_at", TimestampType()),
        _f("observed_at", TimestampType()),
        _f("source_record", RECORD_SCHEMA),
    ]
)

REJECTED_ROWS_SCHEMA = StructType(
    [
        _f("batch_id", StringType()),
        _f("source_row_number", LongType()),
        _f("source_row_hash", StringType()),
        _f("rejected_at", TimestampType()),
        _f("rule_code", StringType()),
        _f("reason", StringType()),
        _f("source_record", RECORD_SCHEMA),
    ]
)

RULE_RESULTS_SCHEMA = StructType(
    [
        _f("batch_id", StringType()),
        _f("rule_code", StringType()),
        _f("severity", StringType()),
        _f("status", StringType()),
        _f("observed_value", DecimalType(38, 9)),
        _f("threshold_value", DecimalType(38, 9)),
        _f("affected_row_count", LongType()),
        _f("details", StringType()),
        _f("evaluated_at", TimestampType()),
    ]
)

SCHEMA_SNAPSHOTS_SCHEMA = StructType(
    [
        _f("batch_id", StringType()),
        _f("source_schema", StringType()),
        _f("source_table", StringType()),
        _f("schema_hash", StringType()),
        _f("column_count", IntegerType()),
        _f("schema_definition", ArrayType(StructType(COLUMN_METADATA_FIELDS))),
        _f("captured_at", TimestampType()),
    ]
)

RUN_EVENTS_SCHEMA = StructType(
    [
        _f("event_id", LongType()),
        _f("batch_id", StringType()),
        _f("source_name", StringType()),
        _f("event_type", StringType()),
        _f("recorded_at", TimestampType()),
        _f("overlap_start_synced_at", TimestampType()),
        _f("extraction_end_synced_at", TimestampType()),
        _f("committed_watermark", TimestampType()),
        _f("extracted_count", LongType()),
        _f("loaded_count", LongType()),
        _f("duplicate_count", LongType()),
        _f("rejected_count", LongType()),
        _f("error_summary", StringType()),
    ]
)

#: What a staging table keeps of each order line; together these columns are one record.
STAGED_RECORD_FIELDS = [
    _f("pkId", StringType()),
    _f("order_sn", StringType()),
    _f("order_status", StringType()),
    _f("shop_id", StringType()),
    _f("item_id", StringType()),
    _f("model_id", StringType()),
    _f("quantity", IntegerType()),
    _f("buyer_total_amount", DecimalType(18, 2)),
    _f("escrow_amount", DecimalType(18, 2)),
    _f("update_time", StringType()),
    _f("synced_at", StringType()),
]

STAGED_ORDERS_SCHEMA = StructType([_f("staged_id", LongType()), *STAGED_RECORD_FIELDS])

LOG_LINES_SCHEMA = StructType(
    [
        _f("line_id", LongType()),
        _f("logged_at", TimestampType()),
        _f("batch_id", StringType()),
        _f("level", StringType()),
        _f("message", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "contract_columns": CONTRACT_COLUMNS_SCHEMA,
    "column_catalog": COLUMN_CATALOG_SCHEMA,
    "batch_runs": BATCH_RUNS_SCHEMA,
    "raw_observations": RAW_OBSERVATIONS_SCHEMA,
    "rejected_rows": REJECTED_ROWS_SCHEMA,
    "rule_results": RULE_RESULTS_SCHEMA,
    "schema_snapshots": SCHEMA_SNAPSHOTS_SCHEMA,
    "run_events": RUN_EVENTS_SCHEMA,
    "staged_orders": STAGED_ORDERS_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
}

SOURCE_TABLE = "marketplace_orders"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one monitoring or metadata table with its declared schema, columns in declared order."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select(*[f.name for f in schema.fields])


def read_contract(spark: SparkSession, data_dir: str, version: int = 1) -> Contract:
    return load_contract(read_table(spark, data_dir, "contract_columns"), version)


def read_source(spark: SparkSession, data_dir: str, contract: Contract, name: str = SOURCE_TABLE) -> DataFrame:
    """Read the source table typed by its contract; a stored schema that differs from it is an error."""
    contract.check_dataframe(spark.read.parquet(table_path(data_dir, name)))
    df = spark.read.schema(contract.spark_schema()).parquet(table_path(data_dir, name))
    return df.select(*[f"`{n}`" for n in contract.names])
