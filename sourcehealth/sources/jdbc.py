"""Reading the source from, and writing the stores to, a relational database over JDBC.

The read is split into parallel ranges of a numeric, date or timestamp column of
the source table (``partitionColumn`` with bounds and a partition count), so each
executor opens its own connection and reads its own slice.  Datetime columns
are rendered to their seven-digit text inside the database (the Spark
timestamp type would drop the seventh digit), by a per-dialect SQL expression
passed in by the caller; the window filter is written into the same subquery so
the database does the pruning.

Writes append one batch's rows with a capped number of parallel connections.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sourcehealth.contract import Contract


def source_query(contract: Contract, table: str, render_datetime: Callable[[str], str],
                 window_predicate: str | None = None, quote: Callable[[str], str] = lambda n: f'"{n}"') -> str:
    """The subquery that selects the contract columns in order, datetimes rendered as text."""
    cols = []
    for c in contract.columns:
        name = quote(c.name)
        cols.append(f"{render_datetime(name)} AS {name}" if c.hash_class == "datetime" else name)
    where = f" WHERE {window_predicate}" if window_predicate else ""
    return f"(SELECT {', '.join(cols)} FROM {table}{where}) src"


def read_source_jdbc(spark: SparkSession, url: str, query: str, *, partition_column: str, lower_bound,
                     upper_bound, num_partitions: int, properties: dict | None = None,
                     fetch_size: int = 10_000) -> DataFrame:
    """Read the source subquery in ``num_partitions`` parallel ranges of ``partition_column``."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", query)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", str(fetch_size))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_store_jdbc(df: DataFrame, url: str, table: str, *, max_connections: int = 8, batch_size: int = 10_000,
                     properties: dict | None = None) -> None:
    """Append rows to a monitoring table, with at most ``max_connections`` writers at once."""
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("numPartitions", str(max_connections))
        .option("batchsize", str(batch_size))
        .mode("append")
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
