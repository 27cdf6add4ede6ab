"""Helpers for small, driver-side control data: dates, load timestamps and parameters.

This data does not grow with orders, variants or shops, and a row limit enforces that.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONTROL_ROWS = 100_000


def collect_small(df: DataFrame, limit: int = MAX_CONTROL_ROWS) -> list[Row]:
    """Collect all rows, raising instead of silently truncating if there are more than `limit`."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} rows of {df.columns}")
    return rows


def collect_latest_load(df: DataFrame) -> set[tuple]:
    """Collect the distinct rows of a small table's latest load.

    The last column must be the load timestamp and is dropped from the result. This runs one Spark
    job, whereas filtering on the maximum timestamp would run two.
    """
    newest_first = df.orderBy(df.columns[-1], ascending=False).take(
        MAX_CONTROL_ROWS + 1
    )
    latest_rows = [row[:-1] for row in newest_first if row[-1] == newest_first[0][-1]]
    if len(latest_rows) > MAX_CONTROL_ROWS:
        raise ValueError(
            f"expected at most {MAX_CONTROL_ROWS} rows in a load of {df.columns}"
        )
    return set(latest_rows)


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the sorted, distinct, non-null values of a date or load timestamp column."""
    values = collect_small(df.select(column).distinct())
    return sorted(value for (value,) in values if value is not None)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from Python rows as a local relation, so Spark knows its exact size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
