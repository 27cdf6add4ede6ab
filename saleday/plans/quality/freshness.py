"""Detect missing or truncated loads and snapshots, which would silently change the report."""

from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, last, lead, lit, when

from saleday import defaults
from saleday.functions.logic import first_matching_label
from saleday.functions.measures import zero_if_null, total
from saleday.operators.concurrent import run_concurrently
from saleday.operators.rows import union_by_name
from saleday.sources.schemas import LOAD_TIMESTAMP_COLUMNS, VARIANT_KEY
from saleday.sources.small import collect_small, create_local_df
from saleday.sources.tables import Source, Tables

# Daily snapshot tables, mapped to the lag of the snapshot the report reads and the key columns.
_SNAPSHOT_TABLES = {
    "model_dim": (defaults.CATALOGUE_LAG, VARIANT_KEY),
    "shop_dim": (defaults.SHOP_LAG, ["shop_id"]),
}


def _count_load_rows(df: DataFrame, timestamp_col: str) -> DataFrame:
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(col(timestamp_col).cast("timestamp_ntz").alias("loaded_at"))
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
    )


def _count_snapshot_rows(
    df: DataFrame, key_cols: list[str], expected_date: date
) -> DataFrame:
    """Return row counts per snapshot date, plus a marker row for the expected date."""
    # Unique keys imply unique rows, so the full wide rows are compared only if a key is duplicated.
    counts = collect_small(
        _count_load_rows(df.select("grass_date", *key_cols), "grass_date")
    )
    if any(row.distinct_rows < row.row_count for row in counts):
        counts = collect_small(_count_load_rows(df, "grass_date"))
    expected_ts = datetime.combine(expected_date, time())
    return create_local_df(
        df.sparkSession,
        [*[(*row, False) for row in counts], (expected_ts, 0, 0, True)],
        "loaded_at timestamp_ntz, row_count bigint, distinct_rows bigint, is_wanted boolean",
    )


def source_freshness_check(
    spark: SparkSession, data_dir: Source, today: date = defaults.TODAY
) -> DataFrame:
    """Count rows per load and snapshot, flagging any that are missing or shrank by more than half.

    Raises SchemaMismatchError if a table's columns do not match its declared schema.
    """
    tables = Tables(spark, data_dir)

    def count_source_rows(name: str) -> DataFrame:
        tables.verify(name)
        if name in LOAD_TIMESTAMP_COLUMNS:
            counts = _count_load_rows(tables[name], LOAD_TIMESTAMP_COLUMNS[name])
        else:
            lag, key_cols = _SNAPSHOT_TABLES[name]
            counts = _count_snapshot_rows(tables[name], key_cols, today - lag)
        return counts.withColumn("source", lit(name))

    source_counts = run_concurrently(
        spark,
        *[
            partial(count_source_rows, name)
            for name in _SNAPSHOT_TABLES | LOAD_TIMESTAMP_COLUMNS
        ]
    )
    loads = (
        union_by_name(*source_counts)
        .groupBy("source", "loaded_at")
        .agg(
            bool_or("is_wanted").alias("is_wanted"),
            total("row_count").alias("row_count"),
            total("distinct_rows").alias("distinct_rows"),
        )
    )
    source_window = Window.partitionBy("source").orderBy("loaded_at")
    preceding_window = source_window.rowsBetween(Window.unboundedPreceding, -1)
    is_latest = lead("loaded_at").over(source_window).isNull()
    row_count = col("row_count")
    status = first_matching_label(
        {"missing": row_count == 0, "shrunk": row_count * 2 < col("previous_rows")},
        "ok",
    )
    return loads.select(
        "source",
        "loaded_at",
        coalesce("is_wanted", is_latest).alias("is_used"),
        "row_count",
        "distinct_rows",
        zero_if_null(
            last(when(row_count > 0, row_count), True).over(preceding_window)
        ).alias("previous_rows"),
    ).withColumn("status", status)
