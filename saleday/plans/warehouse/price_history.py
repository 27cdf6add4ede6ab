"""Validity periods (SCD Type 2) of each variant's price, rebate and status.

The table is partitioned by valid_to, so the latest partition holds exactly the periods that the
next snapshot can extend. A merge for day D never touches periods that ended before D - 1.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, greatest

from saleday.functions.clock import date_literal
from saleday.operators.intervals import merge_intervals
from saleday.operators.snapshots import filter_snapshot_days
from saleday.plans.warehouse.arrivals import compute_fingerprints
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.scratch import resolve_job_folder
from saleday.sources.stored import DatePartitionedTable
from saleday.sources.tables import Source, Tables

PRICE_HISTORY_SCHEMA = """
    item_id bigint, model_id bigint, valid_from date, valid_to date, model_price decimal(18,4),
    model_rebate_amt decimal(18,4), model_status int"""

_STATE_COLUMNS = [*VARIANT_KEY, "model_price", "model_rebate_amt", "model_status"]


def open_price_history_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, path, PRICE_HISTORY_SCHEMA, "valid_to")


def build_validity_periods(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive days on which a variant has the same values into validity periods."""
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy(*_STATE_COLUMNS).orderBy("grass_date")
    )
    return (
        snapshots.withColumn("run", date_sub("grass_date", row_number))
        .groupBy(*_STATE_COLUMNS, "run")
        .agg(
            F.min("grass_date").alias("valid_from"),
            F.max("grass_date").alias("valid_to"),
        )
    )


def merge_snapshot(
    history: DatePartitionedTable,
    catalogue: DataFrame,
    day: date,
    metadata: Mapping[str, str] | None = None,
) -> None:
    """Merge the snapshot for `day` into the history, whether it is new, late or corrected."""
    previous_day = day - timedelta(days=1)
    next_day = day + timedelta(days=1)
    affected_days = [
        valid_to for valid_to in history.days() if valid_to >= previous_day
    ]
    existing = history.read(affected_days)
    before = existing.withColumn("valid_to", date_literal(previous_day))
    after = existing.withColumn(
        "valid_from", greatest("valid_from", date_literal(next_day))
    )
    snapshot = filter_snapshot_days(catalogue, day).selectExpr(
        *_STATE_COLUMNS, "grass_date AS valid_from", "grass_date AS valid_to"
    )
    intervals = (
        before.union(after).filter("valid_from <= valid_to").unionByName(snapshot)
    )
    periods = merge_intervals(
        intervals, _STATE_COLUMNS, "valid_from", "valid_to", max_gap=1, aggregates=[]
    )
    history.replace_days(affected_days, periods, metadata)


def catalogue_price_history(
    spark: SparkSession, data_dir: Source, out_dir: str | None = None
) -> DataFrame:
    """Update and return each variant's price history, so old snapshots need not be retained.

    A new table is backfilled from all but the last snapshot in one pass. Every new or changed
    snapshot is then merged in.
    """
    history = open_price_history_table(
        spark, resolve_job_folder(spark, "price-history", out_dir)
    )
    catalogue = Tables(spark, data_dir)["model_dim"]
    fingerprints = {
        day: fingerprint
        for (day,), fingerprint in compute_fingerprints(
            catalogue, ["grass_date"], _STATE_COLUMNS
        ).items()
    }
    days = sorted(fingerprints)
    if not history.exists():
        periods = build_validity_periods(filter_snapshot_days(catalogue, *days[:-1]))
        history.replace_days(
            [], periods, {str(day): fingerprints[day] for day in days[:-1]}
        )
    committed = history.notes()
    for day in days:
        if committed.get(str(day)) != fingerprints[day]:
            merge_snapshot(history, catalogue, day, {str(day): fingerprints[day]})
    latest_day = date_literal(max(history.days(), default=None))
    return history.read().withColumn("is_current", col("valid_to") == latest_day)
