"""Incrementally refresh a stored report by writing only the changed variants."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, sha2, struct, to_json, unhex

from saleday import defaults
from saleday.functions.clock import timestamp_literal
from saleday.functions.logic import first_matching_label
from saleday.operators.concurrent import run_concurrently
from saleday.plans.report.assembly import (
    FULL_REPORT_PARAMS,
    REPORT_SCHEMA,
    build_report,
    campaign_report,
)
from saleday.plans.report.params import ReportParams
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.scratch import resolve_job_folder, materialize
from saleday.sources.stored import BucketedTable, hash_bucket_expr
from saleday.sources.tables import Source, Tables


def open_report_table(
    spark: SparkSession, path: str, num_buckets: int = defaults.VARIANT_BUCKETS
) -> BucketedTable:
    return BucketedTable(
        spark,
        path,
        REPORT_SCHEMA,
        VARIANT_KEY,
        hash_bucket_expr(VARIANT_KEY, num_buckets),
    )


def _compute_row_digests(report: DataFrame) -> DataFrame:
    """Return each row's variant key and SHA-256 digests of its non-double and double columns."""

    def hash_columns(doubles: bool) -> Column:
        columns = [
            name for name, dtype in report.dtypes if (dtype == "double") == doubles
        ]
        return unhex(sha2(to_json(struct(*columns)), 256))

    return report.select(
        *VARIANT_KEY,
        hash_columns(False).alias("exact"),
        hash_columns(True).alias("doubles"),
    )


def _find_changed_variants(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return variants whose rows differ as multisets, with old_rows, new_rows and is_notable.

    `is_notable` is false if only double columns differ, since floating-point sums depend on
    summation order.
    """
    old_digests = _compute_row_digests(old_report).selectExpr(
        "*", "1 AS old_rows", "0 AS new_rows"
    )
    new_digests = _compute_row_digests(new_report).selectExpr(
        "*", "0 AS old_rows", "1 AS new_rows"
    )
    counts = [F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows")]
    counts_differ = col("old_rows") != col("new_rows")
    return (
        # All three aggregations reuse one shuffle; a variant has only about one row per seller.
        old_digests.union(new_digests)
        .repartition(*VARIANT_KEY)
        .groupBy(*VARIANT_KEY, "exact", "doubles")
        .agg(*counts)
        .groupBy(*VARIANT_KEY, "exact")
        .agg(*counts, bool_or(counts_differ).alias("differs"))
        .groupBy(*VARIANT_KEY)
        .agg(
            *counts,
            bool_or("differs").alias("differs"),
            bool_or(counts_differ).alias("is_notable"),
        )
        .filter("differs")
    )


def merge_report(table: BucketedTable, report: DataFrame) -> DataFrame:
    """Sync the table to `report` in one commit and return the changed variants.

    Changes that affect only double columns are written but not returned.
    """
    report = materialize(report)
    changes = materialize(_find_changed_variants(table.read(), report))
    if not changes.isEmpty():
        table.upsert(report.join(changes, VARIANT_KEY, "left_semi"), changes)
    action = first_matching_label(
        {"insert": col("old_rows") == 0, "delete": col("new_rows") == 0},
        otherwise="update",
    )
    notable_changes = changes.filter("is_notable")
    return notable_changes.select(
        *VARIANT_KEY, action.alias("action"), "old_rows", "new_rows"
    )


def build_report_as_of(
    spark: SparkSession, data_dir: Source, params: ReportParams
) -> DataFrame:
    """Build the report using only the order lines that had arrived by `params.now`."""
    order_lines = Tables(spark, data_dir)["order_item_fact"]
    arrived_lines = order_lines.filter(
        col("arrived_at") <= timestamp_literal(params.now)
    )
    return build_report(Tables(spark, data_dir, order_item_fact=arrived_lines), params)


def campaign_report_refresh(
    spark: SparkSession,
    data_dir: Source,
    out_dir: str | None = None,
    params: ReportParams = FULL_REPORT_PARAMS,
    num_buckets: int = defaults.VARIANT_BUCKETS,
) -> DataFrame:
    """Merge today's report into the report table and return the changes.

    A new table is initialized with yesterday's report, so the first diff also covers one day.
    """
    table = open_report_table(
        spark, resolve_job_folder(spark, "current-report", out_dir), num_buckets
    )

    def initialize_if_missing() -> None:
        if not table.exists():
            yesterday_params = replace(params, now=params.now - timedelta(days=1))
            table.upsert(build_report_as_of(spark, data_dir, yesterday_params))

    _, report = run_concurrently(
        spark,
        initialize_if_missing,
        lambda: materialize(campaign_report(spark, data_dir, params)),
    )
    return merge_report(table, report)
