"""Backfill reports for all calendar campaigns into one table partitioned by campaign date."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from saleday.functions.measures import sum_money
from saleday.plans.report.assembly import (
    FULL_REPORT_PARAMS,
    REPORT_SCHEMA,
    build_reports,
)
from saleday.plans.report.campaigns import Calendar
from saleday.plans.report.params import ReportParams
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.scratch import resolve_job_folder, scratch_scope
from saleday.sources.stored import DatePartitionedTable
from saleday.sources.tables import Source, Tables

log = logging.getLogger(__name__)


class BackfillOutcome(NamedTuple):
    computed: list[date]
    ambiguous: list[date]


def report_archive(spark: SparkSession, path: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, path, REPORT_SCHEMA, "campaign_date")


def backfill_reports(
    tables: Tables,
    archive: DatePartitionedTable,
    params: ReportParams = FULL_REPORT_PARAMS,
    rerun: Sequence[date] = (),
    campaigns_per_pass: int = 16,
) -> BackfillOutcome:
    """Write the reports missing from the archive, and recompute those for the dates in `rerun`.

    Each batch of campaigns shares one scan of the order lines and is committed together,
    so an interrupted run loses at most one batch.
    """
    calendar = Calendar(tables)
    for day in calendar.ambiguous_dates:
        log.warning("campaign %s is skipped: its calendar rows conflict", day)
    completed = set(archive.days()) - set(rerun)
    pending = [
        c.campaign_date
        for c in calendar.unambiguous()
        if c.campaign_date not in completed
    ]
    for days in batched(pending, campaigns_per_pass):
        runs = [replace(params, campaign_date=day) for day in days]
        with scratch_scope():
            archive.replace_days(
                days, build_reports(tables, calendar, runs), rebalance=False
            )
    return BackfillOutcome(pending, calendar.ambiguous_dates)


def campaign_report_backfill(
    spark: SparkSession,
    data_dir: Source,
    out_dir: str | None = None,
    rerun: Sequence[date] = (),
) -> DataFrame:
    """Backfill all unambiguous campaigns and summarize the archive by campaign and category."""
    archive = report_archive(
        spark, resolve_job_folder(spark, "report-archive", out_dir)
    )
    backfill_reports(Tables(spark, data_dir), archive, rerun=rerun)
    return (
        archive.read()
        .groupBy("campaign_date", "main_category")
        .agg(
            count("*").alias("report_rows"),
            count_distinct(*VARIANT_KEY).alias("variants"),
            count_if(col("is_new_sku") == "Yes").alias("new_sku_rows"),
            F.sum("dday_qty").alias("dday_qty"),
            sum_money("total_gmv_usd").alias("total_gmv_usd"),
        )
    )
