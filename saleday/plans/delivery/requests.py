"""Process a queue of report requests.

Under the output directory, `reports/request_id=<id>/` holds each non-empty report as CSV, and the
`receipts` table has one row per processed request. Each report directory is published by an
atomic rename and never rewritten. Its receipt is then computed from the delivered files. This
makes processing idempotent: after a failure at any point, a rerun delivers only what is missing.
"""

import logging
import uuid
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, greatest, isnotnull, least, lit, when

from saleday.functions.clock import date_literal, timestamp_literal
from saleday.functions.measures import sum_money
from saleday.plans.report.assembly import REPORT_SCHEMA, build_reports
from saleday.plans.report.campaigns import Calendar
from saleday.plans.report.params import ReportParams
from saleday.sources.files import read_csv, write_csv
from saleday.sources.folders import Folder
from saleday.sources.scratch import resolve_job_folder, scratch_scope
from saleday.sources.small import create_local_df
from saleday.sources.stored import PlainTable
from saleday.sources.tables import Source, Tables

log = logging.getLogger(__name__)

RECEIPT_SCHEMA = """
    request_id bigint, status string, report_rows bigint, penalised_rows bigint,
    gmv_usd decimal(28,4)"""


def _clamp(column: str, lower: Column, upper: Column) -> Column:
    return when(isnotnull(column), least(greatest(column, lower), upper))


def _sorted_distinct(values: list | None) -> tuple:
    return tuple(sorted({value for value in values or [] if value is not None}))


def _resolve_filter_values(enabled: bool | None, values: list | None) -> tuple | None:
    """Return the filter values, or None if `enabled` is False. A null flag counts as enabled."""
    return None if enabled is False else _sorted_distinct(values)


def parse_request_params(request: Row, calendar: Calendar) -> ReportParams | None:
    """Parse a request into report parameters, or return None if it is invalid."""
    try:
        params = ReportParams(
            user_email=request.user_email,
            campaign_date=request.campaign_date,
            now=request.requested_at,
            item_ids=_resolve_filter_values(request.filter_item, request.item_ids),
            shop_ids=_resolve_filter_values(request.filter_shop, request.shop_ids),
            seller_types=_resolve_filter_values(
                request.filter_seller_type, request.seller_types
            ),
            exclude_unsold=request.unsold_mode == "exclude",
            managed_flags=_sorted_distinct(request.managed_flags),
        )
        calendar.campaign(params.campaign_date)
    except ValueError as exc:
        log.warning("request %s is rejected: %s", request.request_id, exc)
        return None
    return params


class ReportRequestProcessor:
    """Processes the requests in `tables` that have no receipt in `out_dir` yet."""

    def __init__(self, tables: Tables, out_dir: str):
        self._tables = tables
        self._calendar = Calendar(tables)
        self._reports = Folder(tables.spark, f"{out_dir}/reports")
        self.receipts = PlainTable(tables.spark, f"{out_dir}/receipts", RECEIPT_SCHEMA)

    def serve(self, requests_per_pass: int = 32) -> None:
        """Process all pending requests in batches, scanning the order lines once per batch."""
        while requests := self._next_requests(requests_per_pass):
            runs = {
                r.request_id: parse_request_params(r, self._calendar) for r in requests
            }
            with scratch_scope():
                self._deliver(
                    {i: r for i, r in runs.items() if r and not self._is_delivered(i)}
                )
            self._write_receipts(
                {i: "ok" if run else "rejected" for i, run in runs.items()}
            )

    def _next_requests(self, limit: int) -> list[Row]:
        """Fetch the next pending requests, clamping dates and timestamps to Python's range."""
        pending = self._tables["report_request"].join(
            self.receipts.read(), "request_id", "anti"
        )
        column_bounds = {
            "requested_at": map(timestamp_literal, (datetime.min, datetime.max)),
            "campaign_date": map(date_literal, (date.min, date.max)),
        }
        clamped = pending.withColumns(
            {name: _clamp(name, *bounds) for name, bounds in column_bounds.items()}
        )
        return clamped.orderBy("request_id").take(limit)

    def delivered_reports(self, request_ids: list[int]) -> DataFrame:
        """Read the delivered reports for the given requests, including a request_id column."""
        spark = self._tables.spark
        root = self._reports.path
        schema = f"{REPORT_SCHEMA}, request_id bigint"
        paths = [f"{root}/request_id={i}" for i in request_ids if self._is_delivered(i)]
        return (
            read_csv(spark, paths, schema, root)
            if paths
            else create_local_df(spark, [], schema)
        )

    def _is_delivered(self, request_id: int) -> bool:
        return self._reports.has(f"request_id={request_id}")

    def _deliver(self, runs: dict[int, ReportParams]) -> None:
        if not runs:
            return
        reports = build_reports(self._tables, self._calendar, list(runs.values()))
        request_id = get(lit(list(runs)), "run")
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        write_csv(
            reports.withColumn("request_id", request_id).drop("run"),
            f"{self._reports.path}/{staging_dir}",
            partition_by="request_id",
        )
        for name in self._reports.names(f"{staging_dir}/request_id=*"):
            self._reports.publish(f"{staging_dir}/{name}", name)

    def _write_receipts(self, statuses: dict[int, str]) -> None:
        metrics = (
            self.delivered_reports(list(statuses))
            .groupBy("request_id")
            .agg(
                count("*").alias("report_rows"),
                F.sum("is_penalised").alias("penalised_rows"),
                sum_money("total_gmv_usd").alias("gmv_usd"),
            )
        )
        status_df = create_local_df(
            self._tables.spark,
            list(statuses.items()),
            "request_id bigint, status string",
        )
        self.receipts.append(
            status_df.join(metrics, "request_id", "left").fillna(0).coalesce(1)
        )


def campaign_report_requests(
    spark: SparkSession, data_dir: Source, out_dir: str | None = None
) -> DataFrame:
    """Deliver every requested report as CSV files, and return one receipt per request."""
    processor = ReportRequestProcessor(
        Tables(spark, data_dir), resolve_job_folder(spark, "report-requests", out_dir)
    )
    processor.serve()
    return processor.receipts.read()
