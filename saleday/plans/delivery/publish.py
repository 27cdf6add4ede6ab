"""Build the report from warehouse catalog tables and publish it as a catalog table."""

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from saleday import defaults
from saleday.functions.clock import BUSINESS_OFFSET_SECONDS, BusinessClock
from saleday.plans.report.assembly import build_reports
from saleday.plans.report.campaigns import Calendar
from saleday.plans.report.params import ReportParams
from saleday.sources.tables import SchemaMismatchError, Source, Tables


def warehouse_report_publish(
    spark: SparkSession,
    data_dir: Source,
    *,
    target: str,
    user_email: str,
    now: datetime,
    campaign_date: date = defaults.CAMPAIGN_DATE,
    zone: str = "UTC",
    shift_seconds: int = BUSINESS_OFFSET_SECONDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish one user's report as the catalog table `target`, replacing any previous version.

    Order and variant dates are derived from epoch time minus `shift_seconds` in time zone `zone`.
    A naive `now` is treated as UTC. The current date, snapshot dates and penalty cutoff use its
    local time in `zone`. Files are written under `out_dir`, by default in the Spark warehouse.
    """
    if not user_email or now is None:
        raise ValueError("a published report needs its user_email and its now")
    clock = BusinessClock(zone, shift_seconds)
    tables = Tables(spark, data_dir)
    params = ReportParams(user_email, campaign_date, clock.wall_time(now))
    report = build_reports(tables, Calendar(tables, clock), [params]).drop("run")
    base_dir = (
        out_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/published-reports"
    )
    return publish_table(report, target, base_dir)


def publish_table(df: DataFrame, table_name: str, base_dir: str) -> DataFrame:
    """Write `df` to a new directory under `base_dir`, then set it as the table's location.

    The switch is atomic for readers, and a failed run leaves the table unchanged. Old data files
    are not deleted.
    """
    spark = df.sparkSession
    path = f"{base_dir}/{uuid.uuid4().hex}"
    is_new = not spark.catalog.tableExists(table_name)
    if not is_new and spark.table(table_name).dtypes != df.dtypes:
        raise SchemaMismatchError(f"{table_name} exists with other columns")
    df.write.parquet(path)
    if is_new:
        return spark.catalog.createTable(table_name, path, "parquet")
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{location}'",
        args={"name": table_name},
    )
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)
