"""Parse the manually maintained control sheets and report invalid cells for their owners to fix."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from saleday.functions.logic import all_matching_labels
from saleday.functions.text import readable_date, readable_id, spreadsheet_id
from saleday.operators.concurrent import run_concurrently
from saleday.operators.rows import union_by_name
from saleday.sources.schemas import SCHEMAS
from saleday.sources.scratch import resolve_job_folder
from saleday.sources.small import create_local_df
from saleday.sources.stored import PlainTable
from saleday.sources.tables import Source, Tables

ColumnParsers = dict[str, Callable[[str], Column]]

# Parsers for each sheet's validated columns. A cell is invalid if its parser returns null.
SHEET_PARSERS: dict[str, ColumnParsers] = {
    "exclusive_promo": {"promotionid": readable_id},
    "special_day_list": {"shopid": spreadsheet_id, "sbd_date": readable_date},
    "managed_seller": {"shopid": readable_id},
    "shop_penalty": dict.fromkeys(["start_date", "end_date"], readable_date),
    "campaign_calendar": dict.fromkeys(
        ["grass_date", "deals_start_date", "deals_end_date", "is_dday", "is_midmonth"],
        readable_date,
    ),
}


def validate_sheet(
    df: DataFrame, parsers: ColumnParsers
) -> tuple[DataFrame, DataFrame]:
    """Split a sheet into parsed valid rows and raw invalid rows with their `failing_columns`."""
    parsed_cols = {column: parse(column) for column, parse in parsers.items()}
    failing_cols = all_matching_labels(
        {column: value.isNull() for column, value in parsed_cols.items()}
    )
    valid_df = df.withColumns(parsed_cols).dropna(subset=list(parsed_cols))
    return valid_df, df.withColumn("failing_columns", failing_cols).filter(
        "size(failing_columns) > 0"
    )


def open_sheet_tables(spark: SparkSession, out_dir: str, name: str) -> list[PlainTable]:
    """Return the typed table and the quarantine table for a sheet."""
    empty_dfs = validate_sheet(
        create_local_df(spark, [], SCHEMAS[name]), SHEET_PARSERS[name]
    )
    return [
        PlainTable(
            spark, f"{out_dir}/{subdir}/{name}", ", ".join(map(" ".join, df.dtypes))
        )
        for subdir, df in zip(["typed", "quarantine"], empty_dfs, strict=True)
    ]


def control_sheet_validation(
    spark: SparkSession, data_dir: Source, out_dir: str | None = None
) -> DataFrame:
    """Write each sheet to `typed/<name>` and `quarantine/<name>`, and count the invalid values."""
    tables = Tables(spark, data_dir)
    job_dir = resolve_job_folder(spark, "control-sheets", out_dir)

    def validate_and_write(name: str) -> DataFrame:
        valid_df, invalid_df = validate_sheet(tables[name], SHEET_PARSERS[name])
        typed_table, quarantine_table = open_sheet_tables(spark, job_dir, name)
        typed_table.replace(valid_df)
        quarantine_table.replace(invalid_df)
        return (
            quarantine_table.read()
            .unpivot(
                "failing_columns", list(SHEET_PARSERS[name]), "column_name", "raw_value"
            )
            .filter("array_contains(failing_columns, column_name)")
            .withColumn("source", lit(name))
        )

    invalid_cells = union_by_name(
        *run_concurrently(
            spark, *[partial(validate_and_write, name) for name in SHEET_PARSERS]
        )
    )
    return invalid_cells.groupBy("source", "column_name", "raw_value").agg(
        count("*").alias("cells")
    )
