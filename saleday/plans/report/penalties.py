"""Identify the shops that are penalised as of a given time."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, least, lit, struct, when

from saleday import defaults
from saleday.functions.clock import date_literal, try_subtract_lag
from saleday.functions.logic import holds
from saleday.functions.text import readable_date
from saleday.operators.rows import explode_by_conditions, select_by_index
from saleday.sources.tables import Source, Tables

# From 11:30 (inclusive) to 23:30 (exclusive), yesterday's single-day penalties apply.
# At all other times, those from two days ago apply.
_CUTOFF_TIMES = time(11, 30), time(23, 30)


def cutoff_day(now: datetime) -> date | None:
    """Return the date whose single-day penalties apply at `now`."""
    is_past_cutoff = _CUTOFF_TIMES[0] <= now.time() < _CUTOFF_TIMES[1]
    return try_subtract_lag(now.date(), timedelta(days=1 if is_past_cutoff else 2))


def parse_penalties(penalties: DataFrame) -> DataFrame:
    """Parse penalty dates into an ordered first_day and last_day, keeping the raw end_date.

    Rows without a shop ID are dropped. Both days are null if either date cannot be parsed.
    """
    parsed = penalties.filter("shopid IS NOT NULL").withColumns(
        {"start": readable_date("start_date"), "end": readable_date("end_date")}
    )
    has_valid_dates = col("start").isNotNull() & col("end").isNotNull()
    return parsed.select(
        col("shopid").alias("shop_id"),
        when(has_valid_dates, least("start", "end")).alias("first_day"),
        when(has_valid_dates, greatest("start", "end")).alias("last_day"),
        "end_date",
    )


def penalised_at(penalties: DataFrame, as_of_times: Sequence[datetime]) -> DataFrame:
    """Return the penalised shops for each as-of time, with that time's index in the `run` column.

    A date-range penalty applies while active, unless the shop has another with a lexicographically
    greater end_date. A single-day penalty applies if it falls on the `cutoff_day`.
    """
    run_penalties = explode_by_conditions(
        parse_penalties(penalties), [lit(True)] * len(as_of_times), "run"
    )
    today = select_by_index("run", [date_literal(now.date()) for now in as_of_times])
    cutoff = select_by_index(
        "run", [date_literal(cutoff_day(now)) for now in as_of_times]
    )
    first_day = col("first_day")
    last_day = col("last_day")
    is_running = holds(
        (first_day < last_day) & today.between(first_day, last_day)
    ).alias("is_running")
    return (
        run_penalties.groupBy("run", "shop_id")
        .agg(
            # Ties on the maximum end_date are broken in favour of an active penalty.
            F.max(struct("end_date", is_running))["is_running"].alias("by_range"),
            bool_or(holds((first_day == cutoff) & (last_day == cutoff))).alias(
                "by_single_day"
            ),
        )
        .filter("by_range OR by_single_day")
    )


def penalised_shops(
    spark: SparkSession, data_dir: Source, now: datetime = defaults.NOW
) -> DataFrame:
    """Return the shops penalised at `now`, which are poor candidates for a deal.

    The by_range and by_single_day flags indicate which `penalised_at` rule matched.
    """
    return penalised_at(Tables(spark, data_dir)["shop_penalty"], [now]).drop("run")
