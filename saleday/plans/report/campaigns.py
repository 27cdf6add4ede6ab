"""The campaign calendar, which defines each campaign's look-back window."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from saleday.functions.clock import (
    BusinessClock,
    business_day,
    date_literal,
    is_in_dates,
)
from saleday.functions.logic import any_of
from saleday.functions.measures import line_count_and_gmv_aggs
from saleday.functions.text import readable_date
from saleday.operators.rows import explode_by_conditions, select_by_index
from saleday.sources.small import collect_latest_load
from saleday.sources.tables import Source, Tables


class AmbiguousCampaignError(ValueError):
    """The calendar has conflicting rows for a campaign date."""


def _parse_iso_date(text: str) -> date | None:
    try:
        day = date.fromisoformat(text)
    except ValueError:
        return None
    return day if day.isoformat() == text else None


@dataclass(frozen=True)
class Campaign:
    """A campaign calendar row. The defaults represent a campaign missing from the calendar."""

    campaign_date: date | None = None
    window_start: date | None = None
    window_end: date | None = None
    exclude_date: str | None = None
    dday: date | None = None
    midmonth: date | None = None
    window_days: int | None = None
    clock: BusinessClock = BusinessClock()

    def order_seconds(self) -> tuple[int, int] | None:
        """Return the window's inclusive bounds in epoch seconds, or None if there is no window."""
        if self.window_days is None:
            return None
        return self.clock.span(self.window_start, self.window_end)

    def order_in_window(self) -> Column:
        """Return a filter for orders placed in the window that supports predicate pushdown."""
        bounds = self.order_seconds()
        return col("create_timestamp").between(*bounds) if bounds else lit(False)

    def in_window(self, day: Column) -> Column:
        return day.between(
            date_literal(self.window_start), date_literal(self.window_end)
        )

    def excludes(self, day: Column) -> Column:
        """Check whether `day`, as a string, contains any comma-separated token of `exclude_date`.

        For example, '2024-09' excludes a month, and a trailing comma excludes every day. An empty
        string excludes nothing, while null excludes every day.
        """
        if not self.exclude_date:
            return lit(self.exclude_date is None)
        parsed_dates = {
            token: _parse_iso_date(token) for token in self.exclude_date.split(",")
        }
        # Compare full dates as dates to avoid casting every order line's day to a string.
        is_listed = is_in_dates(
            day, [parsed for parsed in parsed_dates.values() if parsed]
        )
        substrings = [token for token, parsed in parsed_dates.items() if not parsed]
        return any_of(
            [is_listed, *[day.cast("string").contains(token) for token in substrings]]
        )

    def counts(self, day: Column) -> Column:
        """Check whether `day` is in the campaign's window and not excluded."""
        return self.in_window(day) & ~self.excludes(day)


def _parse_calendar(calendar: DataFrame) -> DataFrame:
    """Parse calendar rows into the fields of `Campaign`, followed by the ingestion timestamp."""
    start = readable_date("deals_start_date")
    end = readable_date("deals_end_date")
    return calendar.select(
        readable_date("grass_date").alias("campaign_date"),
        start.alias("window_start"),
        end.alias("window_end"),
        "exclude_date",
        readable_date("is_dday").alias("dday"),
        readable_date("is_midmonth").alias("midmonth"),
        (datediff(end, start) + 1).alias("window_days"),
        "ingestion_timestamp",
    )


class Calendar:
    """Calendar rows collected to the driver, so their dates can prune scans as literals."""

    def __init__(self, tables: Tables, clock: BusinessClock = BusinessClock()):
        rows = collect_latest_load(_parse_calendar(tables["campaign_calendar"]))
        campaigns = [Campaign(*row, clock) for row in rows if row[0] is not None]
        self._campaigns = sorted(campaigns, key=lambda campaign: campaign.campaign_date)
        self._clock = clock
        counts = Counter(campaign.campaign_date for campaign in self._campaigns)
        self.ambiguous_dates = [day for day, count in counts.items() if count > 1]

    def campaign(self, campaign_date: date) -> Campaign:
        """Return the campaign for a date, raising AmbiguousCampaignError if its rows conflict."""
        if campaign_date in self.ambiguous_dates:
            raise AmbiguousCampaignError(
                f"campaign {campaign_date} has conflicting calendar rows"
            )
        matches = (c for c in self._campaigns if c.campaign_date == campaign_date)
        return next(matches, Campaign(campaign_date, clock=self._clock))

    def unambiguous(self) -> list[Campaign]:
        return [
            c for c in self._campaigns if c.campaign_date not in self.ambiguous_dates
        ]

    def ddays(self) -> list[date]:
        """Return all main sale days (D-days) in chronological order."""
        return sorted({c.dday for c in self._campaigns if c.dday})

    def sale_days(self) -> list[date]:
        """Return all D-days, mid-month days and campaign dates in chronological order."""
        days = {
            day
            for c in self._campaigns
            for day in (c.campaign_date, c.dday, c.midmonth)
        }
        return sorted(days - {None})


def explode_by_campaign(
    df: DataFrame, campaigns: Sequence[Campaign], keep_excluded_days: bool = False
) -> DataFrame:
    """Replicate each row once per campaign that includes its business_day.

    Adds the campaign's campaign_date, dday and midmonth. With `keep_excluded_days`, rows on
    excluded days are retained and flagged in an is_excluded column.
    """
    campaigns = campaigns or [Campaign()]
    day = col("business_day")
    predicate = Campaign.in_window if keep_excluded_days else Campaign.counts
    columns = {
        "campaign_date": [date_literal(c.campaign_date) for c in campaigns],
        "dday": [date_literal(c.dday) for c in campaigns],
        "midmonth": [date_literal(c.midmonth) for c in campaigns],
    }
    if keep_excluded_days:
        columns["is_excluded"] = [c.excludes(day) for c in campaigns]
    return (
        explode_by_conditions(df, [predicate(c, day) for c in campaigns], "_campaign")
        .withColumns(
            {
                name: select_by_index("_campaign", values)
                for name, values in columns.items()
            }
        )
        .drop("_campaign")
    )


def campaign_control(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Parse the latest calendar load and flag conflicting rows as ambiguous."""
    return (
        _parse_calendar(Tables(spark, data_dir).latest_load("campaign_calendar"))
        .drop("ingestion_timestamp")
        .filter("campaign_date IS NOT NULL")
        .distinct()
        .withColumn(
            "is_ambiguous", F.count("*").over(Window.partitionBy("campaign_date")) > 1
        )
    )


def campaign_window_days(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return daily sales for each campaign's window, with excluded days flagged."""
    tables = Tables(spark, data_dir)
    campaigns = Calendar(tables).unambiguous()
    daily_sales = (
        tables["order_item_fact"]
        .filter(any_of([campaign.order_in_window() for campaign in campaigns]))
        .groupBy(business_day().alias("business_day"))
        .agg(*line_count_and_gmv_aggs())
    )
    return explode_by_campaign(daily_sales, campaigns, keep_excluded_days=True).select(
        "campaign_date", "business_day", "is_excluded", "lines", "gmv_usd"
    )
