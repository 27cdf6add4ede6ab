"""Parameters for a single campaign report run."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column

from saleday import defaults
from saleday.functions.clock import try_subtract_lag
from saleday.functions.logic import optional_in


@dataclass(frozen=True)
class ReportParams:
    """The requesting user, campaign, as-of time and variant filters for a report run.

    A filter set to None is disabled; an empty list matches nothing. `now` determines which
    snapshots and penalties apply. `managed_flags` lists the accepted values of the
    official-or-managed flag. With `single_rows`, a shop counts only under its first seller type,
    and overlapping grants do not duplicate rows. Values are passed to Spark as literals, never
    interpolated into SQL.
    """

    user_email: str = defaults.PLATFORM_USER
    campaign_date: date = defaults.CAMPAIGN_DATE
    now: datetime = defaults.NOW
    item_ids: Collection[int] | None = None
    shop_ids: Collection[int] | None = None
    seller_types: Collection[str] | None = None
    exclude_unsold: bool = False
    managed_flags: Collection[int] = (0, 1)
    single_rows: bool = False

    def __post_init__(self):
        if not isinstance(self.user_email, str):
            raise ValueError("user_email must be text")
        if not isinstance(self.campaign_date, date) or isinstance(
            self.campaign_date, datetime
        ):
            raise ValueError("campaign_date must be a date")
        if not isinstance(self.now, datetime):
            raise ValueError("now must be a datetime")
        if isinstance(self.seller_types, str):
            raise ValueError("seller_types must be a list, not one text")

    @property
    def catalogue_day(self) -> date | None:
        return try_subtract_lag(self.now.date(), defaults.CATALOGUE_LAG)

    @property
    def shop_day(self) -> date | None:
        return try_subtract_lag(self.now.date(), defaults.SHOP_LAG)

    @property
    def selection(self) -> "ReportParams":
        """A copy with only the parameters that affect sales aggregation; the rest use defaults."""
        return ReportParams(
            campaign_date=self.campaign_date,
            item_ids=self.item_ids,
            shop_ids=self.shop_ids,
            seller_types=self.seller_types,
            single_rows=self.single_rows,
        )

    def wants_type(self, seller_type: str) -> bool:
        return self.seller_types is None or seller_type in self.seller_types

    def selects_ids(self) -> Column:
        """Return a predicate combining the item ID and shop ID filters."""
        return optional_in("item_id", self.item_ids) & optional_in(
            "shop_id", self.shop_ids
        )
