"""Small marketplace test datasets. All people, shops, names and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saleday import defaults
from saleday.sources.schemas import SCHEMAS

LOADED_AT = datetime(2024, 10, 31, 2, 0, 0, 500)
PREVIOUS_LOADED_AT = LOADED_AT - timedelta(microseconds=1)
DDAY = "2024-10-10"
MIDMONTH = "2024-10-15"
ORDINARY_DAY = "2024-10-07"

EDGE_CASE_NAMES = [
    None,
    "",
    " padded ",
    'a "quoted", name',
    "two\nlines",
    "dos\r\nlines\r",
    "back\\slash\\",
    '"',
    "#\\N",
    "ราคา 価格 🔥",
    "long " * 900,
]

_order_ids = count(1)


def epoch(business_time: str) -> int:
    """Convert an ISO date or datetime in business time to epoch seconds."""
    elapsed = datetime.fromisoformat(business_time) - datetime(1970, 1, 1)
    return int(elapsed.total_seconds()) + 3600


def line(at: str = ORDINARY_DAY, **changes) -> dict:
    """Build a default retail order line for variant (1, 1), placed at business time `at`."""
    placed_at = datetime.fromisoformat(at)
    return {
        "order_id": next(_order_ids),
        "line_no": 1,
        "shop_id": 1,
        "item_id": 1,
        "model_id": 1,
        "item_price_pp": 100,
        "rebate_amt": 0,
        "item_amount": 1,
        "create_timestamp": epoch(at),
        "create_datetime": placed_at.isoformat(" "),
        "order_fraction": 1.0,
        "gmv": 100,
        "gmv_usd": 10,
        "item_offer_id": 0,
        "is_wholesale": 0,
        "is_add_on_sub_item": 0,
        "item_promotion_id": 0,
        "arrived_at": placed_at + timedelta(hours=2),
    } | changes


def variant(
    item_id: int = 1, model_id: int = 1, category: str | None = "Toys", **changes
) -> dict:
    """Build an active catalogue row for shop 1 on the report's snapshot date."""
    return {
        "shop_id": 1,
        "item_id": item_id,
        "model_id": model_id,
        "model_price": 100,
        "model_price_before_discount": 120,
        "model_rebate_amt": 0,
        "model_create_timestamp": epoch("2024-01-01"),
        "item_status": 1,
        "model_status": 1,
        "item_name": f"item {item_id}",
        "model_stock": 1000,
        "kpi_categories": category and [[f"1:{category}", "2:Other"]],
        "grass_date": defaults.CATALOGUE_DAY,
    } | changes


def campaign(campaign_date: str | None = "2024-11-11", **changes) -> dict:
    """Build a campaign calendar row with a lookback window of October 1-20."""
    return {
        "grass_date": campaign_date,
        "deals_start_date": "2024-10-01",
        "deals_end_date": "2024-10-20",
        "exclude_date": "",
        "is_dday": DDAY,
        "is_midmonth": MIDMONTH,
        "ingestion_timestamp": LOADED_AT,
    } | changes


def request(request_id: int, **changes) -> dict:
    """Build a request row for the default report."""
    return {
        "request_id": request_id,
        "requested_at": defaults.NOW,
        "user_email": defaults.PLATFORM_USER,
        "campaign_date": defaults.CAMPAIGN_DATE,
        "filter_item": False,
        "filter_shop": False,
        "filter_seller_type": False,
        "managed_flags": [0, 1],
    } | changes


def write_table(path: Path, name: str, rows: list) -> None:
    """Write rows (dicts, or tuples in schema order) to a single Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    records = [
        {
            k: Decimal(str(v)) if k in decimal_cols and v is not None else v
            for k, v in record.items()
        }
        for record in records
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all input tables, defaulting to one campaign, one user and otherwise empty tables."""
    tables = {
        "campaign_calendar": [campaign()],
        "staff_access": [(defaults.PLATFORM_USER, "Overall Platform", LOADED_AT)],
    } | tables
    for name in SCHEMAS:
        write_table(Path(data_dir, f"{name}.parquet"), name, tables.get(name, []))
    return str(data_dir)


_SHOPS = range(1, 9)
_VARIANTS = [(1, 23), (12, 3), (-1, 23), *product(range(2, 9), (0, 7))]
_TIERS = ["CB-1", "MT-A", "MT-CB", "mt-a", "KEY", "LT", None]
_CATEGORIES = ["Toys", "Pantry", "toys", " Toys", "Overall Platform", None]
_CATEGORY_PATHS = [
    None,
    [],
    [None],
    [[]],
    [["no colon"]],
    [["1:Overall Platform"]],
    [["1:Toys", None, "3:Lost"]],
    [["2:Pantry:dry", "4:"], ["2:Pantry:dry", "5:Tea"]],
    *[[["1:Toys", "6:Games", "7:Chess", "8:Travel"]]] * 3,
    *[[["2:Pantry", "5:Tea"]]] * 3,
]
_MALFORMED_DATES = [
    None,
    "",
    "tbc",
    "2024-10",
    "2024-09-31",
    "2024-10-30 10:00:00",
    "\t2024-10-30",
]
_MALFORMED_IDS = [
    None,
    "",
    "abc",
    "NaN",
    "1e30",
    "9223372036854775808",
    "3\n",
    "２",
    "4d",
    "0x5",
]


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    def perturb(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    days = [
        date(2024, 8, 1) + timedelta(days=n) for n in [*range(0, 60, 4), *range(60, 92)]
    ]
    days = [*map(str, days), "2024-09-09", *[DDAY, MIDMONTH] * 5]
    lines = []
    for order_id in range(1, 400):
        time_of_day = rng.choice(
            ["00:00:00", "00:30:00", "01:00:01", "12:14:59", "23:00:00", "23:59:59"]
        )
        at = f"{rng.choice(days)} {time_of_day}"
        line_count = rng.choice([1, 1, 2, 4])
        for line_no in range(1, line_count + 1):
            # Skew the data: one variant accounts for about a third of the order lines.
            item, model = (
                _VARIANTS[0] if rng.random() < 1 / 3 else rng.choice(_VARIANTS[2:-2])
            )
            hour_later = str(datetime.fromisoformat(at) + timedelta(hours=1))
            row = line(
                at,
                order_id=order_id,
                line_no=line_no,
                shop_id=perturb(abs(item), *_SHOPS),
                item_id=item,
                model_id=perturb(model, model, model, 99),
                item_price_pp=perturb(
                    rng.choice([80, 100, 110, 125.5]), None, 0, -5, 1, 9000
                ),
                rebate_amt=perturb(rng.choice([0, 0, 10]), None, "0.0001", "-0.0003"),
                item_amount=perturb(rng.choice([1, 2, 3]), None, 0, -2),
                flash_sale_type_id=rng.choice([None, None, None, 0, 1, 2, 3, 4]),
                create_datetime=perturb(
                    at, None, "", at.replace(" ", "T"), f" {at}", hour_later
                ),
                order_fraction=perturb(1 / line_count, None, 0.0, 1.5),
                gmv=perturb(rng.randrange(50, 900), None, 0, -30),
                gmv_usd=perturb(rng.randrange(100, 9000) / 100, None, 0, -3),
                item_offer_id=perturb(0, None, 5),
                is_wholesale=1 if item == 6 else perturb(0, None, 1),
                bundle_deal_id=perturb(None, *range(40)),
                is_add_on_sub_item=perturb(0, None, 1),
                item_promotion_id=perturb(0, None, 11, 12, 13),
            )
            late_row = row | {
                "arrived_at": row["arrived_at"] + timedelta(days=rng.choice([1, 25]))
            }
            correction = late_row | {
                "item_amount": None,
                "gmv_usd": 1,
                "order_fraction": 1 / line_count,
            }
            lines += perturb(
                [row], [row, row], [row, late_row], [row, correction], [late_row], []
            )
    rng.shuffle(lines)
    return lines


def _make_edge_case_catalogue(rng: random.Random) -> list[dict]:
    choices = {
        "model_price": [None, 0, 80, 100, 100, 130],
        "model_price_before_discount": [None, 100, 150],
        "model_rebate_amt": [None, 0, 0, 5],
        "item_status": [None, *range(9)],
        "model_status": [None, 0, 1, 1, 1, 1],
        "item_name": EDGE_CASE_NAMES,
        "shop_name": EDGE_CASE_NAMES,
        "model_stock": [None, -2, 0, 3, 500],
        "kpi_categories": _CATEGORY_PATHS,
        "fe_display_categories": _CATEGORY_PATHS,
        "model_create_timestamp": [
            None,
            *map(
                epoch,
                [
                    "2024-07-31 23:59:59",
                    "2024-08-01",
                    "2024-10-20 23:59:59",
                    "2024-10-21",
                ],
            ),
        ],
    }
    rows = []
    for item, model in _VARIANTS:
        state = {column: rng.choice(values) for column, values in choices.items()}
        for day in (25, 26, 28, 29, 30, 31):
            for column in rng.sample(sorted(choices), rng.choice([0, 0, 1, 4])):
                state[column] = rng.choice(choices[column])
            if rng.random() < 0.9:
                snapshot_date = date(2024, 10, day)
                rows.append(
                    variant(
                        item,
                        model,
                        shop_id=abs(item),
                        grass_date=snapshot_date,
                        **state,
                    )
                )
    return rows


def make_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate input tables with nulls, duplicates, ties, boundary times and malformed values."""
    rng = random.Random(seed)
    pick = rng.choice
    load_times = [datetime(2024, 9, 9, 1, 30), datetime(2024, 10, 10, 2, 0, 0, 1)]
    load_times += [PREVIOUS_LOADED_AT, LOADED_AT]
    dates = [f"2024-10-{day:02d}" for day in (3, 9, 10, 11, 15, 29, 30, 30, 31, 31)]
    dates += [" 2024-10-16 ", "2024-11-01", "2024-11-05", "2031-01-01"]
    raw_shop_ids = [*map(str, _SHOPS), " 2 ", "+3", "004", *_MALFORMED_IDS]
    users = [
        defaults.PLATFORM_USER,
        defaults.CATEGORY_USER,
        "o'neil@staff.example",
        None,
    ]
    request_times = [
        datetime(2024, 11, 1, *hour_minute)
        for hour_minute in [(11, 29), (11, 30), (23, 29), (23, 30)]
    ]
    return {
        # Item 20 is the control case, with no data quality issues.
        "order_item_fact": [
            *_make_edge_case_lines(rng),
            line(order_id=0, shop_id=12, item_id=20),
        ],
        "model_dim": [*_make_edge_case_catalogue(rng), variant(20, shop_id=12)],
        "shop_dim": [
            (shop, pick([None, 0, 1, 1]), pick([None, 0, 1, 1]), date(2024, 10, day))
            for shop in _SHOPS
            for day in (29, 30, 31)
            if day != 30 or shop < 4
        ],
        "seller_tier": [
            *[
                (pick([None, *_SHOPS[:-2]]), "any", pick(_TIERS), pick(load_times))
                for _ in range(24)
            ],
            *[(1, "any", tier, LOADED_AT) for tier in ("LT", None, "CB-1", "CB-1")],
            *[(12, "any", tier, LOADED_AT) for tier in ("MT-A", "KEY")],
        ],
        "exclusive_promo": [
            *[
                (raw_id, LOADED_AT)
                for raw_id in ("11", " 11 ", "12.0", "777", *_MALFORMED_IDS)
            ],
            ("13", PREVIOUS_LOADED_AT),
            ("abc", load_times[0]),
        ],
        "special_day_list": [
            (
                pick([*raw_shop_ids, "1.0", "1.6", "0.5", "3E0"]),
                pick(dates + _MALFORMED_DATES),
                loaded_at,
            )
            for loaded_at in [PREVIOUS_LOADED_AT] * 10 + [LOADED_AT] * 60
        ],
        "managed_seller": [
            *[
                (
                    pick(raw_shop_ids),
                    pick(_CATEGORIES),
                    pick([load_times[0], LOADED_AT]),
                )
                for _ in range(60)
            ],
            ("abc", "Toys", load_times[1]),
        ],
        "shop_penalty": [
            *[(pick([None, *_SHOPS]), pick(dates), pick(dates)) for _ in range(24)],
            *[(shop, day, day) for shop, day in enumerate(dates[6:10], start=2)] * 2,
            *[
                (pick(_SHOPS[:3]), *rng.sample([pick(dates), raw_date], 2))
                for raw_date in _MALFORMED_DATES
            ],
        ],
        "staff_access": [
            (users[0], "Overall Platform", LOADED_AT),
            *[
                (users[1], grant, LOADED_AT)
                for grant in ("Toys", "CB", "MT", "LT", None)
            ],
            *[
                (pick(users[2:]), pick(_CATEGORIES + _TIERS), pick(load_times[2:]))
                for _ in range(16)
            ],
            ("nobody@staff.example", None, LOADED_AT),
        ],
        "campaign_calendar": [
            *[campaign(exclude_date="2024-10-02,10-04, 2024-10-05")] * 2,
            campaign(
                deals_end_date="2024-10-02", ingestion_timestamp=PREVIOUS_LOADED_AT
            ),
            campaign(
                "2024-10-10", deals_start_date=" 2024-08-05", is_dday="2024-09-09"
            ),
            campaign("2024-11-12", exclude_date="2024-10-02,", is_dday="2024-10-20"),
            campaign("2024-11-13", exclude_date=None, is_dday="2024-11-11"),
            campaign("2024-11-14", deals_start_date="2024-10-25", is_midmonth=None),
            campaign("2024-11-15", deals_end_date="tbc"),
            campaign("2024-11-16", deals_end_date="9999-12-31", is_midmonth=DDAY),
            campaign("2024-11-25"),
            campaign("2024-11-25", exclude_date=None),
            campaign("year end", is_dday="2024-10-01"),
        ],
        "report_request": [
            request(
                request_id,
                requested_at=pick(request_times) - timedelta(days=pick([0, 0, 1])),
                user_email=pick([*users[:3] * 3, None]),
                campaign_date=pick(
                    [*[date(2024, 11, d) for d in (11, 11, 11, 16, 17, 25)], None]
                ),
                filter_item=pick([False, False, False, True, None]),
                item_ids=pick([None, [], [1, 1, None, 2, 12], [3, 4, 6]]),
                filter_shop=pick([False, False, True]),
                shop_ids=[1, 2, 3],
                filter_seller_type=pick([False, False, True, None]),
                seller_types=pick(
                    [["LT"], ["CB-1", "KEY", None], ["x') OR ('1' = '1"]]
                ),
                unsold_mode=pick([None, "exclude", "Exclude"]),
                managed_flags=pick([[0, 1], [0, 1], [0, 1], [1, None], [0], None]),
            )
            for request_id in range(12)
        ],
        "order_buyer": [
            (order, pick([None, 1, 1, rng.randrange(60)])) for order in range(9, 420)
        ],
        "model_history": [
            (
                1,
                *ids,
                100,
                0,
                pick([None, 0, *[1] * 9]),
                pick([None, -1, 0, 0, 0, 4, 9]),
                day,
            )
            for ids in _VARIANTS
            for day in (date(2024, 8, 20) + timedelta(days=n) for n in range(70))
            if rng.random() < 0.9
        ],
    }
