"""Change detection for input that a stored table has not processed yet.

Rows can arrive late and with any timestamp, so a high-water mark is not enough. Instead, the input
is split into daily partitions, and a table records each partition's fingerprint in the commit that
loads it. A partition is pending whenever its fingerprint differs from the committed one.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, shiftright, xxhash64

from saleday.functions.clock import group_consecutive_days, timestamp_literal
from saleday.functions.logic import any_of, flag
from saleday.sources.schemas import ORDER_LINE_KEY
from saleday.sources.small import collect_small
from saleday.sources.stored import DatePartitionedTable


def compute_fingerprints(
    df: DataFrame, group_columns: Sequence[Column | str], hash_columns: Sequence[str]
) -> dict[tuple, str]:
    """Fingerprint each group by its row count and an order-independent hash of `hash_columns`."""
    # Spark's hashes skip nulls, so include null flags to detect a value moving between columns.
    row_hash = shiftright(xxhash64(*hash_columns, *map(isnull, hash_columns)), 16).cast(
        "decimal(18)"
    )
    checksums = df.groupBy(*group_columns).agg(count("*"), F.sum(row_hash))
    return {row[:-2]: f"{row[-2]}:{row[-1]}" for row in collect_small(checksums)}


def arrival_period(cutoffs: Sequence[datetime]) -> Column:
    """Return the number of `cutoffs` at or before a row's arrival time."""
    return sum(
        (flag(col("arrived_at") >= timestamp_literal(cutoff)) for cutoff in cutoffs),
        lit(0),
    )


def iter_arrival_batches(
    deliveries: DataFrame, cutoffs: Sequence[datetime], table: DatePartitionedTable
) -> Iterator[tuple[dict[str, str], DataFrame]]:
    """Yield commit metadata and deliveries for pending arrival days, batched by `cutoffs`.

    A whole day is replayed even if only one of its rows is new, so processing must be idempotent.
    """
    arrived_at = col("arrived_at")
    period = arrival_period(cutoffs)
    group_columns = [period.alias("period"), arrived_at.cast("date")]
    committed = table.notes()
    pending = defaultdict(dict)
    fingerprints = compute_fingerprints(
        deliveries, group_columns, [*ORDER_LINE_KEY, "arrived_at"]
    )
    for (period_index, day), fingerprint in fingerprints.items():
        if committed.get(f"{day}/{period_index}") != fingerprint:
            pending[period_index][day] = fingerprint

    for period_index, day_fingerprints in sorted(pending.items()):
        time_ranges = [
            map(datetime.combine, day_range, (time.min, time.max))
            for day_range in group_consecutive_days(day_fingerprints)
        ]
        is_pending = any_of(
            [
                arrived_at.between(*map(timestamp_literal, bounds))
                for bounds in time_ranges
            ]
        )
        metadata = {
            f"{day}/{period_index}": fingerprint
            for day, fingerprint in day_fingerprints.items()
        }
        yield metadata, deliveries.filter(is_pending & (period == period_index))
