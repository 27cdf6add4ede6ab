"""Skew-aware joins between a fact table and a dimension."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from saleday.operators.partitions import estimate_num_partitions
from saleday.sources.scratch import cached, materialize
from saleday.sources.sizes import (
    estimated_bytes,
    fits_broadcast,
    is_plain_scan,
    largest_input_bytes,
)

# If hot keys are unknown, replicate the whole dimension up to this fraction of the fact input size.
_REPLICATION_BUDGET = 0.1
_MIN_SALTS, _MAX_SALTS = 4, 32

# Sizing of the key frequency sketches. Their combined error is about a quarter of a task's rows.
_SKETCHES, _COUNTERS_PER_TASK = 64, 16
_MAX_TASKS = 1 << 14

_CACHED_ROWS_PER_TASK = 2_000_000


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    keys_in: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a dimension with few rows per key (left, inner, left_semi or left_anti).

    A small dimension is broadcast to avoid shuffling `rows`. One that looks too large is
    materialized and checked again, because Spark often greatly overestimates the size of filtered
    or aggregated tables. If it is still too large, the join is salted on `spread_by`, which should
    name columns that vary within a hot key.

    Salting is limited to hot keys when they are cheap to detect, either from `keys_in`, which has
    roughly the same key frequencies as `rows`, or from `rows` if it is a plain file scan.
    Otherwise every key gets a few salts, which is cheaper than computing `rows` twice.
    """
    can_broadcast = fits_broadcast(dimension)
    if not can_broadcast:
        if largest_input_bytes(dimension) > largest_input_bytes(rows):
            # Typical of a streaming micro-batch, which needs only a small part of the dimension.
            dimension = prune_dimension(dimension, rows, on)
        dimension = materialize(dimension)
    if can_broadcast or fits_broadcast(dimension):
        return rows.join(broadcast(dimension), list(on), how)
    if keys_in is not None or is_plain_scan(rows):
        salts = salt_count_by_frequency(
            rows if keys_in is None else keys_in, dimension, on
        )
    else:
        budget = _REPLICATION_BUDGET * largest_input_bytes(rows)
        salts = min(
            max(int(budget / max(estimated_bytes(dimension), 1)), _MIN_SALTS),
            _MAX_SALTS,
        )
    return salted_join(rows, dimension, on, spread_by=spread_by, salts=salts, how=how)


def salt_count_by_frequency(
    rows: DataFrame, dimension: DataFrame, on: Sequence[str]
) -> Column:
    """Return an expression for the salt count of each join key, usable on either side of the join.

    The count is proportional to key frequency: a key with a third of the rows gets a third of the
    tasks, and a non-skewed key gets one salt. This adds at most one key copy per task to the
    dimension. Frequencies are approximate, but affect only partitioning, never the join result.
    """
    num_tasks = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_TASKS
    )
    # Matching keys must have the same hash, so cast to a common type and skip collated strings.
    common_dtypes = rows.select(*on).union(dimension.select(*on)).dtypes
    key_cols = [
        col(name).cast(dtype)
        for name, dtype in common_dtypes
        if " collate " not in dtype
    ]
    key_hash = xxhash64(lit(0), *key_cols)
    shares = _estimate_hot_key_shares(rows, key_hash, num_tasks)
    hot_key_salts = {
        hashed: ceil(share * num_tasks)
        for hashed, share in shares.items()
        if share * num_tasks > 1
    }
    if not hot_key_salts:
        return lit(1)
    salt_map = map_from_arrays(
        lit(list(hot_key_salts)).cast("array<long>"), lit(list(hot_key_salts.values()))
    )
    return when(key_hash.isin(list(hot_key_salts)), salt_map[key_hash]).otherwise(1)


def _estimate_hot_key_shares(
    rows: DataFrame, key: Column, top_k: int
) -> dict[int, float]:
    """Estimate the row share of the `top_k` most frequent keys. Only sketches are shuffled."""
    num_counters = lit(top_k * _COUNTERS_PER_TASK)
    top_key_counts = call_function(
        "approx_top_k", col("key"), num_counters, num_counters
    )
    total_entry = struct(
        lit(None).cast("long").alias("item"), F.count("*").alias("count")
    )
    counts = dict(
        rows.select(
            key.alias("key"), (spark_partition_id() % _SKETCHES).alias("sketch")
        )
        .groupBy("sketch")
        .agg(concat(top_key_counts, array(total_entry)).alias("counts"))
        .select(inline("counts"))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "item")
        .take(top_k + 1)
    )
    total = counts.pop(None, 0)
    return {hashed: count / total for hashed, count in counts.items()}


def prune_dimension(
    dimension: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter the dimension to the join keys present in `rows`."""
    return dimension.join(rows.select(*on).distinct(), list(on), "left_semi")


def salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    salts: int | Column,
    how: str = "left",
) -> DataFrame:
    """Shuffle join on a salted key, replicating each dimension row `salts` times.

    The salt hashes the `spread_by` columns and the input partition ID, which also spreads exact
    duplicates. Neither depends on row order, so salts are deterministic across task retries. No
    other step reuses the salted partitioning, so adaptive query execution (AQE) can split any
    partition that is still skewed.
    """
    # Spark's size estimate ignores replication, so hint a sort-merge join to prevent a broadcast.
    replicated = _replicate_per_salt(dimension, salts).hint("merge")
    return (
        _add_salt(rows, spread_by, salts)
        .join(replicated, [*on, "_salt"], how)
        .drop("_salt")
    )


def _add_salt(
    rows: DataFrame, spread_by: Sequence[str], salts: int | Column
) -> DataFrame:
    salt = pmod(xxhash64(*spread_by, spark_partition_id()), salts)
    return rows.withColumn("_salt", salt.cast("int"))


def _replicate_per_salt(dimension: DataFrame, salts: int | Column) -> DataFrame:
    return dimension.withColumn("_salt", explode(sequence(lit(0), lit(salts) - 1)))


@contextmanager
def repeated_lookup(
    rows: DataFrame, on: Sequence[str], *, spread_by: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that left-joins the same materialized `rows` to any dimension.

    `rows` is salted, shuffled, sorted and cached once. Each join then shuffles only the dimension
    between executors, whereas a broadcast would go through the driver every time.
    """
    join_keys = [*on, "_salt"]
    salts = salt_count_by_frequency(rows, rows, on)
    num_partitions = estimate_num_partitions(
        rows.sparkSession, rows.count(), _CACHED_ROWS_PER_TASK
    )
    salted = (
        _add_salt(rows, spread_by, salts)
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    )

    def join_dimension(dimension: DataFrame) -> DataFrame:
        replicated = _replicate_per_salt(dimension, salts).repartition(
            num_partitions, *join_keys
        )
        return salted.join(replicated.hint("merge"), join_keys, "left").drop("_salt")

    with cached(salted):
        # Populate the cache first; Spark only reuses its partitioning once it is materialized.
        salted.count()
        yield join_dimension


def add_membership_flag(
    rows: DataFrame, members: DataFrame, flag_col: str, *, spread_by: Sequence[str]
) -> DataFrame:
    """Add `flag_col`, set to 1 if the row has a match in `members` and 0 otherwise.

    Joins on all columns of `members`, which must be deduplicated. Nulls never match.
    """
    flagged = lookup(
        rows, members.withColumn(flag_col, lit(1)), members.columns, spread_by=spread_by
    )
    return flagged.withColumn(flag_col, coalesce(flag_col, lit(0)))


def filter_not_in(
    rows: DataFrame,
    excluded: DataFrame,
    *,
    spread_by: Sequence[str],
    usual: int | None = None,
) -> DataFrame:
    """Keep the rows whose value is not in `excluded`, a single-column DataFrame without nulls.

    As with SQL's NOT IN, nulls are kept only if `excluded` is empty. Spark's own NOT IN would
    broadcast `excluded` regardless of size. If it is too large to broadcast, rows with the hot key
    `usual` are resolved by a single membership check and skip the shuffle.
    """
    if excluded.isEmpty():
        return rows
    (column,) = excluded.columns
    non_null = rows.filter(isnotnull(column))
    if (
        usual is None
        or fits_broadcast(excluded)
        or fits_broadcast(excluded := materialize(excluded))
    ):
        return lookup(
            non_null, excluded, [column], spread_by=spread_by, how="left_anti"
        )
    is_hot_key = col(column) == usual
    unmatched = lookup(
        non_null.filter(~is_hot_key),
        excluded,
        [column],
        spread_by=spread_by,
        how="left_anti",
    )
    return (
        unmatched.unionByName(non_null.filter(is_hot_key))
        if excluded.filter(is_hot_key).isEmpty()
        else unmatched
    )
