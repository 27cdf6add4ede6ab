"""Operators for full-snapshot tables, such as full loads, rating runs and daily snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from saleday.functions.clock import is_in_dates
from saleday.sources.small import create_local_df


def filter_snapshot_days(df: DataFrame, *days: date) -> DataFrame:
    """Filter to the given snapshot dates."""
    return df.filter(is_in_dates("grass_date", days))


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Deduplicate to the latest row per key. Rows tied for latest must be exact duplicates.

    Spark keeps one row per key in each task before the shuffle, so hot keys are cheap.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(desc(version_col))
    )
    return df.withColumn("_recency", row_number).filter("_recency = 1").drop("_recency")


def get_state_transitions(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    versions: Sequence,
    value_cols: Sequence[str],
) -> DataFrame:
    """Pair each key's state in every snapshot with its state in the previous snapshot.

    `versions` lists all snapshot versions in order. `df` must have at most one row per key and
    version, which bounds each window partition to `len(versions)` rows.

    The result has the keys, the later version, and `before` and `after` structs of `value_cols`.
    A struct is null if the key is missing from that snapshot, and no row is emitted if it is
    missing from both. In the first snapshot, flagged by `is_first_stamp`, `before` is always null.
    """
    version_type = df.schema[version_col].dataType.simpleString()
    adjacent_versions = create_local_df(
        df.sparkSession,
        list(zip(versions, [None, *versions], [*versions[1:], None])),
        f"{version_col} {version_type}, _previous {version_type}, _next {version_type}",
    )
    states = df.select(*keys, version_col, struct(*value_cols).alias("_state"))
    states = states.join(broadcast(adjacent_versions), version_col)

    key_window = Window.partitionBy(*keys).orderBy(version_col)
    in_previous_snapshot = lag(version_col).over(key_window) == col("_previous")
    states = states.withColumns(
        {
            "_before": when(in_previous_snapshot, lag("_state").over(key_window)),
            "_leaves": ~lead(version_col).over(key_window).eqNullSafe(col("_next")),
        }
    )
    current = expr(f"struct({version_col}, _before AS before, _state AS after)")
    deletion = expr(f"struct(_next AS {version_col}, _state AS before, NULL AS after)")
    transitions = when(col("_leaves"), array(current, deletion)).otherwise(
        array(current)
    )
    return (
        states.select(*keys, "_previous", inline(transitions))
        .withColumn("is_first_stamp", isnull("_previous") & isnotnull("after"))
        .drop("_previous")
    )
