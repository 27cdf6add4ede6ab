"""Explode and union helpers, e.g. for sharing one scan across several parameter sets."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, get, lit, posexplode


def explode_by_conditions(
    df: DataFrame, conditions: Sequence[Column], index_col: str
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's index in `index_col`."""
    if len(conditions) == 1:
        return df.filter(conditions[0]).withColumn(index_col, lit(0))
    exploded = posexplode(array(*conditions).cast("array<boolean>"))
    return (
        df.select("*", exploded.alias(index_col, "_is_met"))
        .filter("_is_met")
        .drop("_is_met")
    )


def select_by_index(index_col: str, values: Sequence[Column]) -> Column:
    """Select the value for each row's condition index, as set by `explode_by_conditions`."""
    return values[0] if len(values) == 1 else get(array(*values), index_col)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
