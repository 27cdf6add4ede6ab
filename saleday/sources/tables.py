"""Loading and schema validation for a marketplace's input tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, desc, lit
from pyspark.sql.types import DataType, DecimalType, StructType

from saleday.functions.clock import (
    BUSINESS_OFFSET_SECONDS,
    SECONDS_PER_DAY,
    timestamp_literal,
)
from saleday.functions.logic import any_of
from saleday.sources.schemas import LOAD_TIMESTAMP_COLUMNS, SCHEMAS, conform_to_schema
from saleday.sources.scratch import materialize

# A directory of Parquet tables, or a mapping from input names to Spark catalog table names.
Source = str | Mapping[str, str]
Derivation = Callable[["Tables"], DataFrame]

# Each type can be widened losslessly to any later type in its chain.
_TYPE_WIDENING_CHAINS = (["tinyint", "smallint", "int", "bigint"], ["float", "double"])


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


class Tables:
    """Loads input tables with their declared schemas, accessed as `tables[name]`.

    `source` (every job's `data_dir`) is either a directory containing `<name>.parquet` files or
    optionally partitioned directories, or a mapping from input names to Spark catalog table names.
    A DataFrame passed by keyword overrides that table. Each schema is validated on first access.
    """

    def __init__(self, spark: SparkSession, source: Source, **overrides: DataFrame):
        catalog_tables = source if isinstance(source, Mapping) else {}
        unknown = sorted({*overrides, *catalog_tables} - set(SCHEMAS))
        if unknown:
            raise KeyError(f"unknown tables: {unknown}")
        self.spark = spark
        self._source = source
        self._stored = overrides
        self._frames: dict[str, DataFrame] = {}
        self._latest_loads: dict[str, DataFrame] = {}
        self._kept: dict[Derivation, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self.verify(name, exact_types=False)
            self._frames[name] = conform_to_schema(self._as_stored(name), SCHEMAS[name])
        return self._frames[name]

    def orders_around(self, intervals: Sequence[tuple[int, int] | None]) -> DataFrame:
        """Return a superset of the order lines placed within the given epoch-second intervals.

        If the table is partitioned by business_day, as ingested tables are, other days are pruned.
        """
        orders_df = self["order_item_fact"]
        raw_df = self._as_stored("order_item_fact")
        if ("business_day", "date") not in raw_df.dtypes:
            return orders_df

        def to_business_day(epoch_seconds: int) -> Column:
            epoch_days = (epoch_seconds - BUSINESS_OFFSET_SECONDS) // SECONDS_PER_DAY
            return date_from_unix_date(lit(epoch_days))

        date_filters = [
            col("business_day").between(*map(to_business_day, bounds))
            for bounds in intervals
            if bounds
        ]
        return conform_to_schema(
            raw_df.filter(any_of(date_filters)), SCHEMAS["order_item_fact"]
        )

    def latest_load(self, name: str) -> DataFrame:
        """Return the rows of a reference table that have the latest load timestamp.

        The timestamp is resolved once, so every step of a job sees the same load and the filter
        uses a literal, which enables partition and row group pruning.
        """
        if name not in self._latest_loads:
            ts_col = LOAD_TIMESTAMP_COLUMNS[name]
            (latest_ts,) = self[name].select(ts_col).orderBy(desc(ts_col)).first() or [
                None
            ]
            self._latest_loads[name] = self[name].filter(
                col(ts_col) == timestamp_literal(latest_ts)
            )
        return self._latest_loads[name]

    def derived(self, derive: Derivation) -> DataFrame:
        """Return `derive(self)`, reusing the result materialized by `keep` if there is one."""
        return self._kept[derive] if derive in self._kept else derive(self)

    def keep(self, *derivations: Derivation) -> None:
        """Materialize derived tables so a stream does not recompute them in every micro-batch."""
        self._kept |= {derive: materialize(derive(self)) for derive in derivations}

    def verify(self, *names: str, exact_types: bool = True) -> None:
        """Raise `SchemaMismatchError` if a declared column is missing or has the wrong type.

        With `exact_types=False`, narrower types are accepted if they can be widened losslessly.
        """
        errors = []
        for name in names:
            stored_types = {
                field.name.lower(): field.dataType
                for field in self._as_stored(name).schema
            }
            table_name = (
                self._source.get(name, name)
                if isinstance(self._source, Mapping)
                else name
            )
            for column in StructType.fromDDL(SCHEMAS[name]):
                stored_type = stored_types.get(column.name)
                expected = column.dataType.simpleString()
                actual = (
                    "missing" if stored_type is None else stored_type.simpleString()
                )
                if actual != expected and (
                    exact_types or not _can_widen(stored_type, column.dataType)
                ):
                    errors.append(
                        f"{table_name}.{column.name} is {actual}, expected {expected}"
                    )
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    def _as_stored(self, name: str) -> DataFrame:
        if name not in self._stored:
            if not isinstance(self._source, Mapping):
                self._stored[name] = self.spark.read.parquet(
                    f"{self._source}/{name}.parquet"
                )
            elif name in self._source:
                self._stored[name] = self.spark.table(self._source[name])
            else:
                raise KeyError(f"no table is named for {name}")
        return self._stored[name]


def _can_widen(from_type: DataType | None, to_type: DataType) -> bool:
    if isinstance(from_type, DecimalType) and isinstance(to_type, DecimalType):
        return (
            0
            <= to_type.scale - from_type.scale
            <= to_type.precision - from_type.precision
        )
    from_name = from_type and from_type.simpleString()
    to_name = to_type.simpleString()
    return any(
        to_name in chain and from_name in chain[: chain.index(to_name)]
        for chain in _TYPE_WIDENING_CHAINS
    )
