"""Parquet tables with atomic commits and idempotent batch writes.

Spark's overwrite mode leaves a partially written table when a job fails, and cannot distinguish
a replayed batch from a new one. Instead, every write goes to a new folder under `data/`, and a
small JSON file under `commits/` then lists the table's current folders and committed batches.
Readers never see a partial write. Nothing is ever overwritten or deleted; `unused_folders` lists
what a retention job can remove. Each table supports only one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from saleday.operators.joins import lookup
from saleday.sources.folders import Folder
from saleday.sources.schemas import conform_to_schema
from saleday.sources.scratch import materialize
from saleday.sources.small import collect_distinct_values, create_local_df

# Once appends fragment a partition across this many folders, the next write compacts it.
MAX_FOLDERS = 16


class BatchId(NamedTuple):
    """Identifies a micro-batch so tables can skip replays. Numbers increase monotonically."""

    source: str
    number: int = 0


@dataclass
class _Commit:
    version: int = 0
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)

    def holds(self, batch: BatchId | None) -> bool:
        return batch is not None and self.batches.get(batch.source, -1) >= batch.number


def _commit_filename(version: int) -> str:
    return f"{version:010d}.json"


class _Table:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = schema
        self._data = Folder(spark, f"{path}/data")
        self._commits = Folder(spark, f"{path}/commits")
        self._seen = _Commit()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._latest().version > 0

    def holds(self, batch: BatchId | None) -> bool:
        """Return whether the batch has been committed."""
        return self._latest().holds(batch)

    def notes(self) -> dict[str, str]:
        """Return the commit metadata recorded by writers, such as the input they consumed."""
        return dict(self._latest().notes)

    def unused_folders(self) -> list[str]:
        """List folders from superseded or uncommitted writes. Call only while no job is writing."""
        active = {folder.split("/")[0] for folder in self._latest().folders}
        return [
            f"{self._data.path}/{name}"
            for name in self._data.names("*")
            if name not in active
        ]

    def _latest(self) -> _Commit:
        version = self._seen.version or self._commits.count("*.json")
        while self._commits.has(_commit_filename(version + 1)):
            version += 1
        if version != self._seen.version:
            self._seen = _Commit(
                **json.loads(self._commits.read_text(_commit_filename(version)))
            )
        return self._seen

    def _write(
        self, base: _Commit, df: DataFrame, partition_by: str | None = None
    ) -> str:
        folder = f"write={base.version + 1:010d}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._data.path}/{folder}", partitionBy=partition_by)
        return folder

    def _publish(
        self,
        base: _Commit,
        folders: list[str],
        batch: BatchId | None,
        notes: Mapping | None = None,
    ) -> None:
        batches = base.batches | (dict([batch]) if batch else {})
        commit = _Commit(
            base.version + 1, folders, batches, {**base.notes, **(notes or {})}
        )
        self._commits.publish_text(
            _commit_filename(commit.version), json.dumps(asdict(commit))
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self._data.path)
        df = reader.parquet(*[f"{self._data.path}/{folder}" for folder in folders])
        return conform_to_schema(df, self.schema)


class PlainTable(_Table):
    """A small unpartitioned table that supports appends and full overwrites."""

    def read(self) -> DataFrame:
        return self._scan(self._latest().folders)

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        base = self._latest()
        if base.holds(batch):
            return
        df = conform_to_schema(df, self.schema)
        retained_folders = base.folders
        if len(retained_folders) >= MAX_FOLDERS:
            df = self._scan(retained_folders).union(df).hint("rebalance")
            retained_folders = []
        self._publish(base, [*retained_folders, self._write(base, df)], batch)

    def replace(self, df: DataFrame) -> None:
        base = self._latest()
        self._publish(
            base, [self._write(base, conform_to_schema(df, self.schema))], None
        )


class _PartitionedTable(_Table):
    """A table whose partitions can be read and overwritten independently."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, column: str, expression: str
    ):
        super().__init__(spark, path, schema)
        self._column = column
        self._expression = expression

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        folders = self._latest().folders
        return self._scan(
            folders
            if partitions is None
            else _filter_partition_folders(folders, partitions)
        )

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        self._replace([], df, batch)

    def _placed(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema).withColumn(
            self._column, expr(self._expression)
        )

    def _replace(
        self,
        partitions: Collection,
        df: DataFrame,
        batch: BatchId | None,
        notes: Mapping[str, str] | None = None,
        unchanged_df: DataFrame | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions with `df` and `unchanged_df`, without shuffling the latter."""
        base = self._latest()
        if base.holds(batch):
            return
        replaced = set(map(str, partitions))
        folder_counts = Counter(map(_parse_partition_value, base.folders))
        to_compact = {
            name for name, count in folder_counts.items() if count >= MAX_FOLDERS
        } - replaced
        if to_compact:
            df = conform_to_schema(df, self.schema).union(self.read(to_compact))

        df = self._placed(df)
        if rebalance:
            # Rebalancing avoids small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", self._column)
        if unchanged_df is not None:
            df = df.union(self._placed(unchanged_df))
        write_folder = self._write(base, df, self._column)
        new_folders = [
            f"{write_folder}/{name}" for name in self._data.names(f"{write_folder}/*=*")
        ]
        retained_folders = _filter_partition_folders(
            base.folders, folder_counts.keys() - replaced - to_compact
        )
        self._publish(base, retained_folders + new_folders, batch, notes)


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _filter_partition_folders(folders: list[str], partitions: Collection) -> list[str]:
    partition_values = set(map(str, partitions))
    return [
        folder
        for folder in folders
        if _parse_partition_value(folder) in partition_values
    ]


class DatePartitionedTable(_PartitionedTable):
    """A table partitioned by a non-null date column."""

    def __init__(self, spark: SparkSession, path: str, schema: str, day_column: str):
        super().__init__(spark, path, schema, day_column, day_column)

    def days(self) -> list[date]:
        """Return the dates of all non-empty partitions in ascending order."""
        return sorted(
            map(
                date.fromisoformat,
                set(map(_parse_partition_value, self._latest().folders)),
            )
        )

    def replace_days(
        self,
        days: Collection[date],
        df: DataFrame,
        notes: Mapping[str, str] | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Atomically drop the partitions for `days`, add `df` and record `notes` in the commit.

        With `rebalance=False` there is no shuffle, and each task writes one file per date in its
        data. Use this when `df` covers few dates and is already evenly distributed across tasks.
        """
        self._replace(days, df, None, notes, rebalance=rebalance)


def hash_bucket_expr(key: Sequence[str], count: int) -> str:
    """Build a `BucketedTable` SQL expression that hashes keys evenly into `count` buckets."""
    return f"pmod(xxhash64({', '.join(key)}), {count})"


class BucketedTable(_PartitionedTable):
    """A table partitioned by `rule`, a SQL expression that maps a non-null `key` to an integer.

    Lookups and upserts read only the buckets for their keys. The expression cannot be changed.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str], rule: str
    ):
        super().__init__(spark, path, schema, "bucket", rule)
        self.key = list(key)
        if (stored_rule := self.notes().get("rule", rule)) != rule:
            raise ValueError(f"{path} is bucketed by {stored_rule}, not by {rule}")

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in `keys_df`."""
        return self._compared(self._buckets_of(keys_df), keys_df, "left_semi")

    def upsert(
        self,
        df: DataFrame,
        keys_df: DataFrame | None = None,
        batch: BatchId | None = None,
    ) -> None:
        """Replace all stored rows matching `keys_df` with `df`. Defaults to the keys in `df`."""
        if self.holds(batch):
            return
        if keys_df is None:
            keys_df = df = materialize(df) if self.exists() else df
        buckets = self._buckets_of(keys_df)
        unchanged_df = self._compared(buckets, keys_df, "left_anti")
        self._replace(buckets, df, batch, {"rule": self._expression}, unchanged_df)

    def _buckets_of(self, keys_df: DataFrame) -> list[int]:
        buckets_df = keys_df.selectExpr(f"{self._expression} AS bucket")
        return collect_distinct_values(buckets_df, "bucket") if self.exists() else []

    def _compared(self, buckets: list[int], keys_df: DataFrame, how: str) -> DataFrame:
        stored_df = self.read(buckets)
        join_keys_df = keys_df.select(*self.key)
        return (
            lookup(stored_df, join_keys_df, self.key, spread_by=self.key, how=how)
            if buckets
            else stored_df
        )
