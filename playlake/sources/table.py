"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place deletes the old data before the new data is fully written. Instead, Spark
writes each change to a new subfolder, and a small numbered commit file then lists the folders that make up
the table. An interrupted job leaves the previous version readable, and a job can read the version that
it is about to replace.

    songs/_commits/7.json
    songs/write=w_3f.../part-....parquet
    fact_streams/write=w_9a.../event_date=2024-11-30/part-....parquet

Appends can run concurrently with each other and with compaction. If two jobs replace the same rows, one fails.
This requires a rename that never overwrites, as in HDFS; on other file systems, use a single writer per table.
"""

import hashlib
import json
from bisect import bisect_left
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake.sources.files import Folder
from playlake.workspace import make_unique_name

# Partition column for event tables: the UTC date of ts.
EVENT_DATE = "event_date"

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_WHOLE_TABLE = ""


def with_event_date(rows: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add the `event_date` partition column, derived from `ts_col`."""
    return rows.withColumn(EVENT_DATE, F.to_date(ts_col))


class ConcurrentWriteError(RuntimeError):
    """Raised when two jobs try to replace the same rows. The table retains the other job's commit."""


class IdempotencyToken(NamedTuple):
    """A writer name and an increasing sequence number that let a retry detect an already committed write."""

    writer: str
    number: int = 0


class Table:
    """A table snapshot that advances on its own commits and on `reload`.

    `partition_by` names a date or integer column. Partitions are identified by their string value, as
    returned by `partitions_in`.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._version = 0
        self._commit = {
            "partition_by": partition_by,
            "schema": None,
            "partitions": {},
            "stamps": {},
        }
        self.reload()

    @property
    def path(self) -> str:
        return self._folder.path

    @property
    def partition_by(self) -> str | None:
        return self._commit["partition_by"]

    def reload(self) -> None:
        """Load the latest commit. Versions are contiguous, so a binary search avoids listing every commit file."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_commit_file(version))

        upper_bound = self._version + 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(range(upper_bound), True, lo=self._version + 1, key=is_missing)
            - 1
        )
        if latest > self._version:
            self._version, self._commit = latest, json.loads(
                self._folder.read_text(_commit_file(latest))
            )

    def exists(self) -> bool:
        return self._version > 0

    def has_applied(self, stamp: IdempotencyToken) -> bool:
        return self._commit["stamps"].get(stamp.writer, -1) >= stamp.number

    def batch_stamp(self, batch_id: int) -> IdempotencyToken:
        """Return a micro-batch's idempotency token. Raise if the stream was reset, as its batches would be skipped."""
        if self.has_applied(IdempotencyToken("stream", batch_id + 1)):
            raise RuntimeError(
                f"{self.path} is ahead of its stream, whose checkpoint was lost or replaced"
            )
        return IdempotencyToken("stream", batch_id)

    def partitions_in(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values in `rows`."""
        distinct = rows.select(self.partition_by).distinct()
        return sorted(
            row[0] for row in distinct.select(self.partition_value()).collect()
        )

    def partition_value(self) -> Column:
        """Return an expression for a row's partition value as a string."""
        return F.coalesce(
            F.col(self.partition_by).cast("string"), F.lit(NULL_PARTITION)
        )

    def folders_by_partition(self) -> dict[str, list[str]]:
        """Map each partition to its data folders, oldest first."""
        return {value: self.folders([value]) for value in self._commit["partitions"]}

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the data folders for the whole table or for the given partitions."""
        manifest = self._commit["partitions"]
        selected = manifest if partitions is None else set(partitions)
        return [
            self._location(write_id, value)
            for value in sorted(selected)
            for write_id in manifest.get(value, [])
        ]

    def superseded_folders(self) -> list[str]:
        """List folders this version does not reference. Delete only when no job is writing or reading old versions."""
        write_ids = [name.partition("=")[2] for name in self._folder.names("write=*")]
        on_disk = {
            self._location(write_id, value)
            for write_id in write_ids
            for value in self._partitions_of(write_id)
        }
        return sorted(on_disk - set(self.folders()))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, without listing any other folders."""
        return self.read_folders(self.folders(partitions))

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Read a subset of the table's data folders."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return self._scan(folders, StructType.fromJson(self._commit["schema"]))

    def read_like(
        self, rows: DataFrame, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Like `read`, but return an empty DataFrame with the schema of `rows` if the table does not exist yet."""
        return self.read(partitions) if self.exists() else self._scan([], rows.schema)

    def append(self, rows: DataFrame, *, stamp: IdempotencyToken | None = None) -> None:
        """Append rows. This is a no-op if the idempotency token `stamp` was already applied."""
        self.replace(rows, [], stamp=stamp)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[str] | None = None,
        *,
        stamp: IdempotencyToken | None = None,
        check: Callable[[DataFrame], None] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `rows`.

        This is a no-op if the idempotency token `stamp` was already applied. `check` receives the written rows
        and can raise to abort the commit. With `rebalance`, Spark coalesces small partitions into one task and
        splits large ones across tasks; disable it if `rows` is already partitioned for the desired file layout.
        """
        output_df = (
            rows.hint("rebalance", self.partition_by)
            if self.partition_by and rebalance
            else rows
        )
        folders = None if partitions is None else self.folders(partitions)
        self.replace_folders(output_df, folders, stamp=stamp, check=check)

    def replace_folders(
        self,
        rows: DataFrame,
        folders: list[str] | None,
        *,
        stamp: IdempotencyToken | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Like `replace`, but for specific `folders`. `rows` must already be partitioned for the target file layout."""
        if stamp and self.has_applied(stamp):
            return
        write_id = make_unique_name("w")
        rows.write.parquet(
            f"{self.path}/write={write_id}", partitionBy=self.partition_by
        )

        written_values = self._partitions_of(write_id)
        if check:
            check(
                self._scan(
                    [self._location(write_id, value) for value in written_values],
                    rows.schema,
                )
            )

        superseded = set(self.folders() if folders is None else folders)
        while not self._try_commit(
            superseded, write_id, written_values, rows.schema, stamp
        ):
            self.reload()
            if stamp and self.has_applied(stamp):
                return
            if folders is None or not superseded <= set(self.folders()):
                raise ConcurrentWriteError(
                    f"Another job changed what this one replaces in {self.path}"
                )

    def publish(self, name: str) -> None:
        """Register this version in the catalog as `name`.

        `name` is a view over a version-specific external table, so readers switch versions atomically.
        """
        if not self.exists():
            raise FileNotFoundError(f"No table has been written at {self.path}")
        manifest = self._commit["partitions"]
        if any(len(write_ids) > 1 for write_ids in manifest.values()):
            raise ValueError(
                f"Compact {self.path} first: a catalog partition can have only one folder"
            )
        digest = hashlib.md5(f"{self.path}{manifest}".encode()).hexdigest()[:8]
        external_table = f"{name}_v{self._version}_{digest}"
        columns = StructType.fromJson(self._commit["schema"]).toNullable().toDDL()
        create_sql = (
            f"CREATE TABLE IF NOT EXISTS {external_table} ({columns}) USING parquet"
        )

        if self.partition_by:
            self.spark.sql(
                f"{create_sql} PARTITIONED BY ({self.partition_by}) LOCATION {sql_string_literal(self.path)}"
            )
            partition_specs = [
                f"PARTITION ({self.partition_by} = {'NULL' if value == NULL_PARTITION else sql_string_literal(value)}) "
                f"LOCATION {sql_string_literal(self._location(write_ids[0], value))}"
                for value, write_ids in manifest.items()
            ]
            if partition_specs:
                self.spark.sql(
                    f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
                )
        else:
            self.spark.sql(
                f"{create_sql} LOCATION {sql_string_literal(self.folders()[0])}"
            )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {external_table}"
        )

    def _try_commit(
        self,
        superseded: set[str],
        write_id: str,
        written_values: list[str],
        schema: StructType,
        stamp: IdempotencyToken | None,
    ) -> bool:
        manifest = {
            value: [
                existing_id
                for existing_id in write_ids
                if self._location(existing_id, value) not in superseded
            ]
            for value, write_ids in self._commit["partitions"].items()
        }
        manifest |= {
            value: [*manifest.get(value, []), write_id] for value in written_values
        }
        commit = self._commit | {
            "schema": schema.jsonValue(),
            "partitions": {
                value: write_ids for value, write_ids in manifest.items() if write_ids
            },
            "stamps": self._commit["stamps"]
            | ({stamp.writer: stamp.number} if stamp else {}),
        }
        if not self._folder.publish_text(
            _commit_file(self._version + 1), json.dumps(commit)
        ):
            return False
        self._version, self._commit = self._version + 1, commit
        return True

    def _partitions_of(self, write_id: str) -> list[str]:
        if not self.partition_by:
            return [_WHOLE_TABLE]
        return [
            name.partition("=")[2]
            for name in self._folder.names(f"write={write_id}/{self.partition_by}=*")
        ]

    def _location(self, write_id: str, value: str) -> str:
        root = f"{self.path}/write={write_id}"
        return f"{root}/{self.partition_by}={value}" if self.partition_by else root

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*nulls).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*schema.names)


def sql_string_literal(value: str) -> str:
    """Quote and escape a Spark SQL string literal, for DDL clauses that do not accept parameters."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _commit_file(version: int) -> str:
    return f"_commits/{version}.json"
