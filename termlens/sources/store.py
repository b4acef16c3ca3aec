"""A store of named tables under one folder, with atomic multi-table commits.

Plain Parquet folders cannot be safely overwritten while being read. Each write therefore goes to
a new folder, and a small versioned manifest lists the folders of each table. An interrupted job
leaves only orphaned files, and stored data is never overwritten or deleted.

A table is the union of the rows in its folders, which any Parquet reader can open.
"""

import copy
import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from termlens.sources.filesystem import Folder
from termlens.sources.scratch import (
    COMPRESSION,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from termlens.sources.sizes import is_small

MANIFESTS = "_manifests"
DATA = "data"
# Storage layout version. Increment it whenever the semantics of stored tables change.
LAYOUT = 2
# Key lookups read whole pages of a sorted Parquet file, so limit the rows per page.
PAGE_ROWS = 1024


class MissingTableError(LookupError):
    """A table was never written, or its write did not finish."""


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the store after it was opened."""


class LayoutError(RuntimeError):
    """The store was written by a release with an incompatible storage layout."""


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Attributes:
        name: The table name in the store.
        schema: The schema, as a DDL string.
        partition_by: The partition columns, which enable partition pruning.
        sort_by: The columns to range-partition and sort files by, so that a filter on the first
            column skips nearly all files and pages.
        file_format: The Spark data source format.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    @cached_property
    def struct(self) -> StructType:
        """The parsed schema."""
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return self.struct.fieldNames()


def _range_partition(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys``, salting with the source partition id to spread out hot keys.

    Small tables are unchanged: reading a page from each of a few files is cheaper than a shuffle.
    """
    if is_small(rows):
        return rows
    salted_df = rows.withColumn("came_from", spark_partition_id())
    return salted_df.repartitionByRange(*keys, "came_from").drop("came_from")


def arranged(table: Table, rows: DataFrame) -> DataFrame:
    """Range-partition ``rows`` by the table's sort columns, if it has any."""
    if not table.sort_by:
        return rows
    return _range_partition(rows.select(*table.columns).to(table.struct), table.sort_by)


def _create_writer(rows: DataFrame, file_format: str = "parquet") -> DataFrameWriter:
    writer = rows.write.format(file_format).option(
        "parquet.page.row.count.limit", PAGE_ROWS
    )
    return (
        writer.option("compression", COMPRESSION)
        if file_format == "parquet"
        else writer
    )


class Store:
    """A snapshot of the tables under ``path`` taken when opened, plus this instance's own writes.

    Supports a single writer and any number of concurrent readers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._in_transaction = False
        self._state = {"layout": LAYOUT, "version": 0, "tables": {}, "notes": {}}
        if latest_manifest := self.folder.last(f"{MANIFESTS}/*.json"):
            self._state = json.loads(self.folder.read_text(latest_manifest))
        if self._state.get("layout") != LAYOUT:
            raise LayoutError(
                f"another release wrote {self.folder.path}; build into a new folder"
            )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in a scratch folder that is deleted on application exit."""
        return cls(spark, create_scratch_folder(spark))

    def reopen(self) -> "Store":
        """Open the latest snapshot of this store."""
        return Store(self.spark, self.folder.path)

    def has(self, table: Table) -> bool:
        """Return whether the table exists and is fully written."""
        return table.name in self._state["tables"]

    def require(self, table: Table) -> None:
        """Raise ``MissingTableError`` if the table is missing or incomplete."""
        if not self.has(table):
            raise MissingTableError(
                f"{table.name} is missing or incomplete in {self.folder.path}"
            )

    def version(self, table: Table) -> str:
        """Return a version string that changes whenever the table does."""
        return ",".join(self._state["tables"].get(table.name, []))

    def locations(self) -> dict[str, list[str]]:
        """Return the data folders of each table, keyed by table name."""
        return {
            name: [self.folder.locate(folder) for folder in folders]
            for name, folders in self._state["tables"].items()
        }

    def unused_locations(self) -> list[str]:
        """Return folders orphaned by replaced or incomplete writes, for retention cleanup."""
        active_folders = [
            folder for folders in self._state["tables"].values() for folder in folders
        ]
        return [
            self.folder.locate(data_folder)
            for data_folder in self.folder.glob(f"{DATA}/*/*")
            if not any(folder.startswith(data_folder) for folder in active_folders)
        ]

    def note(self, key: str) -> str | int | None:
        """Return the metadata value that ``set_note`` stored under ``key``, or ``None``."""
        return self._state["notes"].get(key)

    def read(self, table: Table) -> DataFrame:
        """Read a table."""
        return self._scan(table, self._folders(table))

    def empty(self, table: Table) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.createDataFrame([], table.schema).limit(0)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist."""
        return self.read(table) if self.has(table) else self.empty(table)

    @contextmanager
    def atomic(self) -> Iterator[None]:
        """Commit all writes in the block atomically on exit, or roll them back if it raises."""
        previous_state = copy.deepcopy(self._state)
        is_nested = self._in_transaction
        self._in_transaction = True
        try:
            yield
            if not is_nested and self._state != previous_state:
                self._publish()
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._in_transaction = is_nested

    def set_note(self, key: str, value: str | int) -> None:
        """Store a small metadata value that must be committed atomically with the tables."""
        with self.atomic():
            self._state["notes"][key] = value

    def replace(
        self, table: Table, rows: DataFrame, *, in_ranges: bool = False
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them, read back from storage.

        Set ``in_ranges`` to skip the shuffle if they are already range-partitioned by ``sort_by``.
        """
        self._point(
            table, [self._write(table, rows if in_ranges else arranged(table, rows))]
        )
        return self.read(table)

    def replace_split(
        self, rows: DataFrame, split_col: str, tables: Mapping[str, Table]
    ) -> None:
        """Overwrite several Parquet tables in one pass, routing each row by ``split_col``."""
        folder = self._new_folder("-".join(table.name for table in tables.values()))
        sort_cols = [name for table in tables.values() for name in table.sort_by]
        with scratch_scope():
            if sort_cols and not is_small(rows):
                # Range partitioning samples its input, so materialize it to avoid recomputation.
                rows = _range_partition(materialize(rows), [split_col, *sort_cols])
            writer = _create_writer(rows.sortWithinPartitions(split_col, *sort_cols))
            writer.partitionBy(split_col).parquet(self.folder.locate(folder))
        with self.atomic():
            for value, table in tables.items():
                partition_path = f"{folder}/{split_col}={value}"
                self._point(
                    table,
                    [partition_path] if self.folder.exists(partition_path) else [],
                )

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append to a table, creating it if needed, and return the new rows read from storage."""
        if not self.has(table):
            return self.replace(table, rows)
        folder = self._write(table, arranged(table, rows))
        appended_df = self._scan(table, [folder])
        if not appended_df.isEmpty():
            self._point(table, [*self._folders(table), folder])
        return appended_df

    def forget(self, *tables: Table) -> None:
        """Drop tables from the manifest without deleting their data files."""
        with self.atomic():
            for table in tables:
                self._state["tables"].pop(table.name, None)

    def _folders(self, table: Table) -> list[str]:
        self.require(table)
        return self._state["tables"][table.name]

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.empty(table)
        reader = self.spark.read.format(table.file_format).schema(table.schema)
        paths = [self.folder.locate(folder) for folder in folders]
        if not table.partition_by:
            return reader.load(paths)
        # Partition discovery supports one root path at a time and puts partition columns last.
        return reduce(DataFrame.unionByName, map(reader.load, paths)).to(table.struct)

    def _write(self, table: Table, rows: DataFrame) -> str:
        folder = self._new_folder(table.name)
        rows = rows.select(*table.columns).to(table.struct)
        if table.sort_by:
            rows = rows.sortWithinPartitions(*table.partition_by, *table.sort_by)
        writer = _create_writer(rows, table.file_format).partitionBy(
            *table.partition_by
        )
        writer.save(self.folder.locate(folder))
        return folder

    @staticmethod
    def _new_folder(name: str) -> str:
        return f"{DATA}/{name}/{uuid.uuid4().hex}"

    def _point(self, table: Table, folders: list[str]) -> None:
        with self.atomic():
            self._state["tables"][table.name] = folders

    def _publish(self) -> None:
        self._state["version"] += 1
        temp_manifest = f"{MANIFESTS}/{uuid.uuid4().hex}.draft"
        self.folder.create_text(temp_manifest, json.dumps(self._state, indent=2))
        try:
            self.folder.rename(
                temp_manifest, f"{MANIFESTS}/{self._state['version']:010d}.json"
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"another writer has changed {self.folder.path}"
            ) from exc
