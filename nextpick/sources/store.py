"""Publish results as versioned releases of plain Parquet tables.

Each job run or streaming micro-batch writes a new folder and then commits a manifest::

    <output>/_releases/0000000002-5f3a9c1e/recommendations/part-*.parquet
    <output>/_manifests/0000000002.json
    <output>/current/recommendations/part-*.parquet

The latest manifest lists the folders of every table. A new run therefore replaces the previous one
atomically, its tables are consistent with each other, and a run that fails before committing has no
visible effect. Data is never overwritten or deleted.

For external readers, ``current`` holds a copy of the tables most recently written in full.
Tables maintained by appends and upserts are read through ``Store.read``. They can be partitioned by
an expression over their key, so that a batch reads and rewrites only the affected partitions.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextpick import filesystem
from nextpick.operators.sieve import split_by_possible_match
from nextpick.runtime import (
    BROADCAST_BYTES,
    map_concurrently,
    new_shared_path,
    empty_dataframe,
)

Output = str | PathLike | None

# Change and append folders are compacted once they exceed this count, to keep reads fast.
MAX_PENDING_CHANGES = 24

_WHOLE = "all"
# Conservative row size estimate. Changes that still fit the broadcast limit use a plain join.
_BYTES_PER_CHANGE = 1024

_log = logging.getLogger(__name__)


def hash_partition_expr(column: str, num_partitions: int) -> str:
    """Return a SQL expression that hash-partitions a table by one of its key columns."""
    return f"pmod(xxhash64({column}), {num_partitions:d})"


@dataclass
class _TableEntry:
    """A table's manifest entry: folders of base ``rows`` and pending ``changes`` per partition."""

    schema: str
    part_by: str | None = None
    key: list[str] = field(default_factory=list)
    appends: int = 0
    rows: dict[str, list[str]] = field(default_factory=dict)
    changes: dict[str, list[str]] = field(default_factory=dict)

    def row_type(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema)).toNullable()

    def change_type(self) -> StructType:
        row_schema = self.row_type()
        value_schema = StructType(
            [column for column in row_schema if column.name not in self.key]
        )
        key_schema = StructType([row_schema[name] for name in self.key])
        return key_schema.add("new_values", value_schema).add("release", "long")


class Store:
    """A versioned table store in ``folder``, by default a new path in the shared folder."""

    def __init__(self, spark: SparkSession, folder: Output = None):
        self.spark = spark
        self.has_other_readers = folder is not None
        self.folder = (
            new_shared_path(spark, "output")
            if folder is None
            else str(folder).rstrip("/")
        )

    def releases(self) -> Iterator["Release"]:
        """Yield the published releases, newest first."""
        for index in reversed(range(self._manifest_count())):
            manifest = json.loads(
                filesystem.read_text(self.spark, self._manifest(index))
            )
            tables = {
                name: _TableEntry(**entry) for name, entry in manifest["tables"].items()
            }
            yield Release(self, manifest["number"], manifest["name"], tables)

    def latest(self) -> "Release | None":
        return next(self.releases(), None)

    def read(self, table: str) -> DataFrame:
        """Read a table as of the latest published release."""
        return (self.latest() or Release(self, 0, "", {})).read(table)

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator["Release"]:
        """Open the next release. It becomes visible to readers if the block exits without error."""
        manifest_path = self._manifest(self._manifest_count())
        latest = self.latest()
        if number is None:
            number = 0 if latest is None else latest.number + 1
        name = f"_releases/{number:010d}-{uuid.uuid4().hex[:8]}"
        release = Release(self, number, name, latest.tables if latest else {})
        yield release

        staging_path = self._stage_copies(release)
        tables = {table: asdict(entry) for table, entry in release.tables.items()}
        content = json.dumps({"number": number, "name": name, "tables": tables})
        filesystem.create_text(self.spark, manifest_path, content)
        if staging_path:
            current_path = f"{self.folder}/current"
            if filesystem.exists(self.spark, current_path):
                filesystem.rename(
                    self.spark, current_path, release.path_of("_replaced")
                )
            filesystem.rename(self.spark, staging_path, current_path)
        _log.info("published %s/%s", self.folder, name)

    def _stage_copies(self, release: "Release") -> str | None:
        if not (self.has_other_readers and release.whole_tables):
            return None
        staging_path = release.path_of("_staged")
        map_concurrently(
            self.spark,
            lambda table: release.read(table).write.parquet(f"{staging_path}/{table}"),
            release.whole_tables,
        )
        return staging_path

    def _manifest(self, index: int) -> str:
        return f"{self.folder}/_manifests/{index:010d}.json"

    def _manifest_count(self) -> int:
        """Count manifests by binary search, avoiding a listing. Relies on gapless numbering."""

        def is_missing(index: int) -> bool:
            return not filesystem.exists(self.spark, self._manifest(index))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, upper_bound // 2, key=is_missing)


@dataclass(frozen=True)
class Release:
    """A snapshot of the tables for one run or micro-batch, with read-your-writes semantics."""

    store: Store
    number: int
    name: str
    tables: dict[str, _TableEntry]
    whole_tables: list[str] = field(default_factory=list)

    def path_of(self, name: str) -> str:
        return f"{self.store.folder}/{self.name}/{name}"

    def read(self, table: str, near: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally pruned to the partitions that the rows of ``near`` map to."""
        if table not in self.tables:
            raise FileNotFoundError(
                f"no table {table} is published in {self.store.folder}"
            )
        entry = self.tables[table]
        if near is None or entry.part_by is None:
            return self._read_parts(entry, {*entry.rows, *entry.changes})
        partitions = near.selectExpr(f"string({entry.part_by})").distinct().collect()
        return self._read_parts(entry, {partition for (partition,) in partitions})

    def read_or_empty(self, table: str, like: DataFrame, near: DataFrame) -> DataFrame:
        """Read a table if it exists, else return an empty DataFrame with the schema of ``like``."""
        return self.read(table, near) if table in self.tables else like.limit(0)

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace a full-refresh table and return the stored result."""
        self.whole_tables.append(table)
        return self.restart(table, rows)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently."""
        stored = map_concurrently(
            self.store.spark, lambda item: self.write(*item), tables.items()
        )
        return dict(zip(tables, stored))

    def restart(
        self, table: str, rows: DataFrame, part_by: str | None = None
    ) -> DataFrame:
        """Create or replace a table that later releases update incrementally.

        ``part_by`` is a SQL expression that evaluates to an integer partition id.
        """
        self._start(table, rows, part_by)
        return self.read(table)

    def append(self, table: str, rows: DataFrame) -> None:
        """Add rows to an append-only table.

        Tiered compaction keeps both the rewrites per row and the folder count logarithmic in the
        number of appends.
        """
        entry = self.tables.setdefault(table, _TableEntry(rows.schema.json()))
        entry.appends += 1
        folders = entry.rows.setdefault(_WHOLE, [])
        count = entry.appends
        while count % (MAX_PENDING_CHANGES + 1) == 0:
            count //= MAX_PENDING_CHANGES + 1
            rows = rows.unionByName(
                self._scan(folders[-MAX_PENDING_CHANGES:], entry.row_type())
            )
            del folders[-MAX_PENDING_CHANGES:]
        folders += self._save(table, rows, None)[_WHOLE]

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
        part_by: str | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows per key, and delete the ``removed`` keys.

        Only the changes are written, until a partition exceeds ``MAX_PENDING_CHANGES`` and is
        compacted. Keys must be non-null and unique across ``rows`` and ``removed``. ``part_by``
        applies only when the table is created.
        """
        if table not in self.tables:
            return self._start(table, rows, part_by)
        entry = self.tables[table]
        entry.key = list(key)
        values = F.struct(*entry.change_type()["new_values"].dataType.names)
        changes = rows.select(*key, values.alias("new_values"))
        if removed is not None:
            changes = changes.unionByName(
                removed.select(*key), allowMissingColumns=True
            )
        changes = changes.withColumn("release", F.lit(self.number).cast("bigint"))
        for partition, folders in self._save(
            f"{table}.changed", changes, entry.part_by
        ).items():
            entry.changes.setdefault(partition, []).extend(folders)

        if to_compact := {
            partition
            for partition, pending in entry.changes.items()
            if len(pending) > MAX_PENDING_CHANGES
        }:
            compacted = self._save(
                table, self._read_parts(entry, to_compact), entry.part_by
            )
            for partition in to_compact:
                entry.rows[partition] = compacted.get(partition, [])
                del entry.changes[partition]

    def _start(self, table: str, rows: DataFrame, part_by: str | None) -> None:
        partition_folders = self._save(table, rows, part_by)
        self.tables[table] = _TableEntry(
            rows.schema.json(), part_by, rows=partition_folders
        )

    def _save(
        self, name: str, rows: DataFrame, part_by: str | None
    ) -> dict[str, list[str]]:
        """Write ``rows`` and return the folder of each non-empty partition."""
        if part_by is None:
            rows.write.parquet(self.path_of(name))
            return {_WHOLE: [f"{self.name}/{name}"]}
        partitioned = rows.withColumn("part", F.expr(part_by)).hint("rebalance", "part")
        partitioned.write.partitionBy("part").parquet(self.path_of(name))
        folders = filesystem.names(self.store.spark, f"{self.path_of(name)}/part=*")
        return {
            folder.removeprefix("part="): [f"{self.name}/{name}/{folder}"]
            for folder in folders
        }

    def _read_parts(self, entry: _TableEntry, partitions: set[str]) -> DataFrame:
        def get_folders(
            partition_folders: Mapping[str, list[str]], selected: Iterable[str]
        ) -> list[str]:
            return [
                folder
                for partition in sorted(selected)
                for folder in partition_folders.get(partition, ())
            ]

        changed_partitions = partitions & entry.changes.keys()
        unchanged_rows = self._scan(
            get_folders(entry.rows, partitions - changed_partitions), entry.row_type()
        )
        if not changed_partitions:
            return unchanged_rows
        base_rows = self._scan(
            get_folders(entry.rows, changed_partitions), entry.row_type()
        )
        changes = self._scan(
            get_folders(entry.changes, changed_partitions), entry.change_type()
        )
        needs_dedup = any(
            len(entry.changes[partition]) > 1 for partition in changed_partitions
        )
        return unchanged_rows.unionByName(
            _apply_changes(base_rows, changes, entry.key, needs_dedup)
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        spark = self.store.spark
        paths = [f"{self.store.folder}/{folder}" for folder in folders]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, schema)
        )


def _apply_changes(
    rows: DataFrame, changes: DataFrame, key: list[str], needs_dedup: bool
) -> DataFrame:
    """Apply the latest change per key to ``rows``. A null ``new_values`` deletes the key."""
    latest_changes = changes
    if needs_dedup:
        latest_changes = changes.groupBy(*key).agg(
            F.max_by("new_values", "release").alias("new_values")
        )
    resolved_rows = latest_changes.filter(F.col("new_values").isNotNull()).select(
        *key, "new_values.*"
    )
    # Prefiltering scans both tables again, so it only pays off if most rows can skip the join.
    has_few_changes = 2 * _file_bytes(changes) < _file_bytes(rows)
    if has_few_changes and changes.count() * _BYTES_PER_CHANGE > BROADCAST_BYTES.of(
        rows.sparkSession
    ):
        rows, unmatched_rows = split_by_possible_match(rows, changes, key)
        resolved_rows = resolved_rows.unionByName(unmatched_rows)
    return rows.join(changes.select(*key), key, "left_anti").unionByName(resolved_rows)


def _file_bytes(scan: DataFrame) -> int:
    """Return the input size in bytes of a plain file scan, from Spark's file listing statistics."""
    return scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def publish_table(rows: DataFrame, output: Output, table: str) -> DataFrame:
    """Publish a single table in a new release and return the stored result."""
    with Store(rows.sparkSession, output).publish() as release:
        return release.write(table, rows)
